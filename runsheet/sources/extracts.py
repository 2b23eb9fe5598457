"""Schemas and readers for the built-in jobs' input tables, each stored as ``<name>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.schema import (
    BATCH_ID_SCHEMA,
    BIGINT,
    BOOLEAN,
    DATE,
    DIMENSIONS,
    FACT_SCHEMA,
    INT,
    LEVEL_VERSION_SCHEMA,
    RAW_RUN_SCHEMA,
    SMALLINT,
    STRING,
    TIMESTAMP,
    TYPED_RUN_SCHEMA,
    Dimension,
    columns,
)

SCHEMAS = {
    "run_feed": columns(BATCH_ID_SCHEMA, RAW_RUN_SCHEMA),
    "feed_files": columns(
        file_id=BIGINT, source_file=STRING, received_at=TIMESTAMP, csv_text=STRING
    ),
    "staged_runs": columns(BATCH_ID_SCHEMA, TYPED_RUN_SCHEMA, etl_loaded_at=TIMESTAMP),
    "incident_facts": FACT_SCHEMA,
    "unit_runs": columns(
        incident_key=BIGINT,
        incident_dt=DATE,
        incident_county=STRING,
        chief_complaint_dispatch=STRING,
        provider_to_scene_mins=SMALLINT,
        agency_id=BIGINT,
        report_no=STRING,
        notified_at=TIMESTAMP,
        scene_east_m=INT,
        scene_north_m=INT,
    ),
    "load_batches": columns(
        BATCH_ID_SCHEMA,
        phase=STRING,
        source_file=STRING,
        started_at=TIMESTAMP,
        environment=STRING,
        load_mode=STRING,
        from_date=DATE,
        rollback_requested=BOOLEAN,
    ),
    "agency_versions": LEVEL_VERSION_SCHEMA,
    "agency_changes": columns(
        change_id=BIGINT,
        agency_id=BIGINT,
        provider_type_service_level=STRING,
        change_date=DATE,
        received_at=TIMESTAMP,
    ),
    "complaint_revisions": columns(
        revision_id=BIGINT,
        chief_complaint_dispatch=STRING,
        chief_complaint_anatomic_loc=STRING,
        revised_at=TIMESTAMP,
    ),
    "county_corrections": columns(
        correction_id=BIGINT,
        old_county=STRING,
        new_county=STRING,
        corrected_at=TIMESTAMP,
    ),
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_facts")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_feed")


def read_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_runs")


def read_dimensions(spark: SparkSession, tables_dir: str) -> dict[Dimension, DataFrame]:
    return {
        dimension: read_table(spark, tables_dir, dimension.table)
        for dimension in DIMENSIONS
    }


def read_batches(
    spark: SparkSession, tables_dir: str, phase: str | None = None
) -> DataFrame:
    """Read the load batches, optionally filtered by ``phase``: 'received', 'staged' or 'loaded'."""
    batches_df = read_table(spark, tables_dir, "load_batches")
    return batches_df if phase is None else batches_df.filter(F.col("phase") == phase)
