"""Jobs that backfill a stored table through each streaming pipeline and return its output.

The table is replayed in three unordered chunks, and the stream restarts from its checkpoint before
the last one. To process a live source, pass its stream to ``monitors`` and ``sinks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.operators.dimensions import with_member_values
from runsheet.operators.frames import with_row_counts
from runsheet.schema import (
    AGENCY,
    BATCH,
    COMPLAINT,
    DIM_COMPLAINT,
    COUNTY,
    DIMENSION_KEYS,
    DIM_GEOGRAPHY,
    INCIDENT_KEY,
    LEVEL,
    LOAD,
    DIM_PROVIDER,
    RAW_RUN_SCHEMA,
    RUN_COLUMNS,
)
from runsheet.sources.catalog import LoadPartitionedTable, Namespace
from runsheet.sources.csv_format import OK
from runsheet.sources.extracts import (
    read_batches,
    read_dimensions,
    read_facts,
    read_feed,
    read_staged,
    read_table,
)
from runsheet.streaming import monitors, sinks
from runsheet.streaming.backfill import Backfill
from runsheet.warehouse.store import Warehouse


def _run_streaming_upsert(
    backfill: Backfill, aggregates_df: DataFrame, table_name: str, keys: Sequence[str]
) -> DataFrame:
    table = LoadPartitionedTable(
        Namespace.temporary(backfill.spark), table_name, aggregates_df.schema
    )
    backfill.run(sinks.build_upsert_writer(aggregates_df, table, keys))
    return table.read().drop(LOAD)


def stream_file_ingest(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each station file exactly once as it arrives in a folder.

    Valid files are written to Bronze, then to Silver or the rejects table, skipping the width check
    and the quality gate. Returns one row per file with its verdict and row count per layer.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    backfill = Backfill(read_table(spark, tables_dir, "feed_files"))
    backfill.run(
        sinks.build_file_staging_writer(backfill.as_files(), warehouse, "station-files")
    )
    verdict = F.coalesce("refusal", F.lit(OK)).alias("verdict")
    return with_row_counts(
        warehouse.intake.read().select(BATCH, verdict),
        BATCH,
        bronze_rows=warehouse.bronze.read(),
        silver_rows=warehouse.silver.read(),
        reject_rows=warehouse.rejects.read(),
    ).withColumnRenamed(BATCH, "file_id")


def stream_stage_feed(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the feed into Bronze and clean it into Silver and the rejects table.

    A micro-batch replayed after a failure overwrites its own output, so no rows are lost or
    duplicated. Returns the Silver rows.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    backfill = Backfill(read_feed(spark, tables_dir))
    backfill.run(sinks.build_row_staging_writer(backfill.as_rows(), warehouse, "feed"))
    return warehouse.silver.read().select(BATCH, *RUN_COLUMNS)


def stream_gold_load(
    spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged rows into the star schema as they arrive, writing dimensions before facts.

    The quality gate needs a complete batch, so rows with a missing date or county or with negative
    minutes are quarantined individually. Returns the facts with the lowercased county, complaint
    and level of the dimension members they reference.
    """
    warehouse = (warehouse or Warehouse.temporary(spark)).adopt(
        read_dimensions(spark, tables_dir)
    )
    backfill = Backfill(read_staged(spark, tables_dir))
    backfill.run(sinks.build_gold_writer(backfill.as_rows(), warehouse, "staged"))

    facts_df = warehouse.facts.read().select(
        INCIDENT_KEY, BATCH, *RUN_COLUMNS, *DIMENSION_KEYS
    )
    member_columns = {
        DIM_GEOGRAPHY: F.lower(COUNTY).alias("member_county"),
        DIM_COMPLAINT: F.lower(COMPLAINT).alias("member_complaint"),
        DIM_PROVIDER: F.lower(LEVEL).alias("member_level"),
    }
    return with_member_values(facts_df, warehouse.members(), member_columns)


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain running quality gate counts for each batch as its rows arrive.

    Returns one row per batch with the eight counts and the resulting status.
    """
    backfill = Backfill(read_staged(spark, tables_dir))
    status_df = monitors.gate_status(
        backfill.as_rows(), read_batches(spark, tables_dir)
    )
    return _run_streaming_upsert(backfill, status_df, "gate_status", [BATCH])


def stream_county_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain four-week sliding surveillance windows per county, with no limit on late data.

    A window starts every Monday, so each incident falls into four. Returns one row per county and
    window with the incident count, naloxone run count and mean minutes to the scene.
    """
    backfill = Backfill(read_facts(spark, tables_dir))
    windows_df = monitors.county_windows(backfill.as_rows())
    return _run_streaming_upsert(
        backfill, windows_df, "county_windows", [COUNTY, "window_start"]
    )


def stream_current_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain each agency's current level from late, duplicate or out-of-order change notices.

    The latest-dated notice sets the level. Returns one row per agency with its distinct notice
    count. If the latest-dated notices disagree, the level is null and ``in_conflict`` is true.
    """
    backfill = Backfill(read_table(spark, tables_dir, "agency_changes"))
    levels_df = monitors.current_levels(backfill.as_rows())
    return _run_streaming_upsert(backfill, levels_df, "current_levels", [AGENCY])


def stream_drop_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the feed, including records from redelivered or overlapping files.

    Records are duplicates if all 22 raw fields are equal, and a duplicate is dropped no matter how
    late it arrives. Returns the stored records.
    """
    table = LoadPartitionedTable(
        Namespace.temporary(spark), "distinct_runs", RAW_RUN_SCHEMA
    )
    backfill = Backfill(read_feed(spark, tables_dir))
    backfill.run(
        sinks.build_append_writer(
            monitors.deduplicate_feed(backfill.as_rows()), table, "feed"
        )
    )
    return table.read().select(*RUN_COLUMNS)
