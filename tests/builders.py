"""Builders for the synthetic rows and files used in individual tests."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runsheet.operators.frames import create_local_df
from runsheet.schema import RUN_COLUMNS
from runsheet.sources.extracts import SCHEMAS

STARTED_AT = datetime(2026, 3, 8, 2, 30, 7)


def make_df(spark: SparkSession, ddl: str, rows: Sequence[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_local_df(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Omitted columns are null."""
    return create_local_df(spark, rows, SCHEMAS[name])


def facts(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create fact rows that default to batch 1 and sequential keys starting at 1."""
    keyed_rows = [
        {"incident_key": key, "etl_batch_id": 1, **row}
        for key, row in enumerate(rows, 1)
    ]
    return table(spark, "incident_facts", keyed_rows)


def raw_run(**overrides: object) -> dict:
    valid_defaults = {
        "incident_dt": "2024-06-01",
        "incident_county": "Alder",
        "chief_complaint_dispatch": "Fall",
        "provider_type_structure": "Private",
        "provider_type_service": "Rescue",
        "provider_to_scene_mins": "5",
    }
    return valid_defaults | overrides


def make_staged_run(batch_id: int, **overrides: object) -> dict:
    typed_values = {"incident_dt": date(2024, 6, 1), "provider_to_scene_mins": 5}
    return (
        raw_run(**typed_values, etl_batch_id=batch_id, etl_loaded_at=STARTED_AT)
        | overrides
    )


def write_runs(path: Path, runs: Sequence[Mapping]) -> str:
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(name.upper() for name in RUN_COLUMNS)
        writer.writerows([run.get(name, "") for name in RUN_COLUMNS] for run in runs)
    return str(path)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, with nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]
