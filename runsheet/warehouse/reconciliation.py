"""Reconciliation of stored data, verifying that loads did not lose, duplicate or alter rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import checksum, fingerprint, combine_checksums
from runsheet.operators.frames import with_row_counts
from runsheet.schema import BATCH, INCIDENT_DATE, RUN_COLUMNS
from runsheet.warehouse.load import SUCCESS, within_bounds
from runsheet.warehouse.store import RUN_COUNT_COLUMNS, Warehouse

ROLLED_BACK = "ROLLED_BACK"


def _compute_daily_checksums(df: DataFrame) -> DataFrame:
    """Compute the row count (``records``) and ``checksum`` per batch and incident date."""
    return (
        df.select(BATCH, INCIDENT_DATE, fingerprint(RUN_COLUMNS).alias("record"))
        .groupBy(BATCH, INCIDENT_DATE)
        .agg(F.count("*").alias("records"), checksum("record").alias("checksum"))
    )


def _compute_batch_checksums(daily_df: DataFrame, prefix: str) -> DataFrame:
    """Roll up daily counts and checksums per batch, as ``<prefix>_rows`` and ``<prefix>_sum``."""
    return daily_df.groupBy(BATCH).agg(
        F.sum("records").alias(f"{prefix}_rows"),
        combine_checksums("checksum").alias(f"{prefix}_sum"),
    )


def reconcile(warehouse: Warehouse, loads: Collection[str] | None = None) -> DataFrame:
    """Return row counts and two check results for each logged batch in ``loads`` (default: all).

    ``staging_balances`` is true if the Bronze and Silver counts match the run log and, unless the
    batch entered at Silver, the Bronze count equals Silver plus rejects plus quarantine.
    ``facts_match`` is true if the fact count matches the run log and the facts contain the same
    records as the Silver rows eligible for Gold; intentional restatements also make it false.
    A rolled-back batch has status ``ROLLED_BACK`` and must have no remaining rows. Both sides are
    pre-aggregated to a checksum per batch and day before the date bounds are applied, so no
    row-level data is shuffled.
    """
    rolled_back_df = (
        warehouse.rolled_back().distinct().withColumn("undone", F.lit(True))
    )
    rollback_overrides = {
        name: F.when(F.col("undone"), value).otherwise(F.col(name))
        for name, value in {
            "status": ROLLED_BACK,
            **dict.fromkeys(RUN_COUNT_COLUMNS, 0),
        }.items()
    }
    runs_df = (
        warehouse.run_log.read(loads)
        .join(rolled_back_df, BATCH, "left")
        .withColumns(rollback_overrides)
    )
    silver_df = warehouse.silver.read(loads)
    expected_daily_df = within_bounds(
        _compute_daily_checksums(silver_df), runs_df.filter(F.col("status") == SUCCESS)
    )
    actual_daily_df = _compute_daily_checksums(warehouse.facts.read(loads))
    rejects_df = warehouse.rejects.read(loads)
    quarantine_df = warehouse.quarantine.read(loads)
    counts_df = with_row_counts(
        runs_df.select(BATCH, "status", *RUN_COUNT_COLUMNS),
        BATCH,
        bronze_rows=warehouse.bronze.read(loads),
        silver_rows=silver_df,
        set_aside_rows=rejects_df.select(BATCH).union(quarantine_df.select(BATCH)),
    )
    matches_run_log = F.expr("bronze_rows = staged_raw AND silver_rows = staged_clean")
    counts_balance = F.expr(
        "bronze_rows = silver_rows + set_aside_rows OR extracted IS NULL"
    )
    return (
        counts_df.join(
            _compute_batch_checksums(expected_daily_df, "due"), BATCH, "left"
        )
        .join(_compute_batch_checksums(actual_daily_df, "fact"), BATCH, "left")
        .fillna(0, subset=["due_rows", "fact_rows"])
        .withColumn("staging_balances", matches_run_log & counts_balance)
        .withColumn(
            "facts_match", F.expr("fact_rows = loaded AND due_sum <=> fact_sum")
        )
        .drop(*RUN_COUNT_COLUMNS, "due_sum", "fact_sum")
    )
