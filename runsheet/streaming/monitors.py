"""Stateful streaming transformations. No watermark is used, as incidents can arrive years late."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.dates import week_start
from runsheet.functions.records import fingerprint
from runsheet.operators.checks import (
    FAIL,
    QUALITY_GATE_CHECKS,
    HARD,
    PASS,
    WARN,
    any_check_failed,
    compute_check_counts,
)
from runsheet.plans.history.notices import CHANGE_DATE, clean_notices
from runsheet.plans.reports import measures
from runsheet.schema import AGENCY, BATCH, COUNTY, INCIDENT_DATE, LEVEL, RUN_COLUMNS


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``.

    Streaming deduplication runs after the shuffle, which would send every duplicate of a hot key to
    one task. To limit skew, a stateless map-side pass first deduplicates each Arrow batch.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table({"key": batch[key]}).flatten()
            indexed_keys = keys.append_column("place", pa.array(np.arange(len(keys))))
            groups = indexed_keys.group_by(keys.column_names, use_threads=False)
            yield batch.take(
                groups.aggregate([("place", "min")])["place_min"].to_numpy()
            )

    return df.mapInArrow(deduplicate_arrow_batches, df.schema).dropDuplicates([key])


def gate_status(staged_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Compute running quality gate counts and status. State: one row per batch."""
    joined_df = staged_df.join(batches_df.select(BATCH, "started_at"), BATCH, "left")
    status = F.when(any_check_failed(QUALITY_GATE_CHECKS, HARD), FAIL).when(
        any_check_failed(QUALITY_GATE_CHECKS, WARN), WARN
    )
    return compute_check_counts(joined_df).withColumn("status", status.otherwise(PASS))


def county_windows(facts_df: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Aggregate facts over sliding windows starting each Monday. State: one row per county and week.

    The windows are built from dates because Spark's time windows depend on the session time zone.
    """
    monday = week_start(INCIDENT_DATE)
    window_starts = F.array(
        *(F.date_sub(monday, 7 * week) for week in range(window_weeks))
    )
    return (
        facts_df.dropna(subset=[COUNTY, INCIDENT_DATE])
        .withColumn("window_start", F.explode(window_starts))
        .groupBy(COUNTY, "window_start")
        .agg(measures.incidents(), measures.naloxone_runs(), measures.mean_scene_mins())
    )


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each record. State: fingerprints only, not the field values."""
    fingerprinted_df = feed_df.select(
        *RUN_COLUMNS, fingerprint(RUN_COLUMNS).alias("record")
    )
    return _deduplicate_by_key(fingerprinted_df, "record").drop("record")


def current_levels(notices_df: DataFrame) -> DataFrame:
    """Return each agency's level from its latest-dated notices, or null if they conflict.

    State: the IDs of the notices seen so far, and one fixed-size row per agency.
    """
    level = F.lower(LEVEL).alias("level")
    latest_min = F.min(F.struct(-F.unix_date(CHANGE_DATE), level, LEVEL))
    latest_max = F.max(F.struct(CHANGE_DATE, level))
    in_conflict = latest_min["level"] != latest_max["level"]
    return (
        _deduplicate_by_key(clean_notices(notices_df), "change_id")
        .groupBy(AGENCY)
        .agg(
            latest_max[CHANGE_DATE].alias(CHANGE_DATE),
            F.when(~in_conflict, latest_min[LEVEL]).alias("current_level"),
            in_conflict.alias("in_conflict"),
            F.count("*").alias("notices"),
        )
    )
