"""Queries over a stored level history, which may contain gaps, overlaps and incorrect flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import explode_with_label
from runsheet.operators.ranks import with_lead
from runsheet.operators.spans import (
    FOR_EVER,
    SINCE_EVER,
    epoch_day,
    resolve_overlapping_spans,
    with_value_as_of,
)
from runsheet.plans.history.notices import CHANGE_DATE, VERSION_KEY
from runsheet.schema import AGENCY, INCIDENT_DATE, INCIDENT_KEY, INT, LEVEL, SCENE_MINS

# An agency's versions with the same start date are sorted in blocks of at most 2 ** 16 keys.
KEY_BLOCK_BITS = 16


def _with_next_version_value(versions: DataFrame, value: Column) -> DataFrame:
    """Add ``successor``, the ``value`` of the agency's next version by start date and then key."""
    key_block = F.shiftright(VERSION_KEY, KEY_BLOCK_BITS)
    df = versions.withColumns({"block": key_block, "value": value})
    return with_lead(
        df, [AGENCY], ["effective_from", "block", VERSION_KEY], "value", "successor"
    )


def lookup_certified_levels(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the agency's certified level for each fact as of the incident date, or null.

    An agency's first version also covers all earlier dates, since history only starts when the
    agency was first recorded. Where versions overlap, the latest start takes precedence.
    """
    version_struct = F.struct("effective_from", VERSION_KEY, LEVEL)
    end_day = F.coalesce(epoch_day("effective_to"), F.lit(FOR_EVER))
    spans = versions.select(
        AGENCY,
        epoch_day("effective_from").alias("start"),
        end_day.alias("end"),
        version_struct.alias("value"),
    )
    first_spans = spans.groupBy(AGENCY).agg(
        F.min(F.struct("value", "end")).alias("first")
    )
    spans = spans.union(
        first_spans.select(AGENCY, F.lit(SINCE_EVER), "first.end", "first.value")
    )
    resolved_spans = resolve_overlapping_spans(spans, AGENCY)
    certified_level = F.col(f"value.{LEVEL}")
    return with_value_as_of(facts, INCIDENT_DATE, resolved_spans, AGENCY).select(
        INCIDENT_KEY,
        f"value.{VERSION_KEY}",
        certified_level.alias("certified_level"),
        (F.lower(certified_level) != F.lower(LEVEL)).alias("level_differs"),
    )


def find_interval_problems(versions: DataFrame) -> DataFrame:
    """Return one row per version and problem: 'gap', 'overlap', 'empty' or 'flag'.

    Gaps and overlaps are measured against the agency's next version.
    """
    end_date = F.col("effective_to")
    next_start = F.col("successor")
    days_off = F.abs(F.datediff(end_date, next_start))
    null_days = F.lit(None).cast(INT)
    overlaps_next = next_start.isNotNull() & (
        end_date.isNull() | (end_date > next_start)
    )
    checks = {
        "gap": {"found": end_date < next_start, "days_off": days_off},
        "overlap": {"found": overlaps_next, "days_off": days_off},
        "empty": {"found": end_date <= F.col("effective_from"), "days_off": null_days},
        "flag": {
            "found": F.col("is_current") != end_date.isNull(),
            "days_off": null_days,
        },
    }
    return (
        _with_next_version_value(versions, F.col("effective_from"))
        .select(VERSION_KEY, AGENCY, explode_with_label("problem", checks))
        .filter("found")
        .select(VERSION_KEY, "problem", AGENCY, "days_off")
    )


def compute_level_change_effects(
    facts: DataFrame, versions: DataFrame, window_days: int = 180
) -> DataFrame:
    """Compute the agency's timed run count and mean minutes to the scene in the ``window_days``
    before and after each level change. The change date falls in the after window."""
    level_changes = (
        _with_next_version_value(
            versions, F.struct(VERSION_KEY, "effective_from", LEVEL)
        )
        .select(
            f"successor.{VERSION_KEY}",
            AGENCY,
            F.col("successor.effective_from").alias(CHANGE_DATE),
            F.col(LEVEL).alias("old_level"),
            F.col(f"successor.{LEVEL}").alias("new_level"),
        )
        .filter(F.lower("old_level") != F.lower("new_level"))
    )
    daily_totals = (
        facts.dropna(subset=[AGENCY, INCIDENT_DATE, SCENE_MINS])
        .groupBy(AGENCY, INCIDENT_DATE)
        .agg(F.count("*").alias("runs"), F.sum(SCENE_MINS).alias("minutes"))
        .withColumn("period", F.floor(F.unix_date(INCIDENT_DATE) / window_days))
    )
    # Bin the range join: both windows fit within three periods, which bounds the fan-out per date.
    period = F.floor(F.unix_date(CHANGE_DATE) / window_days)
    start_dates = versions.select(
        AGENCY, F.col("effective_from").alias(CHANGE_DATE)
    ).distinct()
    binned_dates = start_dates.withColumn(
        "period", F.explode(F.array(period - 1, period, period + 1))
    )

    day_offset = F.datediff(INCIDENT_DATE, CHANGE_DATE)
    windows = {
        "before": day_offset.between(-window_days, -1),
        "after": day_offset.between(0, window_days - 1),
    }
    run_counts = {
        name: F.sum(F.when(in_window, F.col("runs")))
        for name, in_window in windows.items()
    }
    total_minutes = {
        name: F.sum(F.when(in_window, F.col("minutes")))
        for name, in_window in windows.items()
    }
    window_stats = (
        binned_dates.join(daily_totals, [AGENCY, "period"])
        .groupBy(AGENCY, CHANGE_DATE)
        .agg(
            *(run_counts[name].alias(f"runs_{name}") for name in windows),
            *(
                (total_minutes[name] / run_counts[name]).alias(f"mean_{name}")
                for name in windows
            ),
        )
    )
    return (
        level_changes.join(window_stats, [AGENCY, CHANGE_DATE], "left")
        .select(
            *level_changes.columns,
            "runs_before",
            "runs_after",
            "mean_before",
            "mean_after",
        )
        .fillna(0, subset=["runs_before", "runs_after"])
    )
