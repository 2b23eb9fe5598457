"""Detection of statistically significant gaps in agency reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.runtime import materialize
from runsheet.schema import AGENCY, INCIDENT_DATE


def _build_activity_timeline(active_days: DataFrame) -> DataFrame:
    """Compute activity-weighted elapsed days at each day's start (``dawn``) and end (``dusk``).

    Each day is weighted by its number of reporting agencies relative to a typical day, capped at 1.
    Years containing only stray records or mistyped dates therefore carry almost no weight. The
    unpartitioned window processes just one row per calendar day.
    """
    daily_counts = active_days.groupBy(INCIDENT_DATE).count()
    agency_count = F.col("count")
    cumulative_window = Window.orderBy(INCIDENT_DATE)
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    typical_count = F.sum(agency_count * agency_count).over(global_window) / F.sum(
        agency_count
    ).over(global_window)
    cumulative_weight = F.sum("length").over(cumulative_window)
    return daily_counts.withColumn(
        "length", F.least(agency_count / typical_count, F.lit(1.0))
    ).select(
        INCIDENT_DATE,
        (cumulative_weight - F.col("length")).alias("dawn"),
        cumulative_weight.alias("dusk"),
        F.sum("length").over(global_window).alias("last_dusk"),
        F.max(INCIDENT_DATE).over(global_window).alias("last_day"),
        F.sum(agency_count).over(global_window).alias("stretches"),
    )


def find_reporting_gaps(runs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return the gaps expected to occur by chance fewer than ``alpha`` times in all of ``runs``.

    Each agency is observed from its first run to the last day on which any agency reported. For the
    gap after each active day, we bound the probability that it would be empty if the agency's
    active days were randomly distributed. This avoids estimating a reporting rate, which the gap
    itself would bias downward. ``chance`` is that bound times the number of gaps tested (Bonferroni
    correction), so false positives do not grow with data volume. Runs are deduplicated to one row
    per agency and day before any window is applied.
    """
    day = F.col(INCIDENT_DATE)
    active_days = materialize(runs.select(AGENCY, day).dropna().distinct())
    agency_window = Window.partitionBy(AGENCY)
    ordered_window = agency_window.orderBy(day)
    next_active_day = F.lead(day).over(ordered_window)
    gap_length = F.coalesce(F.lead("dawn").over(ordered_window), "last_dusk") - F.col(
        "dusk"
    )
    gaps = active_days.join(
        materialize(_build_activity_timeline(active_days)), INCIDENT_DATE
    ).withColumns(
        {
            "quiet": F.round(gap_length, 6),
            "last_silent_day": F.coalesce(F.date_sub(next_active_day, 1), "last_day"),
            "still_silent": next_active_day.isNull(),
        }
    )

    gap_length = F.col("quiet")
    active_count = F.count("*").over(agency_window)
    observed_days = active_count + F.sum(gap_length).over(agency_window)
    probability = F.least(
        (1 - gap_length / observed_days) ** (active_count - 1),
        (1 - active_count / observed_days) ** gap_length,
    )
    return gaps.select(
        AGENCY,
        F.date_add(day, 1).alias("first_silent_day"),
        "last_silent_day",
        F.datediff("last_silent_day", day).alias("silent_days"),
        (gap_length * active_count / (observed_days - gap_length)).alias(
            "expected_active_days"
        ),
        (probability * F.col("stretches")).alias("chance"),
        "still_silent",
    ).filter(F.col("chance") < alpha)
