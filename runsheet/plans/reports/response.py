"""Response time reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.operators.calendar import FIRST_DAY, LAST_DAY
from runsheet.operators.effects import fit_adjusted_means
from runsheet.operators.ranks import build_histogram, percentile
from runsheet.plans.reports import measures
from runsheet.runtime import materialize
from runsheet.schema import (
    COMPLAINT,
    COUNTY,
    DESTINATION_MINS,
    INCIDENT_DATE,
    INCIDENT_KEY,
    INT,
    LEVEL,
    DIM_PROVIDER,
    SCENE_MINS,
    SMALLINT,
    TINYINT,
)


def build_monthly_series(
    facts: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Aggregate volume and mean minutes by month in a date range, with prior-year values."""
    yoy_window = (
        Window.partitionBy("month")
        .orderBy(F.col("year").cast(INT))
        .rangeBetween(-1, -1)
    )
    return (
        facts.filter(F.col(INCIDENT_DATE).between(first_day, last_day))
        .groupBy(
            F.year(INCIDENT_DATE).cast(SMALLINT).alias("year"),
            F.month(INCIDENT_DATE).cast(TINYINT).alias("month"),
        )
        .agg(
            measures.incidents(),
            F.count(SCENE_MINS).alias("scene_timed"),
            F.count(DESTINATION_MINS).alias("destination_timed"),
            measures.mean_scene_mins(),
            measures.mean_destination_mins(),
        )
        .withColumn("incidents_year_before", F.max("incidents").over(yoy_window))
        .withColumn("mean_scene_year_before", F.max("mean_scene_mins").over(yoy_window))
    )


def summarize_by_provider(
    facts: DataFrame, providers: DataFrame, target_mins: int = 8
) -> DataFrame:
    """Aggregate volume and response times by provider; unmatched facts share a null-keyed row."""
    group_cols = [DIM_PROVIDER.key, *DIM_PROVIDER.natural_key, "is_current"]
    on_time_share = F.try_divide(
        F.count_if(F.col(SCENE_MINS) <= target_mins), F.count(SCENE_MINS)
    )
    return (
        facts.select(
            F.col(DIM_PROVIDER.key).alias("named_key"), SCENE_MINS, DESTINATION_MINS
        )
        .join(providers, F.col("named_key") == F.col(DIM_PROVIDER.key), "left")
        .groupBy(*group_cols)
        .agg(
            measures.incidents(),
            measures.timed(),
            measures.mean_scene_mins(),
            measures.mean_destination_mins(),
            on_time_share.alias("on_time_share"),
        )
    )


def compute_exact_percentiles(facts: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles of scene minutes by county and service level."""
    return (
        build_histogram(facts.dropna(subset=[SCENE_MINS]), [COUNTY, LEVEL], SCENE_MINS)
        .groupBy(COUNTY, LEVEL)
        .agg(
            F.sum("frequency").alias("timed"),
            *(
                percentile(SCENE_MINS, rank).alias(f"p{rank}_mins")
                for rank in (50, 90, 99)
            ),
            F.max(SCENE_MINS).alias("max_mins"),
        )
    )


def find_response_outliers(facts: DataFrame) -> DataFrame:
    """Return runs more than three interquartile ranges above their county's upper quartile."""
    valid_facts = facts.dropna(subset=[COUNTY, SCENE_MINS])
    q1, q3 = (percentile(SCENE_MINS, percent).cast(INT) for percent in (25, 75))
    thresholds = build_histogram(valid_facts, [COUNTY], SCENE_MINS).groupBy(COUNTY)
    thresholds = materialize(thresholds.agg((q3 + 3 * (q3 - q1)).alias("fence_mins")))
    outliers = valid_facts.join(thresholds, COUNTY).filter(
        F.col(SCENE_MINS) > F.col("fence_mins")
    )
    return outliers.select(INCIDENT_KEY, COUNTY, SCENE_MINS, "fence_mins")


def adjust_for_complaint_mix(facts: DataFrame) -> DataFrame:
    """Return each county's mean scene minutes, both raw and adjusted for complaint mix."""
    stratum_stats = (
        facts.dropna(subset=[COUNTY, COMPLAINT, SCENE_MINS])
        .groupBy(F.col(COUNTY).alias("group"), F.col(COMPLAINT).alias("stratum"))
        .agg(F.count("*").alias("weight"), F.avg(SCENE_MINS).alias("mean"))
    )
    return fit_adjusted_means(stratum_stats).toDF(
        COUNTY, "timed", "mean_scene_mins", "adjusted_mins"
    )
