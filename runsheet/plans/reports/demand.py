"""Incident demand by place and time. Facts are aggregated before any window or generator."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.operators.calendar import (
    SATURDAY,
    SUNDAY,
    build_calendar,
    calendar_year,
    in_calendar,
    is_weekend,
)
from runsheet.operators.dimensions import with_member_values
from runsheet.operators.ranks import build_histogram, percentile
from runsheet.plans.reports import measures
from runsheet.runtime import materialize
from runsheet.schema import (
    AGENCY,
    BATCH,
    DIM_COMPLAINT,
    COUNTY,
    DATE,
    DESTINATION_DATE,
    DIM_GEOGRAPHY,
    INCIDENT_DATE,
    INT,
    LEVEL,
    LOADED_AT,
    LOCATION,
    DIM_PROVIDER,
    SCENE_MINS,
    TINYINT,
    Dimension,
)


def summarize_by_county_year(facts: DataFrame) -> DataFrame:
    """Aggregate volume, injuries, transports, agencies and response times by county and year."""
    report = facts.groupBy(COUNTY, calendar_year()).agg(
        measures.incidents(),
        F.count_if(F.col("injury_flg") == "YES").alias("injuries"),
        F.count(DESTINATION_DATE).alias("transports"),
        F.count_distinct(AGENCY).alias("agencies"),
        measures.mean_scene_mins(),
        measures.mean_destination_mins(),
    )
    return report.withColumn("year_share", measures.share_within("year"))


def summarize_county_year_response(runs: DataFrame) -> DataFrame:
    """Aggregate typed runs into incident counts and mean scene minutes by county and year."""
    aggregates = measures.incidents(), measures.timed(), measures.mean_scene_mins()
    return runs.groupBy(COUNTY, calendar_year()).agg(*aggregates)


def calendar_days(facts: DataFrame) -> DataFrame:
    """Return every calendar day with its incident count, including days with no incidents."""
    daily = facts.filter(in_calendar()).groupBy(F.col(INCIDENT_DATE).alias("full_date"))
    daily = daily.agg(measures.incidents(), measures.mean_scene_mins())
    calendar = build_calendar(facts.sparkSession)
    days = calendar.join(daily, "full_date", "left").fillna({"incidents": 0})
    return days.select(*calendar.columns, "incidents", "mean_scene_mins")


def _filter_valid_county_and_date(facts: DataFrame) -> DataFrame:
    return facts.filter(F.isnotnull(COUNTY) & in_calendar())


def compute_rolling_volume(facts: DataFrame) -> DataFrame:
    """Compute rolling 7 and 28-day metrics for each day from a county's first to last incident."""
    day = F.unix_date(INCIDENT_DATE).alias("day")
    county_window = Window.partitionBy(COUNTY).orderBy("day")
    daily = _filter_valid_county_and_date(facts).groupBy(COUNTY, day)
    daily = daily.agg(measures.incidents(), measures.timed(), measures.scene_mins())

    # Fill date gaps by exploding each row over the days up to the county's next incident.
    gap_end = F.coalesce(F.lead("day").over(county_window) - 1, "day")
    sum_cols = ("incidents", "timed", "scene_mins")
    zero_fill = {
        name: F.when(F.col("quiet") == 0, F.col(name)).otherwise(0) for name in sum_cols
    }
    gap_filled = (
        daily.withColumn("until", gap_end)
        .select(
            COUNTY,
            *sum_cols,
            F.posexplode(F.sequence("day", "until")).alias("quiet", "day"),
        )
        .withColumns(zero_fill)
    )

    def rolling_sum(name: str, days: int) -> Column:
        return F.sum(name).over(county_window.rowsBetween(1 - days, 0))

    return gap_filled.select(
        COUNTY,
        F.date_from_unix_date("day").alias("full_date"),
        "incidents",
        rolling_sum("incidents", 7).alias("incidents_7d"),
        rolling_sum("incidents", 28).alias("incidents_28d"),
        F.try_divide(rolling_sum("scene_mins", 28), rolling_sum("timed", 28)).alias(
            "mean_scene_28d"
        ),
    )


def compute_weekday_demand(facts: DataFrame) -> DataFrame:
    """Compute mean daily incidents by county and day of week over the facts' date range."""
    weekday_stats = materialize(
        _filter_valid_county_and_date(facts)
        .groupBy(COUNTY, F.dayofweek(INCIDENT_DATE).alias("day_of_week"))
        .agg(
            measures.incidents(),
            measures.mean_scene_mins(),
            F.min(INCIDENT_DATE).alias("first"),
            F.max(INCIDENT_DATE).alias("last"),
        )
    )
    date_bounds = F.struct(F.min("first").alias("first"), F.max("last").alias("last"))
    period = weekday_stats.agg(date_bounds).scalar()

    weekday = F.col("day_of_week")
    offset_days = F.pmod(weekday - F.dayofweek("period.first"), 7)
    num_days = (
        F.floor((F.datediff("period.last", "period.first") - offset_days) / 7) + 1
    )
    all_weekdays = F.explode(F.sequence(F.lit(SUNDAY), F.lit(SATURDAY))).alias(
        "day_of_week"
    )
    return (
        weekday_stats.select(COUNTY)
        .distinct()
        .select(COUNTY, all_weekdays, period.alias("period"))
        .join(weekday_stats, [COUNTY, "day_of_week"], "left")
        .fillna({"incidents": 0})
        .select(
            COUNTY,
            weekday.cast(TINYINT),
            is_weekend(weekday).alias("is_weekend"),
            "incidents",
            num_days.alias("calendar_days"),
            F.try_divide("incidents", num_days).alias("incidents_per_day"),
            "mean_scene_mins",
        )
    )


def cube(facts: DataFrame, dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Aggregate all 16 grouping sets of year and the dimensions' county, location and level.

    ``total_mask`` is the grouping ID: one bit per rolled-up attribute, with year as the highest.
    Facts are pre-aggregated to the finest grain, so only those groups are expanded 16 times.
    """
    attributes = {DIM_GEOGRAPHY: COUNTY, DIM_COMPLAINT: LOCATION, DIM_PROVIDER: LEVEL}
    projected = facts.select(
        calendar_year(), SCENE_MINS, *(dim.key for dim in attributes)
    )
    lookup_cols = {dimension: F.col(name) for dimension, name in attributes.items()}
    group_cols = ["year", *attributes.values()]
    return (
        with_member_values(projected, dimensions, lookup_cols)
        .groupBy(*group_cols)
        .agg(measures.incidents(), measures.timed(), measures.scene_mins())
        .cube(*group_cols)
        .agg(
            F.grouping_id().cast(INT).alias("total_mask"),
            F.sum("incidents").alias("incidents"),
            F.try_divide(F.sum("scene_mins"), F.sum("timed")).alias("mean_scene_mins"),
        )
        .select("total_mask", *group_cols, "incidents", "mean_scene_mins")
    )


def compute_load_lags(facts: DataFrame) -> DataFrame:
    """Compute each batch's load lag and count the facts dated before its ``prior_mark``.

    ``prior_mark`` is the high watermark: the latest incident date in all earlier batches. An
    incremental load starting from it would have skipped those late-arriving facts.
    """
    lag = F.datediff(F.col(LOADED_AT).cast(DATE), INCIDENT_DATE)
    dated_facts = facts.dropna(subset=[INCIDENT_DATE])
    lag_counts = materialize(
        dated_facts.groupBy(BATCH, INCIDENT_DATE, lag.alias("lag")).count()
    )
    # This window is unpartitioned, but its input is only one row per batch.
    prior_batches_window = Window.orderBy(BATCH).rowsBetween(
        Window.unboundedPreceding, -1
    )
    batch_stats = (
        build_histogram(
            lag_counts,
            [BATCH],
            "lag",
            F.max(INCIDENT_DATE).alias("latest"),
            weight="count",
        )
        .groupBy(BATCH)
        .agg(
            F.sum("frequency").alias("facts"),
            percentile("lag", 50).alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.max("latest").alias("latest"),
        )
        .withColumn("prior_mark", F.max("latest").over(prior_batches_window))
        .drop("latest")
    )
    late_count = F.when(
        F.col(INCIDENT_DATE) < F.col("prior_mark"), F.col("count")
    ).otherwise(0)
    by_batch = lag_counts.join(batch_stats, BATCH).groupBy(*batch_stats.columns)
    return by_batch.agg(F.sum(late_count).alias("behind_mark"))
