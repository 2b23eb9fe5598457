"""Forecast monthly incident counts per county."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.runtime import materialize
from runsheet.schema import COUNTY, INCIDENT_DATE

# Exponential decay per year, applied to past counts when computing a county's share.
YEARLY_DECAY = 0.7
# Pseudocount added to each month to flatten seasonality estimated from sparse data.
SEASON_SMOOTHING = 100
# Regularization added to the variance of the fitted years, so a single full year has no trend.
TREND_DAMPING = 0.01


def _project_yearly_total(monthly_counts: DataFrame, year: int) -> Column:
    """Extrapolate the total for ``year`` by weighted linear regression on the yearly totals.

    A year with under half the facts of the largest year is probably incomplete. Its weight falls
    with the fourth power of its total, so a few isolated records cannot distort the trend.
    """
    yearly_totals = monthly_counts.groupBy((F.col("year") - year).alias("age")).agg(
        F.sum("count").alias("total")
    )
    year_offset, total = F.col("age"), F.col("total")
    weight = (
        F.least(2 * total / yearly_totals.agg(F.max(total)).scalar(), F.lit(1.0)) ** 4
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value) / F.sum("weight")

    variance = (
        weighted_mean(year_offset * year_offset)
        - weighted_mean(year_offset) ** 2
        + TREND_DAMPING
    )
    slope = (
        weighted_mean(year_offset * total)
        - weighted_mean(year_offset) * weighted_mean(total)
    ) / variance
    projection = F.greatest(
        weighted_mean(total) - slope * weighted_mean(year_offset), F.lit(0.0)
    )
    return yearly_totals.withColumn("weight", weight).agg(projection).scalar()


def forecast_year(facts: DataFrame, year: int) -> DataFrame:
    """Return forecast and actual incidents per month of ``year`` for each previously seen county.

    Most counties are too small to estimate their own trend or seasonality. The forecast is
    therefore top-down: the projected yearly total, times the month's seasonal share, times the
    county's recency-weighted share.
    """
    monthly_counts = materialize(
        facts.filter(
            F.isnotnull(COUNTY) & (F.col(INCIDENT_DATE) < date(year + 1, 1, 1))
        )
        .groupBy(
            COUNTY,
            F.year(INCIDENT_DATE).alias("year"),
            F.month(INCIDENT_DATE).alias("month"),
        )
        .count()
    )
    training = monthly_counts.filter(F.col("year") < year)
    projected_total = _project_yearly_total(training, year)

    seasonal_counts = training.groupBy("month").agg(F.sum("count").alias("in_month"))
    smoothed_total = training.agg(F.sum("count")).scalar() + 12 * SEASON_SMOOTHING
    month_share = (F.zeroifnull("in_month") + SEASON_SMOOTHING) / smoothed_total

    decayed_count = F.sum(F.col("count") * F.pow(YEARLY_DECAY, year - F.col("year")))
    county_counts = training.groupBy(COUNTY).agg(decayed_count.alias("recent"))
    county_share = F.col("recent") / training.agg(decayed_count).scalar()

    return (
        county_counts.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(seasonal_counts, "month", "left")
        .join(monthly_counts.filter(F.col("year") == year), [COUNTY, "month"], "left")
        .select(
            COUNTY,
            F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
            F.zeroifnull("count").alias("actual_incidents"),
            F.zeroifnull(projected_total * month_share * county_share).alias(
                "forecast_incidents"
            ),
        )
    )
