"""Dashboard metrics from mergeable sketches and histograms that do not grow with the fact count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import distinct_sketch
from runsheet.operators.frames import value_counts
from runsheet.operators.ranks import build_histogram, percentile
from runsheet.plans.reports import measures
from runsheet.schema import (
    AGENCY,
    COUNTY,
    IMPRESSION,
    INCIDENT_DATE,
    MINUTES_COLUMNS,
    SYMPTOM,
)

SKETCHES_PER_MERGE = 256


def compute_travel_time_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile of both travel times by county and year.

    Whole minutes have low cardinality, so a histogram is smaller and faster to merge than a
    quantile sketch, and it is exact.
    """
    group_cols = [COUNTY, "incident_year", "measure"]
    valid_facts = facts.dropna(subset=[COUNTY, INCIDENT_DATE])
    valid_facts = valid_facts.withColumn("incident_year", F.year(INCIDENT_DATE))
    counts = value_counts(valid_facts, MINUTES_COLUMNS, per=group_cols[:2]).toDF(
        *group_cols, "mins", "runs"
    )
    return (
        build_histogram(counts.dropna(), group_cols, "mins", weight="runs")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("timed"),
            percentile("mins", 50).alias("p50_mins"),
            percentile("mins", 90).alias("p90_mins"),
        )
    )


def estimate_frequent_findings(facts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate which symptom and impression pairs make up at least ``min_share`` of the facts.

    The frequent-items sketch's error is below ``min_share / 5``, so a threshold of
    ``0.75 * min_share`` keeps every such pair and excludes any below ``min_share / 2``.
    """
    max_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    pair_key = F.concat_ws(":", F.length(SYMPTOM).cast("string"), SYMPTOM, IMPRESSION)
    # Merge in two stages so the final task does not receive a sketch from every input task.
    sketches = (
        facts.dropna(subset=[SYMPTOM, IMPRESSION])
        .withColumn("tier", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("tier")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", pair_key, F.lit(max_tracked)
            ).alias("sketch"),
            measures.incidents(),
        )
        # Group by a constant so empty input yields no rows; a global merge would fail on it.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", F.lit(max_tracked)).alias(
                "sketch"
            ),
            F.sum("incidents").alias("total_facts"),
        )
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", F.lit(top_k))
    )
    key_parts = F.split("item", ":", 2)
    symptom_length = key_parts[0].cast("int")
    pair_text = key_parts[1]
    return (
        sketches.select(estimates, "total_facts")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_facts"))
        .select(
            F.left(pair_text, symptom_length).alias(SYMPTOM),
            F.substr(pair_text, symptom_length + 2).alias(IMPRESSION),
            F.col("count").alias("approx_incidents"),
            "total_facts",
        )
    )


def agency_sketches(facts: DataFrame) -> DataFrame:
    """Return the fact count and an HLL sketch of distinct agencies per county and month."""
    return (
        facts.dropna(subset=[COUNTY, INCIDENT_DATE, AGENCY])
        .groupBy(COUNTY, F.trunc(INCIDENT_DATE, "month").alias("month_start"))
        .agg(measures.incidents(), distinct_sketch(AGENCY).alias("agencies"))
    )


def estimate_active_agencies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct agencies by county-year, county, year and overall from monthly sketches."""
    grain = F.get(
        F.lit(["county_year", "county", "year", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.withColumn("incident_year", F.year("month_start"))
        .cube(COUNTY, "incident_year")
        .agg(
            grain.alias("grain"),
            F.sum("incidents").alias("incidents"),
            F.hll_sketch_estimate(F.hll_union_agg("agencies")).alias("approx_agencies"),
        )
        .select("grain", COUNTY, "incident_year", "incidents", "approx_agencies")
    )
