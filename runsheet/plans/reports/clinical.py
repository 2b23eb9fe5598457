"""Clinical reports on complaints, crew impressions, treatments and patient outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.functions.dates import week_start
from runsheet.functions.text import is_no, is_yes
from runsheet.operators.frames import aggregate_and_unpivot, join_summary
from runsheet.operators.graphs import connected_components
from runsheet.operators.keys import with_surrogate_keys
from runsheet.operators.ranks import top_n_per_group
from runsheet.operators.spelling import find_one_edit_edges
from runsheet.plans.reports import measures
from runsheet.runtime import materialize
from runsheet.schema import (
    COMPLAINT,
    COUNTY,
    FLAG_COLUMNS,
    IMPRESSION,
    INCIDENT_DATE,
    SYMPTOM,
)


def rank_top_complaints(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` complaints per county and year, with their share of its incidents."""
    group_cols = [COUNTY, "incident_year"]
    counts = (
        facts.dropna(subset=[COUNTY, INCIDENT_DATE, COMPLAINT])
        .groupBy(COUNTY, F.year(INCIDENT_DATE).alias("incident_year"), COMPLAINT)
        .agg(measures.incidents())
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("incidents").alias("total"))
    ranked = top_n_per_group(
        counts, group_cols, [F.desc("incidents"), COMPLAINT], top_n, "complaint_rank"
    )
    county_share = (F.col("incidents") / F.col("total")).alias("county_share")
    return ranked.join(totals, group_cols).select(
        *group_cols, "complaint_rank", COMPLAINT, "incidents", county_share
    )


def compute_flag_rates(facts: DataFrame) -> DataFrame:
    """Count yes, no and unknown values per county, quarter and flag.

    ``yes_rate`` excludes unknown values from the denominator.
    """
    flag_aggs = {}
    for flag in FLAG_COLUMNS:
        yes_count = F.count_if(is_yes(flag))
        no_count = F.count_if(is_no(flag))
        flag_aggs[flag] = {
            "yes_count": yes_count,
            "no_count": no_count,
            "unknown_count": F.count("*") - yes_count - no_count,
            "yes_rate": F.try_divide(yes_count, yes_count + no_count),
        }
    dated_facts = facts.dropna(subset=[INCIDENT_DATE])
    dated_facts = dated_facts.withColumn(
        "quarter_start", F.trunc(INCIDENT_DATE, "quarter")
    )
    return aggregate_and_unpivot(
        dated_facts, [COUNTY, "quarter_start"], "flag_name", flag_aggs
    )


def summarize_outcome_paths(facts: DataFrame) -> DataFrame:
    """Aggregate incidents by destination type, ED disposition and hospital disposition."""
    path_cols = ["destination_type", "disposition_ed", "disposition_hospital"]
    return (
        facts.groupBy(*path_cols)
        .agg(measures.incidents(), measures.mean_destination_mins())
        .select(
            *path_cols,
            "incidents",
            measures.share_within(*path_cols[:1]).alias("destination_share"),
            measures.share_within(*path_cols[:2]).alias("ed_share"),
            "mean_destination_mins",
        )
    )


def compute_impression_lift(facts: DataFrame, min_incidents: int = 5) -> DataFrame:
    """Compute each impression's share per complaint and its ``lift`` over its overall share."""
    pairs = facts.dropna(subset=[COMPLAINT, IMPRESSION]).groupBy(COMPLAINT, IMPRESSION)
    pairs = materialize(pairs.agg(measures.incidents()))
    complaint_totals = pairs.groupBy(COMPLAINT).agg(
        F.sum("incidents").alias("with_complaint")
    )
    impression_totals = pairs.groupBy(IMPRESSION).agg(
        F.sum("incidents").alias("with_impression")
    )
    complaint_share = F.col("incidents") / F.col("with_complaint")
    overall_share = F.col("with_impression") / pairs.agg(F.sum("incidents")).scalar()
    frequent_pairs = pairs.filter(F.col("incidents") >= min_incidents)
    frequent_pairs = join_summary(frequent_pairs, complaint_totals, COMPLAINT)
    return join_summary(frequent_pairs, impression_totals, IMPRESSION).select(
        *pairs.columns,
        complaint_share.alias("complaint_share"),
        (complaint_share / overall_share).alias("lift"),
    )


def detect_naloxone_spikes(
    facts: DataFrame, lookback_weeks: int = 8, min_runs: int = 3
) -> DataFrame:
    """Return each county and week with naloxone use, flagging spikes.

    A spike has at least ``min_runs`` naloxone runs and more than twice the weekly mean of the
    previous ``lookback_weeks``.
    """
    county_window = Window.partitionBy(COUNTY).orderBy(F.unix_date("week_start"))
    weekly_runs = F.col("naloxone_runs")
    return (
        facts.dropna(subset=[COUNTY, INCIDENT_DATE])
        .groupBy(COUNTY, week_start(INCIDENT_DATE).alias("week_start"))
        .agg(measures.incidents(), measures.naloxone_runs())
        .filter(weekly_runs > 0)
        .withColumn(
            "prior_runs",
            F.sum(weekly_runs).over(county_window.rangeBetween(-7 * lookback_weeks, 0))
            - weekly_runs,
        )
        .withColumn(
            "is_spike",
            (weekly_runs >= min_runs)
            & (weekly_runs * lookback_weeks > 2 * F.col("prior_runs")),
        )
    )


def group_spelling_variants(facts: DataFrame, column: str = SYMPTOM) -> DataFrame:
    """Map each lowercased spelling to the most frequent spelling in its cluster.

    Clusters are the connected components of spellings that are one edit apart.
    """
    spelling_counts = (
        facts.groupBy(F.lower(column).alias("text")).agg(measures.incidents()).dropna()
    )
    spellings = materialize(with_surrogate_keys(spelling_counts, "node", above=0))
    components = connected_components(find_one_edit_edges(spellings))
    clustered_spellings = spellings.join(components, "node", "left").select(
        F.coalesce("component", "node").alias("group"),
        F.col("text").alias("spelling"),
        "incidents",
    )
    cluster_stats = clustered_spellings.groupBy("group").agg(
        F.min(F.struct(-F.col("incidents"), "spelling"))["spelling"].alias(
            "usual_spelling"
        ),
        F.count("*").alias("group_spellings"),
        F.sum("incidents").alias("group_incidents"),
    )
    return join_summary(clustered_spellings, cluster_stats, "group").drop("group")
