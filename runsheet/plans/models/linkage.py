"""Record linkage for runs of the same emergency, which have no shared identifier in the feed.

Runs are linked when they match on values too rare to coincide by chance. Each rule is a group-by
that links runs to the group's minimum key rather than pairwise, and connected components merge the
links across rules. Coincidental matches become more likely as more runs share a day and county, so
groups with a high risk of a false match are reported as ambiguous instead of linked or dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import fingerprint
from runsheet.operators.frames import join_summary, union_all
from runsheet.operators.graphs import connected_components
from runsheet.runtime import run_concurrently, materialize
from runsheet.schema import (
    AGENCY,
    COMPLAINT,
    COUNTY,
    IMPRESSION,
    INCIDENT_DATE,
    INCIDENT_KEY,
    RUN_COLUMNS,
    SCENE_MINS,
    SYMPTOM,
)


@dataclass(frozen=True)
class MatchRule:
    """Match runs with the same ``scope`` (blocking key) and equal, non-null ``evidence`` values."""

    scope: tuple[str, ...]
    evidence: tuple[str, ...]


# Units attending the same patient report the same complaint and findings, but their own times.
SAME_PATIENT_RULE = MatchRule((INCIDENT_DATE, COUNTY), (COMPLAINT, SYMPTOM, IMPRESSION))
# An amended record keeps the unit's dispatch and response, while findings and outcomes change.
SAME_DISPATCH_RULE = MatchRule((INCIDENT_DATE, COUNTY, AGENCY), (COMPLAINT, SCENE_MINS))


def _find_matches(records: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each ``node`` matched by ``rule``, with its group's minimum node and ``chance``."""
    match_cols = [*rule.scope, *rule.evidence]
    complete_records = records.dropna(subset=match_cols)
    match_groups = (
        complete_records.groupBy(*match_cols)
        .agg(F.min("node").alias("other"), F.count("*").alias("matched"))
        .filter(F.col("matched") > 1)
    )
    scope_counts = complete_records.groupBy(*rule.scope).agg(
        (F.count("*") - 1).alias("rivals")
    )
    match_groups = join_summary(match_groups, scope_counts, list(rule.scope))

    # Expected number of other records in the scope that would match if values were drawn at random.
    chance = F.col("rivals")
    record_count = complete_records.agg(F.count("*")).scalar()
    for name in rule.evidence:
        frequencies = complete_records.groupBy(name).agg(
            F.count("*").alias(f"with_{name}")
        )
        match_groups = join_summary(match_groups, frequencies, name)
        chance = chance * (F.col(f"with_{name}") - F.col("matched") + 1) / record_count
    scored_groups = materialize(
        match_groups.select(*match_cols, "other", chance.alias("chance"))
    )
    return materialize(
        complete_records.join(scored_groups, match_cols).select(
            "node", "other", "chance"
        )
    )


def linked_runs(
    facts: DataFrame,
    rules: Sequence[MatchRule] = (SAME_PATIENT_RULE, SAME_DISPATCH_RULE),
    max_chance: float = 0.005,
) -> DataFrame:
    """Return each fact with its ``emergency_key``, the minimum key among its linked runs.

    Exact duplicates are always linked, and are deduplicated before the rules are applied.
    ``linked_runs`` is the emergency's fact count, and ``is_first_run`` marks one row per emergency.

    A group's ``chance`` is the expected number of unrelated runs that match it. Groups above
    ``max_chance`` are not linked. If such a group spans several emergencies, its runs get the
    group's minimum key as ``ambiguous_key``. A run in several such groups reports the one with the
    lowest ``chance``.
    """
    output_cols = [INCIDENT_KEY, INCIDENT_DATE, COUNTY, AGENCY]
    match_cols = sorted({name for rule in rules for name in rule.scope + rule.evidence})
    facts = facts.withColumn("record", fingerprint((*RUN_COLUMNS, AGENCY)))
    records = materialize(
        facts.groupBy("record", *match_cols).agg(
            F.min(INCIDENT_KEY).alias("node"), F.count("*").alias("copies")
        )
    )
    match_tasks = (partial(_find_matches, records, rule) for rule in rules)
    matches = union_all(run_concurrently(facts.sparkSession, match_tasks))
    is_confident = F.col("chance") <= max_chance
    components = connected_components(
        matches.filter(is_confident).select("node", "other")
    )

    component_key = F.coalesce("component", "node")
    weak_matches = matches.filter(~is_confident).join(components, "node", "left")
    spans_components = (F.min(component_key) < F.max(component_key)).alias("divided")
    ambiguous_groups = (
        weak_matches.groupBy("other", "chance").agg(spans_components).filter("divided")
    )
    ambiguous_by_node = join_summary(
        weak_matches, ambiguous_groups, ["other", "chance"]
    ).groupBy("node")
    matched_records = (
        records.join(components, "node", "left")
        .join(
            ambiguous_by_node.agg(F.min(F.struct("chance", "other")).alias("doubt")),
            "node",
            "left",
        )
        .filter(F.isnotnull("component") | F.isnotnull("doubt") | (F.col("copies") > 1))
        .select("record", "copies", "doubt", component_key.alias("emergency_key"))
    )
    run_counts = matched_records.groupBy("emergency_key").agg(
        F.sum("copies").alias("linked_runs")
    )
    matched_records = materialize(
        join_summary(matched_records, run_counts, "emergency_key")
    )
    emergency_key = F.coalesce("emergency_key", INCIDENT_KEY)
    return facts.join(matched_records, "record", "left").select(
        *output_cols,
        emergency_key.alias("emergency_key"),
        F.coalesce("linked_runs", F.lit(1)).alias("linked_runs"),
        (emergency_key == F.col(INCIDENT_KEY)).alias("is_first_run"),
        F.col("doubt.other").alias("ambiguous_key"),
        "doubt.chance",
    )
