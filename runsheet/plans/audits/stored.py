"""Audits of warehouse tables, which have no enforced primary or foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.operators.constraints import check_key_uniqueness
from runsheet.operators.dimensions import (
    get_current_members,
    normalized_natural_key,
    with_member_values,
)
from runsheet.operators.frames import (
    aggregate_and_unpivot,
    join_null_safe,
    union_all,
    value_counts,
)
from runsheet.schema import (
    AGENCY,
    BATCH,
    DATE_COLUMNS,
    INCIDENT_DATE,
    INCIDENT_KEY,
    TEXT_COLUMNS,
    Dimension,
)


def unique_keys(
    facts: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    agency_versions: DataFrame,
) -> DataFrame:
    """Return one row per primary or natural key with its uniqueness status and duplicate counts."""
    constraints = {
        INCIDENT_KEY: (facts, [INCIDENT_KEY]),
        "agency_current": (agency_versions.filter("is_current"), [AGENCY]),
    }
    for dimension, members in dimensions.items():
        natural_key_constraint = (
            f"{dimension.name}_{'current' if dimension.versioned else 'name'}"
        )
        constraints[dimension.key] = members, [dimension.key]
        constraints[natural_key_constraint] = get_current_members(
            members, dimension
        ), normalized_natural_key(dimension)
    return union_all(
        check_key_uniqueness(df, key_cols).select(
            F.lit(name).alias("constraint_name"), "*"
        )
        for name, (df, key_cols) in constraints.items()
    )


def check_referential_integrity(
    facts: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count facts with null, orphaned, mismatched and valid keys per batch and dimension."""
    lookup_cols, metrics = {}, {}
    for dimension in dimensions:
        natural_key = F.array(*normalized_natural_key(dimension))
        member_col = f"{dimension.name}_member"
        lookup_cols[dimension] = natural_key.alias(member_col)
        metrics[dimension.name] = {
            "facts": F.count("*"),
            "null_keys": F.count_if(F.isnull(dimension.key)),
            "orphan_keys": F.count_if(
                F.isnotnull(dimension.key) & F.isnull(member_col)
            ),
            "wrong_keys": F.count_if(F.col(member_col) != natural_key),
            "good_keys": F.count_if(F.col(member_col) == natural_key),
        }
    enriched_facts = with_member_values(facts, dimensions, lookup_cols)
    return aggregate_and_unpivot(enriched_facts, [BATCH], "dimension", metrics)


def summarize_member_usage(
    facts: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return every dimension member with the count and date range of facts that reference it."""
    fact_keys = facts.withColumnsRenamed(
        {dimension.key: dimension.name for dimension in dimensions}
    )
    dimension_names = [dimension.name for dimension in dimensions]
    usage = (
        fact_keys.unpivot(
            [INCIDENT_DATE, BATCH], dimension_names, "dimension", "member_key"
        )
        .groupBy("dimension", "member_key")
        .agg(
            F.count("*").alias("facts"),
            F.min(INCIDENT_DATE).alias("first_incident_dt"),
            F.max(INCIDENT_DATE).alias("last_incident_dt"),
            F.max(BATCH).alias("last_batch_id"),
        )
    )
    all_members = union_all(
        members.select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("member_key"),
            F.concat_ws(" / ", *dimension.natural_key).alias("member_name"),
        )
        for dimension, members in dimensions.items()
    )
    return all_members.join(usage, ["dimension", "member_key"], "left").fillna(
        {"facts": 0}
    )


def check_milestone_order(facts: DataFrame) -> DataFrame:
    """Count filled, out-of-order and delayed dates per batch and milestone."""
    metrics = {}
    for i, milestone in enumerate(DATE_COLUMNS[1:], start=1):
        days_since_previous = F.datediff(
            milestone, F.coalesce(*reversed(DATE_COLUMNS[:i]))
        )
        metrics[milestone] = {
            "facts": F.count("*"),
            "filled": F.count(milestone),
            "backwards": F.count_if(days_since_previous < 0),
            "delayed": F.count_if(days_since_previous > 1),
        }
    return aggregate_and_unpivot(facts, [BATCH], "milestone", metrics)


def _count_lowercase_values(
    df: DataFrame, count_col: str, *group_cols: str
) -> DataFrame:
    return (
        value_counts(df, TEXT_COLUMNS, group_cols)
        .groupBy(*group_cols, "column_name", F.lower("raw_value").alias("value"))
        .agg(F.sum("row_count").alias(count_col))
    )


def compute_drift(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the total variation distance between each batch and the facts, per text field.

    Both distributions sum to one, so the distance equals the sum of the positive differences (batch
    share minus historical share). Values absent from the batch therefore do not need to be joined.
    """
    history_size = facts.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    batch_sizes = staged.groupBy(BATCH).agg(F.count("*").alias("batch_size"))
    batch_count = F.col("in_batch")
    history_count = F.zeroifnull("in_history")
    joined_counts = join_null_safe(
        _count_lowercase_values(staged, "in_batch", BATCH),
        _count_lowercase_values(facts, "in_history"),
        ["column_name", "value"],
        "left",
    )
    excess_share = F.greatest(
        batch_count / F.col("batch_size") - history_count / history_size, F.lit(0.0)
    )
    return (
        joined_counts.join(batch_sizes, BATCH)
        .withColumn("excess", excess_share)
        .groupBy(BATCH, "column_name")
        .agg(
            F.least(F.sum("excess"), F.lit(1.0)).alias("distance"),
            F.count_if(history_count == 0).alias("unseen_values"),
            F.sum(F.when(history_count == 0, batch_count).otherwise(0)).alias(
                "unseen_rows"
            ),
        )
    )
