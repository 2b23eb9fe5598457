"""Detect new dimension members, apply SCD Type 1 updates and look up surrogate keys.

Text matching is case-insensitive. The joins have no broadcast hints: Spark broadcasts a dimension
while its stored size is small enough, and otherwise falls back to a shuffle with skew handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.operators.frames import join_summary
from runsheet.operators.keys import get_max_key, with_surrogate_keys
from runsheet.schema import BATCH, DATE, FIELDS, LOADED_AT, Dimension

ADDED_BY_BATCH_COLUMN = "added_by_batch"


def normalized_natural_key(dimension: Dimension) -> list[Column]:
    """Return the natural key columns, lowercased for comparison."""
    return [F.lower(name) for name in dimension.natural_key]


def get_current_members(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    return members_df.filter("is_current") if dimension.versioned else members_df


def get_earliest_load_dates(df: DataFrame) -> DataFrame:
    """Return the earliest load date of each batch as ``effective_from``."""
    return df.groupBy(BATCH).agg(F.min(LOADED_AT).cast(DATE).alias("effective_from"))


def get_distinct_dimension_values(
    df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the distinct values of each ``dimension`` with their earliest batch, in a single scan.

    The result, filtered to one dimension, can be passed to ``find_missing_members`` in place of ``df``.
    """
    grouping_sets = [[*dim.natural_key, *dim.attributes] for dim in dimensions]
    dimension_name = F.coalesce(
        *(F.when(F.grouping(dim.natural_key[0]) == 0, dim.name) for dim in dimensions)
    )
    grouped = df.groupingSets(grouping_sets, *chain.from_iterable(grouping_sets))
    return grouped.agg(F.min(BATCH).alias(BATCH), dimension_name.alias("dimension"))


def _min_value_in_first_batch(name: str) -> Column:
    """Return the first batch's minimum value, ordered by lowercase then exact value, with nulls last."""
    sort_key = F.struct(
        BATCH, F.isnull(name), F.lower(name), F.col(name).alias("value")
    )
    return F.min(sort_key)["value"].alias(name)


def find_missing_members(
    df: DataFrame, members_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members in ``df`` that are missing from the dimension, with their ``added_by_batch``.

    This is equivalent to merging the batches one at a time in ascending order: the first batch that
    contains a member determines its casing and attributes. Composite keys are matched null-safely;
    rows with an all-null key are ignored.
    """
    member_cols = dimension.natural_key + dimension.attributes
    defaults = {
        name: FIELDS[name].default for name in member_cols if FIELDS[name].default
    }
    # Deduplicate with a hash aggregate first, so the sort-based ranking only sees distinct values.
    candidates_df = df.groupBy(*member_cols).agg(F.min(BATCH).alias(BATCH))
    if defaults:
        candidates_df = candidates_df.fillna(defaults)
    candidates_df = candidates_df.dropna(how="all", subset=dimension.natural_key)

    join_key = F.array(*normalized_natural_key(dimension)).alias("_identity")
    existing_keys_df = get_current_members(members_df, dimension).select(join_key)
    return (
        candidates_df.select("*", join_key)
        .join(existing_keys_df, "_identity", "left_anti")
        .groupBy("_identity")
        .agg(
            *map(_min_value_in_first_batch, member_cols),
            F.min(BATCH).alias(ADDED_BY_BATCH_COLUMN),
        )
        .drop("_identity")
    )


def build_new_members(
    df: DataFrame, members_df: DataFrame, dimension: Dimension, load_dates_df: DataFrame
) -> DataFrame:
    """Return the missing members with surrogate keys assigned, ready to append.

    In a versioned dimension, new members are current and effective from their load date.
    """
    missing_df = find_missing_members(df, members_df, dimension)
    if dimension.versioned:
        missing_df = missing_df.join(
            load_dates_df.withColumnRenamed(BATCH, ADDED_BY_BATCH_COLUMN),
            ADDED_BY_BATCH_COLUMN,
            "left",
        )
        missing_df = missing_df.withColumns(
            {"effective_to": F.lit(None).cast(DATE), "is_current": F.lit(True)}
        )
    sorted_df = missing_df.sortWithinPartitions(
        ADDED_BY_BATCH_COLUMN, *dimension.natural_key
    )
    return with_surrogate_keys(
        sorted_df, dimension.key, get_max_key(members_df, dimension.key).scalar()
    )


def apply_scd1_updates(
    members_df: DataFrame, updates_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert ``updates_df`` into the dimension (SCD Type 1) and add each member's ``change_kind``.

    ``updates_df`` must have one row per natural key. Each row overwrites the attributes of all
    matching members, even with nulls, or is inserted if none match. Existing members keep their
    surrogate keys and natural key casing.
    """
    join_key = F.array(*normalized_natural_key(dimension)).alias("_identity")
    target_df = members_df.select("*", join_key)
    source_df = updates_df.select("*", join_key)
    attributes = F.struct(*dimension.attributes)

    new_attributes = F.coalesce("_revised", attributes)
    change_kind = F.when(new_attributes.eqNullSafe(attributes), "unchanged").otherwise(
        "updated"
    )
    existing_df = target_df.join(
        source_df.select("_identity", attributes.alias("_revised")), "_identity", "left"
    ).withColumns(
        {
            "change_kind": change_kind,
            **{name: new_attributes[name] for name in dimension.attributes},
        }
    )

    unmatched_df = source_df.join(
        target_df, "_identity", "left_anti"
    ).sortWithinPartitions("_identity")
    inserted_df = with_surrogate_keys(
        unmatched_df, dimension.key, get_max_key(members_df, dimension.key).scalar()
    )
    inserted_df = inserted_df.withColumn("change_kind", F.lit("inserted"))
    return existing_df.unionByName(inserted_df, allowMissingColumns=True).select(
        *members_df.columns, "change_kind"
    )


def with_member_key(
    df: DataFrame, members_df: DataFrame, dimension: Dimension, null_safe: bool = False
) -> DataFrame:
    """Add the surrogate key of each row's matching current member, or null. Preserves the row count.

    If several members match, the lowest key is used. Nulls match only when ``null_safe`` is set, so
    by default a provider with a null structure gets no key, even if such a member exists.
    """
    key_parts = {
        f"_part{i}": part for i, part in enumerate(normalized_natural_key(dimension))
    }
    lookup_df = (
        get_current_members(members_df, dimension)
        .groupBy(*(part.alias(name) for name, part in key_parts.items()))
        .agg(F.min(dimension.key).alias(dimension.key))
    )
    equals = F.equal_null if null_safe else eq
    join_conditions = [equals(part, F.col(name)) for name, part in key_parts.items()]
    return join_summary(df, lookup_df, join_conditions, "left").drop(*key_parts)


def with_member_keys(
    df: DataFrame, dimensions: Mapping[Dimension, DataFrame], null_safe: bool = False
) -> DataFrame:
    for dimension, members_df in dimensions.items():
        df = with_member_key(df, members_df, dimension, null_safe)
    return df


def with_member_values(
    facts_df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    value_exprs: Mapping[Dimension, Column],
) -> DataFrame:
    """Add one column per entry in ``value_exprs``, looked up by the fact's key for that dimension.

    Each expression is evaluated on its dimension's columns. A null or unmatched key yields null.
    """
    for dimension, value_expr in value_exprs.items():
        lookup_df = dimensions[dimension].select(dimension.key, value_expr)
        output_cols = [*facts_df.columns, lookup_df.columns[1]]
        facts_df = facts_df.join(lookup_df, dimension.key, "left").select(*output_cols)
    return facts_df
