"""Helpers for creating, combining and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runsheet.functions.records import explode_with_label


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of known size from local config rows. Missing fields become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing Spark to split skewed partitions.

    Spark optimizes a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would skip that shuffle, so it is rebalanced first. It is
    still broadcast when it is small enough.
    """
    return df.join(summary_df.hint("rebalance"), on, how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left or anti join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def with_row_counts(
    groups_df: DataFrame, key: str, **named_dfs: DataFrame
) -> DataFrame:
    """Add one column per DataFrame in ``named_dfs`` with its row count for each ``key``, or 0."""
    tagged_df = union_all(
        df.select(key, F.lit(i).alias("_frame"))
        for i, df in enumerate(named_dfs.values())
    )
    counts_df = tagged_df.groupBy(key).agg(
        *(
            F.count_if(F.col("_frame") == i).alias(name)
            for i, name in enumerate(named_dfs)
        )
    )
    return groups_df.join(counts_df, key, "left").fillna(0, subset=list(named_dfs))


def value_counts(
    df: DataFrame, column_names: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and ``raw_value``, including nulls."""
    # Group by column position rather than name, because it is cheaper to hash.
    values_df = df.select(
        *per, F.posexplode(F.array(*column_names)).alias("position", "raw_value")
    )
    counts_df = values_df.groupBy(*per, "position", "raw_value").agg(
        F.count("*").alias("row_count")
    )
    column_name = F.get(F.lit(list(column_names)), "position").alias("column_name")
    return counts_df.select(*per, column_name, "raw_value", "row_count")


def aggregate_and_unpivot(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    metrics: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Aggregate once, then unpivot to one row per group and ``metrics`` entry, named in ``label_col``.

    Unpivoting after the aggregation multiplies the groups instead of the input rows.
    """
    return df.groupBy(*keys).agg(explode_with_label(label_col, metrics))
