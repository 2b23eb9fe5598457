"""Exact order statistics for data with heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and value with its ``frequency``, for use with ``percentile``.

    Rows are pre-aggregated before the shuffle, so the window only processes a group's distinct
    values: at most 65,536 for minutes. ``extra_aggs`` are additional aggregates to compute per
    value, and ``weight`` names the column holding the number of rows each input row represents.
    """
    cumulative_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency = F.count("*") if weight is None else F.sum(weight)
    return (
        df.groupBy(*group_cols, value_col)
        .agg(frequency.alias("frequency"), *extra_aggs)
        .withColumn("at_most", F.sum("frequency").over(cumulative_window))
        .withColumn("total", F.sum("frequency").over(group_window))
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of a ``build_histogram`` group.

    This is the smallest value whose cumulative frequency reaches ``percent`` percent of the rows.
    """
    return F.min(
        F.when(F.col("at_most") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in
    full to a single partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def with_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the next row's ``value_col`` within each group as ``output_col``: a skew-safe ``lead``.

    ``order_cols`` must run from coarse to fine and uniquely identify a row within its group. Rows
    are sorted only within blocks defined by all but the last order column; each block's first value
    represents it at the next coarser level. The group, order and value columns must not be null.
    """
    *coarse_cols, finest_col = order_cols
    block_cols = [*group_cols, *coarse_cols]
    lead_df = df.withColumn(
        output_col,
        F.lead(value_col).over(Window.partitionBy(*block_cols).orderBy(finest_col)),
    )
    if not coarse_cols:
        return lead_df
    first_values = df.groupBy(*block_cols).agg(
        F.min_by(value_col, finest_col).alias(value_col)
    )
    block_leads = with_lead(
        first_values, group_cols, coarse_cols, value_col, output_col
    )
    block_leads = block_leads.select(*block_cols, F.col(output_col).alias("_next"))
    return (
        lead_df.join(block_leads, block_cols)
        .withColumn(output_col, F.coalesce(output_col, "_next"))
        .drop("_next")
    )
