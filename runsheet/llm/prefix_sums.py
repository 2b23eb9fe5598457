"""Compute global running totals without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runsheet.llm.corpus import stored
from runsheet.operators.frames import create_local_df


class PrefixSums(NamedTuple):
    rows: DataFrame
    row_count: int
    total: int


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and materialize the result so that ids stay stable across retries."""
    return stored(df.withColumn("row_id", F.monotonically_increasing_id()))


def compute_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], weight_col: str
) -> PrefixSums:
    """Add ``rows_before`` and ``weight_before``: the count and total weight of all preceding rows.

    ``order_cols`` must uniquely identify a row. Rows are range-partitioned on these columns; each
    partition computes its own running totals and adds the totals of the preceding partitions. Only
    those totals, one row per shuffle partition, are collected and broadcast.
    """
    partitioned_df = stored(
        df.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id())
    )
    partition_totals = (
        partitioned_df.groupBy("range").agg(F.count("*"), F.sum(weight_col)).collect()
    )
    offsets, row_count, total_weight = [], 0, 0
    for partition_id, partition_rows, partition_weight in sorted(partition_totals):
        offsets.append(
            {
                "range": partition_id,
                "rows_before": row_count,
                "weight_before": total_weight,
            }
        )
        row_count = row_count + partition_rows
        total_weight = total_weight + partition_weight

    schema = StructType.fromDDL("range int, rows_before bigint, weight_before bigint")
    with_offsets_df = partitioned_df.join(
        F.broadcast(create_local_df(df.sparkSession, offsets, schema)), "range"
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum_cols = {
        "rows_before": F.col("rows_before") + F.count("*").over(running_window) - 1,
        "weight_before": F.col("weight_before")
        + F.sum(weight_col).over(running_window)
        - F.col(weight_col),
    }
    return PrefixSums(
        with_offsets_df.withColumns(prefix_sum_cols).drop("range"),
        row_count,
        total_weight,
    )
