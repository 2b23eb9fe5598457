"""Point-in-time joins against date spans that may overlap.

Joining on the key and filtering by date would compare each row with every span for that key, which
is quadratic for keys with many rows and spans. Instead, spans are made disjoint and bucketed by
year, so each row is compared with only one year's spans and matches at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.operators.calendar import FIRST_DAY, LAST_DAY
from runsheet.runtime import materialize

# Span bounds are days since the Unix epoch. These sentinels lie outside the range of real dates
# and represent an unbounded start or end.
SINCE_EVER, FOR_EVER = -(2**31), 2**31
DAYS_PER_BUCKET = 366


def epoch_day(date_col: Column | str) -> Column:
    return F.unix_date(date_col).cast("bigint")


def _powers_of_two(max_value: Column) -> Column:
    """Return a generator expression that yields 1, 2, 4, ... up to ``max_value``, inclusive."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(max_value)) - 1)
    return F.explode(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    )


def resolve_overlapping_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Make ``(key, start, end, value)`` spans disjoint, keeping the maximum value on overlap.

    ``end`` is exclusive. A key's distinct bounds split its timeline into numbered elementary
    intervals. As in a segment tree, each span is covered by aligned blocks of 1, 2, 4, ...
    intervals, at most two per size, and each interval joins to its enclosing block of each size.
    This produces O(n log n) rows regardless of how the spans nest.
    """
    max_value = F.max("value").alias("value")
    spans = (
        spans.filter(F.col("start") < F.col("end"))
        .groupBy(key_col, "start", "end")
        .agg(max_value)
    )
    window = Window.partitionBy(key_col).orderBy("start")
    intervals = (
        spans.select(key_col, F.explode(F.array("start", "end")).alias("start"))
        .distinct()
        .withColumns(
            {
                "end": F.lead("start").over(window),
                "piece": F.row_number().over(window) - 1,
                "pieces": F.count("*").over(Window.partitionBy(key_col)),
            }
        )
    )
    block_size = F.col("size")
    first_block = F.ceil(F.col("first") / block_size)
    last_block = F.floor(F.col("after") / block_size) - 1
    blocks = (
        spans.join(
            intervals.select(key_col, "start", F.col("piece").alias("first")),
            [key_col, "start"],
        )
        .join(
            intervals.select(key_col, "start", "piece").toDF(key_col, "end", "after"),
            [key_col, "end"],
        )
        .withColumn("size", _powers_of_two(F.col("after") - F.col("first")))
        .filter(first_block <= last_block)
        .select(
            key_col,
            block_size,
            F.explode(F.array(first_block, last_block)).alias("block"),
            "value",
        )
        .groupBy(key_col, "size", "block")
        .agg(max_value)
    )
    # Force a sort-merge join: Spark's size estimates ignore the explodes on both sides, so neither
    # is safe to broadcast.
    return (
        intervals.withColumn("size", _powers_of_two(F.col("pieces")))
        .withColumn("block", F.floor(F.col("piece") / block_size))
        .join(blocks.hint("merge"), [key_col, "size", "block"])
        .groupBy(key_col, "start", "end")
        .agg(max_value)
    )


def _bucket(day: Column) -> Column:
    """Map an epoch day to a roughly year-long bucket, clamping it to the calendar's range."""
    min_day = epoch_day(F.lit(FIRST_DAY))
    max_day = epoch_day(F.lit(LAST_DAY))
    clamped = F.when(day < min_day, min_day).when(day > max_day, max_day).otherwise(day)
    return F.floor(clamped / DAYS_PER_BUCKET)


def with_value_as_of(
    df: DataFrame, date_col: str, disjoint_spans: DataFrame, key_col: str
) -> DataFrame:
    """Add the ``value`` of the key's span containing ``date_col``, or null if there is none."""
    buckets = F.sequence(_bucket(F.col("start")), _bucket(F.col("end") - 1))
    bucketed_spans = disjoint_spans.select(
        F.col(key_col).alias("_key"),
        F.explode(buckets).alias("_bucket"),
        "start",
        "end",
        "value",
    )
    as_of_day = epoch_day(date_col)
    join_conditions = [
        F.col(key_col) == F.col("_key"),
        _bucket(as_of_day) == F.col("_bucket"),
        as_of_day >= F.col("start"),
        as_of_day < F.col("end"),
    ]
    return df.join(materialize(bucketed_spans), join_conditions, "left").select(
        *df.columns, "value"
    )
