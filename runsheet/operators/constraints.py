"""Relational constraints that Parquet does not enforce: column widths, checks and unique keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import explode_with_label
from runsheet.operators.checks import FAIL, PASS, Check, failed_checks
from runsheet.schema import BATCH, RUN_FIELDS, Field


class ConstraintViolation(Exception):
    """Raised when rows about to be written violate a table constraint."""


@cache
def first_oversized_field(fields: tuple[Field, ...] = RUN_FIELDS) -> Column:
    """Return the name of a row's first field that exceeds its column width, or null if none does."""
    # A second condition per field would make the Bronze write too large for whole-stage codegen.
    oversized_names = (
        F.when(F.length(field.name) > field.width, field.name) for field in fields
    )
    return F.coalesce(*oversized_names)


def summarize_oversized_values(
    raw_df: DataFrame, fields: Sequence[Field] = RUN_FIELDS
) -> DataFrame:
    """Return the count and maximum length of oversized values per batch and column."""
    lengths = {
        field.name: {"max_width": F.lit(field.width), "length": F.length(field.name)}
        for field in fields
    }
    return (
        raw_df.filter(first_oversized_field(tuple(fields)).isNotNull())
        .select(BATCH, explode_with_label("column_name", lengths))
        .filter(F.col("length") > F.col("max_width"))
        .groupBy(BATCH, "column_name", "max_width")
        .agg(F.count("*").alias("violations"), F.max("length").alias("longest"))
    )


def enforce_checks(df: DataFrame, checks: Sequence[Check], through: str) -> DataFrame:
    """Return ``df`` with a lazy assertion that raises on the first row to fail a hard check.

    The assertion is embedded in the column named by ``through``. As a filter, it could be pushed
    down below the joins that remove rejected rows.
    """
    failed_names = failed_checks(checks)
    error = F.raise_error(F.concat(F.lit("constraint violated: "), failed_names))
    return df.withColumn(
        through, F.when(failed_names == "", F.col(through)).otherwise(error)
    )


def check_key_uniqueness(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Return a one-row report on whether ``key`` is unique in ``df``. Nulls compare as equal."""
    rows_per_key = F.col("count")
    totals_df = (
        df.groupBy(*key)
        .count()
        .agg(
            F.coalesce(F.sum(rows_per_key), F.lit(0)).alias("checked_rows"),
            F.count_if(rows_per_key > 1).alias("repeated_keys"),
            F.coalesce(F.sum(rows_per_key - 1), F.lit(0)).alias("surplus_rows"),
        )
    )
    return totals_df.withColumn(
        "status", F.when(F.col("surplus_rows") == 0, PASS).otherwise(FAIL)
    )


def require_unique(df: DataFrame, label: str, *keys: Sequence[Column | str]) -> int:
    """Return the row count of ``df``, raising ``ConstraintViolation`` if any key has duplicates."""
    distinct_exprs = (F.count_distinct(F.struct(*key)) for key in keys)
    row_count, *distinct_counts = df.agg(F.count("*"), *distinct_exprs).first()
    if min(distinct_counts) < row_count:
        raise ConstraintViolation(
            f"{label}: {row_count - min(distinct_counts)} rows repeat a unique key"
        )
    return row_count
