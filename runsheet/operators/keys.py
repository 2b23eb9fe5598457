"""Surrogate key generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_key(df: DataFrame, key_col: str) -> DataFrame:
    """Return a single row with the maximum ``key_col``, or 0 if there are no positive keys."""
    return df.agg(F.greatest(F.max(key_col), F.lit(0)).alias(key_col))


def with_surrogate_keys(df: DataFrame, key_col: str, above: Column | int) -> DataFrame:
    """Assign every row, including duplicates, a unique ``key_col`` greater than ``above``.

    Each partition uses its own ID range, so no sort or shuffle is needed and a retried task cannot
    collide with another task. Keys are not consecutive and are only stable once written.
    """
    return df.withColumn(key_col, F.monotonically_increasing_id() + 1 + above)
