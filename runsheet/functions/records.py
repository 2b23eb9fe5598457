"""Expressions over whole records and groups of records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error below one percent in at most 16 KiB.
SKETCH_BITS = 14
_CHECKSUM_PARTS = ("high", "low")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash to use in place of the column values in shuffles and streaming state.

    Across ten trillion records, the probability of any collision is below one in a trillion.
    Spark's hash skips nulls, so a null flag for each column is hashed along with the values.
    """
    hash_inputs = [*(F.isnull(name) for name in columns), *columns]
    return F.struct(
        *(F.xxhash64(F.lit(part), *hash_inputs).alias(part) for part in _CHECKSUM_PARTS)
    )


def checksum(fingerprint_col: str) -> Column:
    """Aggregate fingerprints into an order-independent checksum that accounts for duplicates."""
    parts = (
        F.col(fingerprint_col)[part].cast("decimal(28, 0)") for part in _CHECKSUM_PARTS
    )
    return F.array(*map(F.sum, parts))


def combine_checksums(checksum_col: str) -> Column:
    """Aggregate per-group ``checksum`` values into the checksum of all their records."""
    return F.array(
        *(F.sum(F.col(checksum_col)[i]) for i in range(len(_CHECKSUM_PARTS)))
    )


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(value, SKETCH_BITS)


def explode_with_label(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Generate one row per entry, with its key in ``label_col`` followed by its columns."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for key, columns in rows.items()
    ]
    return F.inline(F.array(*structs))
