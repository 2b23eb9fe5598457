"""Row lineage and storage partitioning.

Large tables are partitioned by *load*. A delivered file gets its own load, so its batch can be read
or deleted independently. A folder of small files or a streaming micro-batch shares one load,
because a partition for each of millions of small batches would overload the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.provenance import format_compact_timestamp, source_year
from runsheet.schema import BATCH, INCIDENT_DATE, LOAD, LOADED_AT
from runsheet.sources.catalog import validate_name

BATCH_LOAD_PREFIX = "batch-"
# External facts get separate partitions, so a load with the same batch ID cannot overwrite them.
ADOPTED_SUFFIX = ".adopted"
REJECT_FILE = "reject_file"


def batch_load_name(batch_id: int) -> str:
    return f"{BATCH_LOAD_PREFIX}{batch_id}"


def is_shared_load(load: str) -> bool:
    return not load.startswith(BATCH_LOAD_PREFIX)


def with_batch_load(df: DataFrame, suffix: str = "") -> DataFrame:
    """Set each row's load partition from its batch ID."""
    load_name = F.concat(
        F.lit(BATCH_LOAD_PREFIX), F.col(BATCH).cast("string"), F.lit(suffix)
    )
    return df.withColumn(LOAD, load_name)


def with_shared_load(df: DataFrame, load: str) -> DataFrame:
    """Assign all rows to one load partition, regardless of batch."""
    if not is_shared_load(load):
        raise ValueError(
            f"load names beginning with {BATCH_LOAD_PREFIX!r} are for single batches"
        )
    return df.withColumn(LOAD, F.lit(validate_name(load)))


def date_sort_key() -> Column:
    """Build a sort key that usually groups rows by load and orders each load by incident date.

    Spark can sort a single numeric key without full row comparisons. Sorting by load name and date
    would require them for every row, because load names share a common prefix.
    """
    batch_id = F.when(
        F.col(LOAD).startswith(BATCH_LOAD_PREFIX), F.col(BATCH)
    ).otherwise(0)
    day_offset = F.zeroifnull(F.unix_date(INCIDENT_DATE).cast("bigint") + 2**31)
    return F.shiftleft(batch_id.cast("bigint"), 32) + day_offset


def collect_load_names(df: DataFrame) -> set[str]:
    """Collect the distinct load names in ``df`` to the driver (at most one per catalog partition)."""
    return {row[LOAD] for row in df.select(LOAD).distinct().collect()}


def provenance_columns(started_at_col: str = "started_at") -> list[Column]:
    """Build the Bronze and Silver audit columns from a batch's ``source_file`` and start time."""
    return [
        source_year("source_file").alias("source_year"),
        F.col("source_file"),
        F.col(started_at_col).alias(LOADED_AT),
    ]


def reject_file_name() -> Column:
    """Build the reject file name, ``rejects_<source year>_<start time>``.

    Shared loads omit the start time, so they have one output per source year.
    """
    year = F.coalesce(F.col("source_year").cast("string"), F.lit("unknown"))
    start_time = F.when(
        F.col(LOAD).startswith(BATCH_LOAD_PREFIX),
        format_compact_timestamp(F.col(LOADED_AT)),
    )
    return F.concat_ws("_", F.lit("rejects"), year, start_time).alias(REJECT_FILE)
