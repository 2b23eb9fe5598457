"""Split documents into contiguous shards of near-equal size using prefix sums of their byte sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.llm.corpus import document_key, deduplicate_by_key, stored, text_bytes
from runsheet.llm.prefix_sums import compute_prefix_sums, with_row_ids


def assign_shards(
    docs: DataFrame, num_shards: int, record_overhead: int = 16
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, contiguous from 0 and ordered by id.

    A row's ``size`` is the UTF-8 byte length of its text plus ``record_overhead``. The cumulative
    byte range is split into ``num_shards`` equal parts, and each row is assigned to the part that
    contains its midpoint. No shard therefore deviates from the mean size by more than the largest
    row.

    Returns ``doc_id, size, text_crc32, shard, slot, key``. A null text is treated as empty. Null ids
    sort first, and duplicate rows each get their own slot. Shards may be empty if a row exceeds the
    mean shard size or there are too few rows. Empty input returns an empty DataFrame.
    """
    if num_shards < 1 or record_overhead < 1:
        raise ValueError("shards and record_overhead must be at least 1")
    sizes_df = docs.select(
        document_key(),
        (F.length(text_bytes()).cast("long") + record_overhead).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    prefix_sums = compute_prefix_sums(with_row_ids(sizes_df), ["key", "row_id"], "size")
    doubled_midpoint = (2 * F.col("weight_before") + F.col("size")).cast("decimal(20)")
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, F.lit(max(2 * prefix_sums.total, 1))
    )
    sharded_df = stored(prefix_sums.rows.withColumn("shard", shard.cast("int")))

    # Small enough to broadcast: one row per shard.
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first")
    )
    slot = (F.col("rows_before") - F.col("first")).alias("slot")
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").select(
        "key.doc_id", "size", "text_crc32", "shard", slot, "key"
    )


def write_shards(docs: DataFrame, assignment_df: DataFrame, path: str) -> None:
    """Write ``slot, doc_id, text`` as Parquet to the new directory ``path``, partitioned by shard.

    Multiple tasks may write to one shard. Reading its files in name order yields rows in slot order.
    """
    texts_df = deduplicate_by_key(docs.select("doc_id", "text"))
    output_df = assignment_df.join(texts_df, "key").select("shard", "slot", "row.*")
    sorted_df = output_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
