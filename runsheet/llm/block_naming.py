"""Exact deduplication by deterministic block naming, using only DataFrame functions.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer ID (its
"name"). Adjacent IDs are paired and the pairs are assigned new IDs, until one ID remains per text
(Karp, Miller and Rosenberg, 1972). IDs come from comparing full values, so two texts end with the
same ID at the same level if and only if they are equal. Hashes are used only for bucketing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.llm.corpus import ascii_lower, document_key, stored, text_bytes
from runsheet.operators.frames import join_summary, union_all

BLOCK_BYTES = 2048
BUCKET_BITS = 32
CROWDED_BUCKET_ROWS = 1000
# Pads the last pair when the block count is odd. Ranks start at 1, so no real block has this ID.
NULL_BLOCK_ID = 0


def _split_into_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each ``document`` into blocks (``value``) with ``position`` and count (``width``)."""
    lowercased = ascii_lower(text_bytes().cast("string")).cast("binary")
    content = F.col("content")
    texts_df = docs_df.select(document_key(), lowercased.alias("content")).select(
        F.struct("key", F.unhex(F.sha2(content, 256)).alias("sha256")).alias(
            "document"
        ),
        F.greatest(F.ceil(F.length(content) / block_bytes), F.lit(1))
        .cast("int")
        .alias("width"),
        content,
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: F.substring(content, i * block_bytes + 1, block_bytes),
    )
    return texts_df.select(
        "document", "width", F.posexplode(blocks).alias("position", "value")
    )


def _rank_within_buckets(values_df: DataFrame) -> DataFrame:
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    )
    return values_df.withColumn(
        "name", F.shiftleft(rank, BUCKET_BITS) + F.col("bucket")
    )


def _assign_block_ids(blocks_df: DataFrame) -> DataFrame:
    """Assign each ``value`` an ID (``name``) from its hash bucket and its dense rank within it.

    Most rows are ranked directly, in one shuffle. In skewed buckets only the distinct values are
    ranked, and the IDs are attached to the rows through a join that Spark can split.
    """
    blocks_df = blocks_df.withColumn(
        "bucket", F.pmod(F.xxhash64("value"), F.lit(1 << BUCKET_BITS))
    )
    bucket_sizes_df = blocks_df.groupBy("bucket").count()
    skewed_buckets_df = stored(
        bucket_sizes_df.filter(F.col("count") > CROWDED_BUCKET_ROWS).select("bucket")
    )
    if skewed_buckets_df.isEmpty():
        return _rank_within_buckets(blocks_df)
    regular_df = blocks_df.join(skewed_buckets_df, "bucket", "left_anti")
    skewed_df = stored(blocks_df.join(skewed_buckets_df, "bucket", "left_semi"))
    ids_df = _rank_within_buckets(skewed_df.select("bucket", "value").distinct())
    return _rank_within_buckets(regular_df).unionByName(
        join_summary(skewed_df, ids_df, ["bucket", "value"])
    )


def _pair_adjacent_blocks(blocks_df: DataFrame) -> DataFrame:
    """Build the next level: half as many rows, each with two adjacent IDs as its ``value``."""
    position = F.col("position")
    left, right = (
        F.coalesce(
            F.max(F.when(position % 2 == parity, F.col("name"))), F.lit(NULL_BLOCK_ID)
        )
        for parity in (0, 1)
    )
    return blocks_df.groupBy(
        "document",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright(position, 1).alias("position"),
        (F.col("width") == 1).alias("finished"),
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))


def compute_text_identities(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's ``key``, ``sha256`` and collision-free ``identity`` (level and ID).

    A text is emitted once it is reduced to a single ID, so later levels process only long texts.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    blocks_df = _split_into_blocks(docs_df, block_bytes)
    level_dfs = []
    while not level_dfs or not blocks_df.isEmpty():
        pairs_df = stored(
            _pair_adjacent_blocks(_assign_block_ids(blocks_df)).hint("rebalance")
        )
        identity = F.struct(
            F.lit(len(level_dfs)).alias("level"), F.col("value.left").alias("name")
        )
        level_dfs.append(
            pairs_df.filter("finished").select("document.*", identity.alias("identity"))
        )
        blocks_df = pairs_df.filter(~F.col("finished")).drop("finished")
    return union_all(level_dfs)


def find_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, keeping the largest ID per group.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, identity, key`` per document. The
    digest is computed over the lowercased text and is not used for grouping.

    Null text is treated as empty, and all empty texts form one group. Rows with the same ID and
    text count as one document. Null IDs sort lowest. Ties on ID are broken by the greater ``key``,
    so exactly one document per group is kept. Empty input produces empty output.
    """
    identities_df = compute_text_identities(docs_df, block_bytes)
    groups_df = identities_df.groupBy("identity").agg(
        F.max("key").alias("keeper"), F.count("*").alias("group_size")
    )
    # There are nearly as many groups as documents, which is too many to broadcast.
    return join_summary(identities_df.hint("merge"), groups_df, "identity").select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "identity",
        "key",
    )
