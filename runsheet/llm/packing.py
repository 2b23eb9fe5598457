"""Pack token pieces into as few training sequences as possible without splitting them further."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.llm.bin_search import best_fit_decreasing, improve_by_swaps
from runsheet.llm.prefix_sums import compute_prefix_sums, with_row_ids

MAX_PIECES_PER_POOL = 16_384
PLACEMENT_SCHEMA = "row_id bigint, sequence_id bigint, offset bigint"


def _pack_pool(pieces: pa.Table, capacity: int, num_pools: int) -> pa.Table:
    pieces = pieces.sort_by("rows_before")
    lengths = pieces["length"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    row_ids_by_length = defaultdict(list)
    for length, row_id in zip(lengths, pieces["row_id"].to_pylist()):
        row_ids_by_length[length].append(row_id)

    pool_id = pieces["pool"][0].as_py()
    placements = []
    bins = improve_by_swaps(best_fit_decreasing(lengths, capacity), capacity)
    for bin_index, bin_lengths in enumerate(bins):
        offset = 0
        for length in reversed(bin_lengths):
            placements.append(
                (
                    row_ids_by_length[length].pop(),
                    bin_index * num_pools + pool_id,
                    offset,
                )
            )
            offset += length
    return pa.table(
        list(map(list, zip(*placements))), ["row_id", "sequence_id", "offset"]
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pool_pieces: int = MAX_PIECES_PER_POOL
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset``, contiguous from 0.

    Pieces are sorted by length and distributed round-robin into pools of at most ``pool_pieces``,
    so every pool has the same length distribution and packs about as well as the full dataset.
    Each pool is packed in one task using best-fit decreasing and swap-based local search. Only
    lengths are sent to these tasks; other columns are joined back afterwards, except any input
    columns named ``row_id``, ``sequence_id`` or ``offset``.

    Ties on length are broken by ``doc_id`` and ``piece``. Ids may be null, and duplicate rows are
    placed separately. Empty input returns an empty DataFrame.
    """
    if pool_pieces < 1:
        raise ValueError("pool_pieces must be at least 1")
    indexed_df = with_row_ids(pieces_df.drop("sequence_id", "offset"))
    order_cols = ["length", "doc_id", "piece", "row_id"]
    prefix_sums = compute_prefix_sums(
        indexed_df.select(*order_cols), order_cols, "length"
    )
    num_pools = max(1, math.ceil(prefix_sums.row_count / pool_pieces))

    def pack_group(table: pa.Table) -> pa.Table:
        return _pack_pool(table, capacity, num_pools)

    pool_id = (F.col("rows_before") % num_pools).cast("int").alias("pool")
    pooled_df = prefix_sums.rows.select("row_id", "length", "rows_before", pool_id)
    # Pools are small but CPU-intensive, so Spark must not coalesce the partitions based on size.
    num_partitions = min(
        num_pools, int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    placements_df = (
        pooled_df.repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_group, PLACEMENT_SCHEMA)
    )
    return indexed_df.join(placements_df, "row_id").drop("row_id")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    offsets = F.col("pieces.offset").alias("offsets")
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select("sequence_id", concatenated_ids.alias("ids"), offsets)
