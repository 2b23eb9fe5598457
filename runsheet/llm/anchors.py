"""Cluster 64-bit fingerprints by Hamming distance, using a covering code as anchor points.

This follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014). Every bit string is assigned to a *home anchor* within the covering radius. It
also *probes* every anchor within that radius plus the distance threshold. By the triangle
inequality, those probes find every bit string within the threshold.

Covering all 64 bits at once would take over 10,000 probes per fingerprint at distance 3. Two
fingerprints that close differ by at most 1 bit in one of their halves, so each half is covered
separately, for 33 probes in total. The code is the Hamming code, lengthened to 32 bits: the 2**27
codewords whose set-bit positions XOR to zero. Its covering radius is 1.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.llm.corpus import stored
from runsheet.operators.graphs import connected_components

HALF_BITS = 32
COVERING_RADIUS = 1
MAX_SUPPORTED_DISTANCE = 5
CELL_RESIDENTS = 512
BATCHES_PER_FOREST = 100


def build_syndrome_table(radius: int) -> list[list[int]]:
    """List, per syndrome, the XOR masks of up to ``radius`` bits that map its values to anchors."""
    masks: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for num_bits in range(radius + 1):
        for positions in combinations(range(HALF_BITS), num_bits):
            masks[reduce(xor, positions, 0)].append(sum(1 << pos for pos in positions))
    return masks


def _syndrome(half: Column) -> Column:
    """Compute the XOR of the set-bit positions, using one parity check per syndrome bit."""
    bits = [1 << power for power in range(HALF_BITS.bit_length() - 1)]
    parity_masks = {
        bit: sum(1 << pos for pos in range(HALF_BITS) if pos & bit) for bit in bits
    }
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * bit
        for bit, mask in parity_masks.items()
    )


def _split_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per 32-bit ``half``, with its syndrome.

    The upper half is tagged with a 33rd bit so its anchors never collide with the lower half's.
    """
    lower = F.col("fingerprint").bitwiseAND((1 << HALF_BITS) - 1)
    upper = F.shiftrightunsigned("fingerprint", HALF_BITS) + (1 << HALF_BITS)
    halves_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(lower, upper)).alias("half")
    )
    return halves_df.withColumn("syndrome", _syndrome(F.col("half")))


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _find_cell_roots(cell_members: Column, max_distance: int) -> Column:
    """Map each fingerprint in a sorted cell to the smallest one connected to it within the cell."""

    def find_roots(cells: pa.Array) -> pa.Array:
        offsets = cells.offsets.to_numpy()
        roots = cells.values.to_numpy().copy()
        for i in np.flatnonzero(np.diff(offsets) > 1):
            cell = roots[offsets[i] : offsets[i + 1]].view(np.uint64)
            adjacency = np.bitwise_count(cell[:, None] ^ cell) <= max_distance
            cell[:] = cell[_label_components(len(cell), *np.nonzero(adjacency))]
        return pa.ListArray.from_arrays(offsets, roots)

    return F.arrow_udf(find_roots, "array<bigint>")(cell_members)


def _build_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Build ``(node, other)`` edges with the same connectivity as all pairs within the threshold.

    Each anchor's fingerprints are hash-partitioned into cells of about ``CELL_RESIDENTS``, which
    are probed in separate tasks. A probe emits one edge per matching connected component in a cell.

    Neither side of a join may be broadcast: Spark estimates the probe side's size from the stored
    fingerprints, ignoring the explode fan-out, and would treat millions of rows as a small table.
    """
    fingerprint = F.col("fingerprint")
    half = F.col("half")
    halves_df = _split_fingerprints(fingerprints_df)
    home_anchor = half.bitwiseXOR(F.expr("shiftleft(1L, syndrome)"))
    assignments_df = halves_df.select(fingerprint, home_anchor.alias("anchor"))
    anchors_df = stored(
        assignments_df.groupBy("anchor").agg(
            F.ceil(F.count("*") / CELL_RESIDENTS).alias("cells"),
            F.min(fingerprint).alias("least"),
        )
    ).hint("merge")
    cells_df = (
        assignments_df.join(anchors_df, "anchor")
        .groupBy("anchor", F.pmod(F.xxhash64(fingerprint), "cells").alias("cell"))
        .agg(F.sort_array(F.collect_list(fingerprint)).alias("residents"))
        .withColumn("leaders", _find_cell_roots(F.col("residents"), max_distance))
    )

    masks_json = json.dumps(build_syndrome_table(COVERING_RADIUS + max_distance // 2))
    flip_masks = F.get(
        F.from_json(F.lit(masks_json), "array<array<bigint>>"), "syndrome"
    )
    probes_df = (
        halves_df.withColumn("flip", F.explode(flip_masks))
        .select(fingerprint, half.bitwiseXOR(F.col("flip")).alias("anchor"))
        .join(anchors_df, "anchor")
        # Both fingerprints in a matching pair probe each other's anchor, so one direction is enough.
        .filter(fingerprint > F.col("least"))
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    )

    def is_within_distance(_root: Column, index: Column) -> Column:
        return (
            F.bit_count(F.get("residents", index).bitwiseXOR(fingerprint))
            <= max_distance
        )

    matched_root = F.explode(F.array_distinct(F.filter("leaders", is_within_distance)))
    joined_df = probes_df.join(cells_df.hint("merge"), ["anchor", "cell"])
    return joined_df.select(
        fingerprint.alias("node"), matched_root.alias("other")
    ).filter("node != other")


def _reduce_to_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with star graphs that have the same connectivity."""
    while chunk := list(islice(batches, BATCHES_PER_FOREST)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            _label_components(len(nodes), *node_indices.reshape(endpoints.shape))
        ]
        is_leaf = nodes != roots
        yield pa.record_batch({"node": nodes[is_leaf], "other": roots[is_leaf]})


def find_hamming_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Find connected components of fingerprints, linking pairs within ``max_distance`` bits.

    Returns ``fingerprint, component`` for fingerprints with at least one neighbour, labelled by the
    smallest fingerprint in the component. Fingerprints are deduplicated before being replicated.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    edges_df = _build_edges(
        stored(fingerprints_df.select("fingerprint").distinct()), max_distance
    ).distinct()
    forests_df = edges_df.mapInArrow(
        _reduce_to_spanning_forests, "node bigint, other bigint"
    )
    return connected_components(forests_df).withColumnRenamed("node", "fingerprint")
