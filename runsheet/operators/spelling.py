"""Fuzzy matching by edit distance, using equi-joins instead of all-pairs comparison.

Each text explodes into dozens of join keys, which Spark's size estimates ignore. Texts are
therefore repartitioned across all cores first, and their keys are materialized before Spark
decides what to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import fingerprint
from runsheet.operators.frames import join_summary
from runsheet.runtime import materialize

BLOCK_LENGTH = 64


def _part(
    text: Column | str, start: Column | int, stop: Column | int | None = None
) -> Column:
    """Return the substring ``text[start:stop]``, for non-negative code point positions."""
    return F.substr(
        text, F.lit(start + 1), None if stop is None else F.lit(stop - start)
    )


def _repartition_by_text(texts: DataFrame) -> DataFrame:
    return texts.repartition(texts.sparkSession.sparkContext.defaultParallelism, "text")


def _with_segment_bounds(texts: DataFrame, num_segments: int) -> DataFrame:
    """Split each row's ``length`` evenly into ``num_segments`` rows with segment bounds."""
    segment = F.col("segment")
    return texts.withColumn(
        "segment", F.explode(F.lit(list(range(num_segments))))
    ).withColumns(
        {
            "start": F.floor(segment * F.col("length") / num_segments),
            "stop": F.floor((segment + 1) * F.col("length") / num_segments),
        }
    )


def fuzzy_join(texts: DataFrame, words: DataFrame, max_distance: int) -> DataFrame:
    """Join ``texts`` (column ``text``) to ``words`` (column ``word``) within ``max_distance``.

    Each word is split into ``max_distance + 1`` segments, so at least one appears unchanged near
    its original position in any matching text (Li et al., "Pass-Join", 2011). Only pairs that share
    such a segment are compared. A pair is returned with its ``distance`` once per shared segment.
    """
    offsets = F.lit(list(range(-max_distance, max_distance + 1)))
    start = F.col("start")
    stop = F.col("stop")
    shift = F.col("shift")
    segment_index = (
        _with_segment_bounds(
            words.withColumn("length", F.length("word")), max_distance + 1
        )
        .withColumn("piece", F.xxhash64(_part("word", start, stop)))
        .drop("start", "stop")
    )

    length_candidates = _repartition_by_text(texts).withColumn(
        "growth", F.explode(offsets)
    )
    length_candidates = length_candidates.withColumn(
        "length", F.length("text") - F.col("growth")
    )
    # Edits before the segment account for its shift; edits after it account for the remaining
    # length difference.
    within_max_distance = F.abs(shift) + F.abs(F.col("growth") - shift) <= max_distance
    probes = (
        _with_segment_bounds(length_candidates, max_distance + 1)
        .withColumn("shift", F.explode(offsets))
        .filter(within_max_distance & (start + shift >= 0))
        .withColumn("piece", F.xxhash64(_part("text", start + shift, stop + shift)))
        .drop("start", "stop", "growth", "shift")
    )
    distance = F.levenshtein("text", "word", max_distance).alias("distance")
    candidate_pairs = materialize(probes).join(
        materialize(segment_index), ["length", "segment", "piece"]
    )
    return candidate_pairs.select(*texts.columns, *words.columns, distance).filter(
        F.col("distance") >= 0
    )


def _split_into_blocks(texts: DataFrame, length: int) -> DataFrame:
    """Extract a ``block`` of up to ``length`` characters at every multiple of ``BLOCK_LENGTH``.

    ``around`` holds a hash of the text before and after the block.
    """
    start = F.col("start")
    block_starts = F.sequence(F.lit(0), F.length("text"), F.lit(BLOCK_LENGTH))
    return (
        texts.withColumn("start", F.explode(block_starts))
        .withColumns(
            {"before": _part("text", 0, start), "after": _part("text", start + length)}
        )
        .select(
            "node",
            _part("text", start, start + length).alias("block"),
            fingerprint(["before", "after"]).alias("around"),
        )
    )


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return ``(node, other)`` edges between distinct ``(node, text)`` rows at edit distance 1.

    Each text is expanded into its single-character deletion variants. Texts that match after a
    deletion at the same position differ by a substitution; they are linked to their minimum node
    rather than pairwise, which yields the same connected components. A variant that equals another
    full text indicates an insertion.

    The text outside a deletion's block is hashed once per block, which avoids rehashing a long
    note for every character.
    """
    offset = F.col("offset")
    content_hash = fingerprint(["around", "block"]).alias("content")
    offsets = F.sequence(F.lit(0), F.least(F.length("block"), F.lit(BLOCK_LENGTH)) - 1)
    deletions = materialize(
        _split_into_blocks(_repartition_by_text(texts), BLOCK_LENGTH + 1)
        .filter(F.col("block") != "")
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "block", F.concat(_part("block", 0, offset), _part("block", offset + 1))
        )
        .select("node", "offset", content_hash)
    )
    original_hashes = _split_into_blocks(
        _repartition_by_text(texts), BLOCK_LENGTH
    ).select(F.col("node").alias("other"), content_hash)
    substitution_groups = (
        deletions.groupBy("content", "offset")
        .agg(F.min("node").alias("other"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1)
    )
    substitutions = join_summary(
        deletions, substitution_groups, ["content", "offset"]
    ).select("node", "other")
    insertions = deletions.join(materialize(original_hashes), "content").select(
        "node", "other"
    )
    return substitutions.union(insertions).filter(F.col("node") != F.col("other"))
