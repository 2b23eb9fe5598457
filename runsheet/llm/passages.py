"""Substring deduplication: remove passages that already occur earlier in the corpus.

1. Split each text into content-defined chunks and find duplicate chunks by hash. Chunks are small
   enough that all copies of a passage must share a run of them.
2. Check the windows of ``min_words`` words around each long run, since passages rarely align with
   chunk boundaries and a run may consist of several shorter duplicates. Among identical windows,
   the one with the lowest document id and then the lowest offset is the first occurrence.
3. Remove the words of all other checked windows.

To limit the impact of skew, frequent chunks only pass through an aggregation and a join that Spark
can split, and frequent windows only through an aggregation. Every array belongs to one document
and is bounded by its length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from runsheet.llm.batches import map_texts
from runsheet.llm.chunking import (
    HASH_WINDOW_WORDS,
    hash_chunks,
    max_passage_margins,
    build_word_buffer,
)
from runsheet.llm.corpus import (
    document_key,
    with_document_key,
    stored,
    text_bytes,
    workspace,
)
from runsheet.runtime import materialize

MIN_WORDS = 50
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def _max_chunk_words(min_words: int) -> int:
    """Return the maximum chunk size that leaves about a third of a passage between its margins."""
    longest = (min_words - HASH_WINDOW_WORDS) // 3
    if longest < 1:
        raise ValueError(f"min_words must be at least {HASH_WINDOW_WORDS + 3}")
    return longest


def _find_duplicate_chunks(docs: DataFrame, longest: int) -> DataFrame:
    """Return ``key, start, end`` for each chunk whose hash occurs more than once."""
    chunk_hashes = map_texts(
        text_bytes(),
        partial(hash_chunks, longest=longest),
        "bounds array<int>, digests array<bigint>",
    )
    hashed_df = stored(
        docs.select(document_key(), chunk_hashes.alias("text")).select("key", "text.*")
    )
    chunks_df = hashed_df.select(
        "key", "bounds", F.posexplode("digests").alias("at", "digest")
    ).select(
        "digest",
        "key",
        F.get("bounds", "at").alias("start"),
        F.get("bounds", F.col("at") + 1).alias("end"),
    )
    duplicate_digests_df = stored(
        chunks_df.groupBy("digest").count().where("count > 1").select("digest")
    )
    return chunks_df.join(duplicate_digests_df, "digest", "left_semi").drop("digest")


def _merge_adjacent_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge adjacent ``start, end`` ranges per ``key``. Input ranges must be disjoint."""
    parts = F.col("parts")
    first_parts = F.filter(
        parts, lambda part, i: ~part.start.eqNullSafe(F.get(parts, i - 1).end)
    )
    last_parts = F.filter(
        parts, lambda part, i: ~part.end.eqNullSafe(F.get(parts, i + 1).start)
    )
    runs = F.zip_with(
        first_parts, last_parts, lambda first, last: first.withField("end", last.end)
    )
    sorted_parts = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("parts")
    return ranges_df.groupBy("key").agg(sorted_parts).select("key", runs.alias("runs"))


def _find_candidate_ranges(
    duplicate_chunks_df: DataFrame, min_words: int, longest: int
) -> DataFrame:
    """Return ``suspects`` per ``key``: the word ranges in which a duplicate window may start."""
    left_margin, right_margin = max_passage_margins(longest)

    def to_candidate_range(run: Column) -> Column:
        start = F.greatest(run.start - left_margin, F.lit(0))
        return F.struct(
            start.alias("start"), (run.end + right_margin - min_words + 1).alias("end")
        )

    ranges = F.filter(
        F.transform("runs", to_candidate_range), lambda span: span.start < span.end
    )
    return (
        _merge_adjacent_ranges(duplicate_chunks_df)
        .select("key", ranges.alias("suspects"))
        .where(F.size("suspects") > 0)
    )


def _map_candidates(
    func: Callable, result_type: str, text: Column, *extra_cols: str
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_cols`` row by row, returning null for null text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(value.as_py() for value in row)) if row[0].is_valid else None
            for row in zip(*columns)
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply_batch, result_type)(text, *extra_cols)


def _ranges_to_mask(ranges: list[dict] | None, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true at indices covered by ``ranges``."""
    mask = np.zeros(max(length, 0), bool)
    for span in ranges or []:
        mask[span["start"] : span["end"]] = True
    return mask


def _hash_candidate_windows(
    text: bytes, suspects: list[dict], min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first start position and the hash of each distinct candidate window in a text."""
    words = build_word_buffer(text)
    starts = np.flatnonzero(
        _ranges_to_mask(suspects, len(words.offsets) - min_words)
    ).astype(np.int32)
    digests, first_indices = np.unique(
        words.digests(starts, starts + min_words), return_index=True
    )
    return starts[first_indices], digests


def _find_first_occurrences(
    docs: DataFrame, suspects: DataFrame, min_words: int
) -> DataFrame:
    """Return ``originals`` per ``key``: start ranges of candidate windows with no earlier copy."""
    window_hashes = _map_candidates(
        partial(_hash_candidate_windows, min_words=min_words),
        "starts array<int>, digests array<bigint>",
        text_bytes(),
        "suspects",
    )
    # Among identical texts only the earliest can contain a first occurrence, so skip hashing the rest.
    earliest_df = suspects.groupBy("key.variant", "suspects").agg(
        F.min("key").alias("key")
    )
    texts_df = docs.select(document_key(), "text").join(
        stored(earliest_df.drop("variant")), "key"
    )
    windows_df = stored(
        texts_df.select("key", window_hashes.alias("text")).select("key", "text.*")
    )
    occurrences_df = windows_df.select(
        "key", "starts", F.posexplode("digests").alias("at", "digest")
    ).select(
        "digest", F.struct("key", F.get("starts", "at").alias("start")).alias("place")
    )
    first_occurrences_df = (
        occurrences_df.groupBy("digest")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    return _merge_adjacent_ranges(
        first_occurrences_df.withColumn("end", F.col("start") + 1)
    ).toDF("key", "originals")


def _mask_to_ranges(mask: np.ndarray) -> np.ndarray:
    """Return a ``[start, end)`` row for each run of true values in ``mask``."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _remove_duplicate_spans(
    text: bytes, suspects: list[dict], originals: list[dict] | None, min_words: int
) -> tuple | None:
    """Return the remaining text, removed spans and removed word count, or None if unchanged."""
    word_offsets = _mask_to_ranges(IS_WORD_BYTE.take(np.frombuffer(text, np.uint8)))[
        :, 0
    ]
    num_windows = len(word_offsets) - min_words + 1
    is_duplicate_start = _ranges_to_mask(suspects, num_windows) & ~_ranges_to_mask(
        originals, num_windows
    )
    if not is_duplicate_start.any():
        return None
    is_removed = np.convolve(is_duplicate_start, np.ones(min_words)) > 0
    starts, ends = np.append(word_offsets, len(text))[
        _mask_to_ranges(is_removed)
    ].T.tolist()
    retained_segments = (
        text[start:stop] for start, stop in zip([0, *ends], [*starts, len(text)])
    )
    return (
        b"".join(retained_segments),
        list(zip(starts, ends)),
        np.count_nonzero(is_removed),
    )


def _with_span_removals(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each input ``row`` with its removal result in ``cut``, which is null if unchanged."""
    longest = _max_chunk_words(min_words)
    with workspace(docs.sparkSession):
        duplicate_chunks_df = stored(_find_duplicate_chunks(docs, longest))
        candidates_df = materialize(
            _find_candidate_ranges(duplicate_chunks_df, min_words, longest)
        )
    with workspace(docs.sparkSession):
        ranges_df = materialize(
            candidates_df.join(
                _find_first_occurrences(docs, candidates_df, min_words), "key", "left"
            )
        )
    removal = _map_candidates(
        partial(_remove_duplicate_spans, min_words=min_words),
        f"remainder binary, spans {SPANS_SCHEMA}, words bigint",
        F.when(F.isnotnull("suspects"), F.col("row.text").cast("binary")),
        "suspects",
        "originals",
    )
    return (
        with_document_key(docs)
        .join(ranges_df, "key", "left")
        .select("row", removal.alias("cut"))
    )


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    Earlier means in a document with a lower id, or at a lower offset in the same document, so the
    first occurrence is kept. Words must match exactly, but the whitespace between them may differ.
    Each word is removed along with its trailing whitespace.

    Returns ``doc_id``, the remaining ``text``, ``removed_words`` and ``removed_spans`` (byte
    offsets in the original text, end exclusive) for each row. Null, empty and unaffected texts are
    returned unchanged. Null ids sort first, and ``document_key`` breaks ties. Rows with the same id
    and text count as one document and get the same result. Empty input returns an empty DataFrame.
    """
    return _with_span_removals(docs.select("doc_id", "text"), min_words).select(
        "row.doc_id",
        F.coalesce(F.col("cut.remainder").cast("string"), "row.text").alias("text"),
        F.coalesce("cut.words", F.lit(0)).alias("removed_words"),
        F.coalesce("cut.spans", F.array().cast(SPANS_SCHEMA)).alias("removed_spans"),
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate passages as in ``cut_repeated_passages``, preserving all other columns.

    Rows that lose all their words are dropped. If present, ``n_chars`` is updated for changed texts.
    """
    remaining_text = F.col("cut.remainder").cast("string")
    updated_row = F.col("row").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        length = F.length(remaining_text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    rows = F.when(F.isnull("cut"), F.array("row")).when(
        remaining_text.rlike(r"\S"), F.array(updated_row)
    )
    return _with_span_removals(docs, min_words).select(F.inline(rows))
