"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from runsheet.llm.anchors import find_hamming_components
from runsheet.llm.batches import map_texts
from runsheet.llm.corpus import document_key, stored, text_bytes
from runsheet.operators.frames import join_summary

SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a signed 64-bit SimHash of the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (bigint), ``component_id`` (the component's smallest id),
    ``kept`` (true for that document) and ``key`` for each row.

    Null texts and texts with no words have fingerprint zero and are matched normally. Rows with a
    null id are also matched, but are kept only if every id in the component is null, in which case
    ``component_id`` is null. Ties on id go to the smallest ``key``. Rows with the same id and text
    get the same result. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_col = map_texts(
        text_bytes(), partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints_df = stored(
        docs.select(document_key(), fingerprint_col.alias("fingerprint"))
    )
    # Both joins can have one row per document on each side, so neither should be a broadcast join.
    components_df = stored(find_hamming_components(fingerprints_df, max_distance)).hint(
        "merge"
    )
    members_df = stored(
        fingerprints_df.join(components_df, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id"), "key")
    representatives_df = members_df.groupBy("component").agg(
        F.min_by("key", sort_key).alias("keeper")
    )
    return join_summary(
        members_df.hint("merge"), representatives_df, "component"
    ).select(
        "key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
        "key",
    )
