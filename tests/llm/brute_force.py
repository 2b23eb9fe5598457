"""Brute-force reference implementations of the LLM operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

import numpy as np
import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[i : i + shingle_size] for i in range(len(words) - shingle_size + 1)
    ] or [words]
    hashes = [
        xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles if s
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def group_by_hamming_distance(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, comparing all pairs of unsigned fingerprints."""
    ids = sorted(fingerprints)
    values = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    labels = np.full(len(ids), -1)
    for root in range(len(ids)):
        if labels[root] < 0:
            labels[root], frontier = root, [root]
            while frontier:
                within_distance = (
                    np.bitwise_count(values ^ values[frontier.pop()]) <= max_distance
                )
                neighbors = np.flatnonzero(within_distance & (labels < 0))
                labels[neighbors] = root
                frontier += neighbors.tolist()
    return {doc_id: ids[label] for doc_id, label in zip(ids, labels)}


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


def repeated_words(
    texts: Mapping[int, str | None], ngram_size: int
) -> dict[int, set[int]]:
    """Map each ID to the word positions covered by n-grams that occurred earlier in the corpus."""
    seen_hashes, repeated_positions = set(), {}
    for doc_id in sorted(texts):
        words, repeated_positions[doc_id] = split_words(texts[doc_id]), set()
        for i in range(len(words) - ngram_size + 1):
            ngram_hash = hash(tuple(words[i : i + ngram_size]))
            if ngram_hash in seen_hashes:
                repeated_positions[doc_id].update(range(i, i + ngram_size))
            seen_hashes.add(ngram_hash)
    return repeated_positions
