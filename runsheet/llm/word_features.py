"""Split batches of text into words and extract hashed affix, n-gram and lexicon features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURE_BITS = 18
NGRAM_LENGTHS = (1, 2, 3)
# Shorter affixes are already covered by the n-grams that include a word boundary.
AFFIX_LENGTHS = (3, 4)
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words: ``indices`` into ``distinct`` in text order, and word ``counts`` per text."""

    distinct: pa.Array
    indices: np.ndarray
    counts: np.ndarray


class Lexicon(NamedTuple):
    """Frequent ``words``, each with a one-based class id for the set of languages that list it."""

    words: pa.Array
    classes: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on whitespace, lowercase, keep only letters and marks, and drop tokens with no letter."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    distinct = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", ""
    )
    indices = encoded.indices.to_numpy()
    is_word = pc.match_substring_regex(distinct, r"\pL").to_numpy(zero_copy_only=False)[
        indices
    ]
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    return Words(
        distinct,
        indices[is_word],
        np.bincount(text_indices[is_word], minlength=len(texts)),
    )


def _hash_features(feature_type: int, components: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(components[0]), feature_type << 32, np.uint64)
    for component in components:
        hashes = (hashes ^ component) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def extract_word_features(
    words: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature hashes, with one entry per feature occurrence."""
    padded_lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 1
    padded_text = " ".join(["", *words.to_pylist(), ""]).encode("utf-32-le")
    code_points = np.frombuffer(padded_text, "<u4").astype(np.uint64)
    # Offsets of the spaces after and before each word.
    ends = np.cumsum(padded_lengths)
    starts = ends - padded_lengths

    word_indices = np.arange(len(words))
    char_to_word = np.repeat(word_indices, padded_lengths)
    positions = np.arange(len(char_to_word))
    limits = ends[char_to_word]
    shifted_chars = [
        code_points[np.minimum(positions + shift, limits)]
        for shift in range(max(NGRAM_LENGTHS))
    ]
    ngrams = [shifted_chars[:length] for length in NGRAM_LENGTHS]

    affix_offsets = range(1, max(AFFIX_LENGTHS) + 1)
    prefix_chars = [
        code_points[np.minimum(starts + offset, ends)] for offset in affix_offsets
    ]
    suffix_chars = [
        code_points[np.maximum(ends - offset, starts)] for offset in affix_offsets
    ]
    affixes = [
        chars[:length]
        for chars in (prefix_chars, suffix_chars)
        for length in AFFIX_LENGTHS
    ]
    lexicon_indices = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
    lexicon_classes = [np.append(lexicon.classes, np.uint64(0))[lexicon_indices]]

    features = [
        _hash_features(i, components)
        for i, components in enumerate([*ngrams, *affixes, lexicon_classes])
    ]
    feature_to_word = [char_to_word] * len(ngrams) + [word_indices] * (len(affixes) + 1)
    return np.concatenate(feature_to_word), np.concatenate(features)
