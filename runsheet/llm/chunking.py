"""Content-defined chunking with a gear rolling hash.

In every window of ``longest`` consecutive words, a boundary is placed after the word with the
highest rolling hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Unlike a bit mask with size
limits, this depends only on nearby text, never on the previous boundary, and also splits repetitive
text. A passage therefore gets the same boundaries wherever it occurs, except within
``max_passage_margins`` of its two ends.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
# The hash is 16 bits wide and shifts once per byte. A word and its space are at least two bytes.
HASH_WINDOW_WORDS = 8


class WordBuffer(NamedTuple):
    """A text's words, each followed by one space, and the byte offsets that delimit them."""

    text: bytes
    offsets: np.ndarray

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the signed 64-bit digest of each word range (end exclusive)."""
        spans = zip(self.offsets[starts].tolist(), self.offsets[ends].tolist())
        digests = (xxh3_64_intdigest(self.text[start:end]) for start, end in spans)
        return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def build_word_buffer(text: bytes) -> WordBuffer:
    normalized = b" ".join([*text.split(), b""])
    return WordBuffer(
        normalized,
        np.flatnonzero(np.frombuffer(b" " + normalized, np.uint8) == ord(" ")),
    )


def compute_gear_hashes(text: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, in four doubling steps."""
    hashes = GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_bounds(words: WordBuffer, longest: int) -> np.ndarray:
    """Return the chunk boundaries as word indices, from 0 to the word count.

    Chunks have at most ``longest`` words, and about half as many on average.
    """
    hashes = compute_gear_hashes(words.text)[words.offsets[1:] - 1]
    is_bound = np.zeros(len(words.offsets), bool)
    is_bound[0] = is_bound[-1] = True
    if len(hashes) >= longest:
        window_argmax = sliding_window_view(hashes, longest).argmax(axis=1)
        is_bound[window_argmax + np.arange(1, len(window_argmax) + 1)] = True
    return np.flatnonzero(is_bound).astype(np.int32)


def hash_chunks(text: bytes, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's chunk boundaries (see ``find_chunk_bounds``) and each chunk's digest."""
    words = build_word_buffer(text)
    bounds = find_chunk_bounds(words, longest)
    return bounds, words.digests(bounds[:-1], bounds[1:])


def max_passage_margins(longest: int) -> tuple[int, int]:
    """Return the maximum word counts before and after the chunks shared by a passage's copies."""
    return HASH_WINDOW_WORDS - 1 + longest, longest - 1
