"""SentencePiece text normalization that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

SPACE = ord(" ")
SPACE_SYMBOL = "▁".encode()
LEAF_AND_LABEL_MASK = 0x800000FF
MAX_CONTINUATION_BYTES = 3

# Maps the start offset of a rule match to its end offset and replacement bytes.
Rewrites = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's precompiled rewrite rules: a double-array byte trie followed by the replacements.

    Each 32-bit unit of the trie holds a label (bits 0 to 7), whether a rule ends there (bit 8) and
    the offset to its children (from bit 10, scaled by 256 if bit 9 is set). A leaf has bit 31 set
    and holds the offset of its null-terminated replacement.
    """

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(
            np.int64
        )
        self._offsets = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._replacements = compiled[4 + trie_bytes :]

    def _replacement(self, leaf: int) -> bytes:
        start = self._units[leaf] & 0x7FFFFFFF
        return self._replacements[start : self._replacements.index(0, start)]

    def longest_matches(self, source: bytes) -> Rewrites:
        """Return the longest matching rule at every offset that has a match.

        The trie is traversed from all offsets at once, advancing one byte per iteration.
        """
        if not len(self._units):
            return {}
        # No rule contains the byte 0xFF, so it acts as a sentinel that terminates every traversal.
        data = np.frombuffer(source + b"\xff", np.uint8)
        starts = np.arange(len(source))
        nodes = np.full(len(source), self._offsets[0])
        depth = 0
        matches = {}
        while len(starts):
            labels = data[starts + depth]
            nodes = nodes ^ labels
            is_match = self._units[nodes] & LEAF_AND_LABEL_MASK == labels
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            has_leaf = self._units[nodes] & 0x100 > 0
            nodes = nodes ^ self._offsets[nodes]
            for start, leaf in zip(starts[has_leaf].tolist(), nodes[has_leaf].tolist()):
                matches[start] = (start + depth, self._replacement(leaf))
        return matches


def _apply_rewrites(source: bytes, rewrites: Rewrites) -> tuple[bytes, np.ndarray]:
    """Return the rewritten text and, per byte, the source offset of its character or rule match."""
    text_parts, offset_parts, consumed = [], [], 0
    for start, (end, replacement) in rewrites.items():
        text_parts += [source[consumed:start], replacement]
        offset_parts.append(
            np.minimum(np.arange(consumed, start + len(replacement)), start)
        )
        consumed = end
    text = b"".join([*text_parts, source[consumed:]])
    offsets = np.concatenate(
        [*offset_parts, np.arange(consumed, len(source) + 1)], dtype=np.int32
    )
    continuation_indices = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    for _ in range(MAX_CONTINUATION_BYTES):
        offsets[continuation_indices] = offsets[continuation_indices - 1]
    return text, offsets


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Drop leading spaces, and spaces that follow a space from an earlier source character."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == SPACE
    run_starts = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    keep_mask = ~is_space | ((run_starts > 0) & (offsets[:-1] == offsets[run_starts]))
    return data[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalization settings. ``verbatim`` matches its user-defined symbols."""

    character_map: CharacterMap
    verbatim: re.Pattern[bytes] | None
    add_dummy_space: bool
    space_is_suffix: bool
    remove_extra_spaces: bool
    escape_spaces: bool

    def _rewrites(self, source: bytes) -> Rewrites:
        """Select non-overlapping rule and symbol matches, by longest prefix from left to right."""
        matches = self.character_map.longest_matches(source)
        for symbol in self.verbatim.finditer(source) if self.verbatim else ():
            matches[symbol.start(1)] = (symbol.end(1), symbol[1])
        rewrites, consumed = {}, 0
        for start in sorted(matches):
            if start >= consumed:
                rewrites[start] = matches[start]
                consumed, _ = matches[start]
        return rewrites

    def _first_offset(self, source: bytes, rewrites: Rewrites) -> int:
        """Return the first source offset, skipping leading spaces if ``remove_extra_spaces`` is set."""
        start = 0
        while self.remove_extra_spaces:
            end, normalized = rewrites.get(
                start, (start + 1, source[start : start + 1])
            )
            if normalized != b" ":
                break
            start = end
        return start

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each byte, plus the end offset.

        All bytes of a character or replacement map to the start offset of its source span.
        """
        rewrites = self._rewrites(source)
        text, offsets = _apply_rewrites(source, rewrites)
        if self.remove_extra_spaces:
            text, offsets = _collapse_spaces(text, offsets)
        first_offset = self._first_offset(source, rewrites)
        needs_space = self.add_dummy_space and first_offset < len(source)
        if needs_space and not self.space_is_suffix:
            text = b" " + text
            offsets = np.append(np.int32(first_offset), offsets)

        space = SPACE_SYMBOL if self.escape_spaces else b" "
        is_space = np.frombuffer(text + b"\0", np.uint8) == SPACE
        text = text.replace(b" ", space)
        offsets = offsets.repeat(1 + (len(space) - 1) * is_space)
        end = len(text)
        while self.remove_extra_spaces and text.endswith(space, 0, end):
            end -= len(space)
        text, offsets = text[:end], offsets[: end + 1]
        if needs_space and self.space_is_suffix:
            text = text + space
            offsets = np.append(offsets, offsets[-1].repeat(len(space)))
        return text, offsets
