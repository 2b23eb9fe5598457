"""Tokenize text with a ``tokenizers`` file and split the ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from runsheet.llm.batches import flatten_bytes, map_slices, map_texts, unflatten_bytes
from runsheet.llm.corpus import valid_utf8_text

ID_TYPE = np.dtype("<u4")
# Words are deduplicated per slice, so larger slices skip more redundant encoding.
SLICE_BYTES = 32 << 20
WORDS_PER_CALL = 256
# Lookup table of the UTF-8 bytes that can start a whitespace character.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens preserve the input bytes and never cross a ``_find_word_bounds`` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii() and set(" .,").isdisjoint(token.content)
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _is_word_start(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of ``offsets`` holding a space before non-whitespace, which always starts a token."""
    return (data[offsets] == ord(" ")) & ~IS_WHITESPACE_LEAD_BYTE[
        data.take(offsets + 1, mode="clip")
    ]


def _find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, space-prefixed words, and periods or commas after a letter."""
    is_bound = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data == ord(" "))
    is_bound[space_offsets] = _is_word_start(data, space_offsets)
    for punct in b".,":
        punct_offsets = np.flatnonzero(data == punct)
        is_bound[punct_offsets] = IS_ASCII_LETTER[data[punct_offsets - 1]]
    is_bound[text_bounds] = True
    return np.flatnonzero(is_bound).astype(np.int32)


def _encode(text: str, tokenizer: Tokenizer) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE).tobytes()


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> pa.Array:
    """Return each word's token ids. Space-prefixed words are concatenated to reduce tokenizer calls."""
    data, bounds = flatten_bytes(words)
    is_batch_start = np.append(
        ~_is_word_start(data, bounds[:-1]) | (np.diff(bounds) < 2), True
    )
    is_batch_start[::WORDS_PER_CALL] = True
    strings = (
        unflatten_bytes(data, bounds[is_batch_start]).cast(pa.string()).to_pylist()
    )
    ids = np.frombuffer(
        b"".join(_encode(string, tokenizer) for string in strings), ID_TYPE
    )
    token_offsets = np.searchsorted(np.cumsum(token_bytes[ids]), bounds, side="right")
    return unflatten_bytes(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)


def _encode_by_word(
    texts: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> pa.Array:
    """Tokenize ``texts`` by encoding each distinct word once. The ids match whole-text encoding."""
    data, text_bounds = flatten_bytes(texts)
    word_bounds = _find_word_bounds(data, text_bounds)
    words = unflatten_bytes(data, word_bounds).dictionary_encode()
    encoded = _encode_words(words.dictionary, tokenizer, token_bytes).take(
        words.indices
    )
    ids, id_bounds = flatten_bytes(encoded)
    return unflatten_bytes(ids, id_bounds[np.searchsorted(word_bounds, text_bounds)])


def encode_token_ids(tokenizer_path: str) -> Column:
    """Encode the full ``text`` column as little-endian uint32 token ids, without adding special tokens.

    The tokenizer is loaded on the driver and serialized to the executors. Null text is treated as empty.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_per_word_encoding(tokenizer):
        return map_texts(
            valid_utf8_text(), partial(_encode, tokenizer=tokenizer), "binary"
        )
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    encode = partial(_encode_by_word, tokenizer=tokenizer, token_bytes=token_bytes)
    return map_slices(valid_utf8_text(), encode, "binary", SLICE_BYTES)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of ``capacity`` tokens.

    The first piece holds any remainder. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token
    offset), ``length`` and ``ids`` (encoded as in ``encode_token_ids``). Null or empty text yields one
    piece containing only ``end_id``. Null and duplicate ``doc_id`` values pass through unchanged.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    bytes_per_id = ID_TYPE.itemsize
    terminated_ids = F.concat(
        encode_token_ids(tokenizer_path), F.lit(end_id.to_bytes(bytes_per_id, "little"))
    )
    encoded_df = docs_df.select("doc_id", terminated_ids.alias("all_ids"))
    token_count = (F.length("all_ids") / bytes_per_id).cast("int")

    def build_piece(end: Column, index: Column) -> Column:
        start = F.greatest(end - capacity, F.lit(0))
        return F.struct(
            index.alias("piece"),
            start.cast("long").alias("start"),
            (end - start).cast("long").alias("length"),
            F.substring(
                "all_ids", start * bytes_per_id + 1, (end - start) * bytes_per_id
            ).alias("ids"),
        )

    end_offsets = F.sequence(
        (token_count - 1) % capacity + 1, token_count, F.lit(capacity)
    )
    return encoded_df.select("doc_id", F.inline(F.transform(end_offsets, build_piece)))
