"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalized here while tracking its alignment to the source. SentencePiece then only segments
the normalized text, and the piece boundaries are mapped back to source offsets via the alignment.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from runsheet.llm.batches import map_slices
from runsheet.llm.corpus import valid_utf8_text
from runsheet.llm.piece_model import read_normalizer, read_segmenter

ENCODING_SCHEMA = "ids array<int>, bounds array<int>"


class AlignedEncoder:
    """Encodes text into token ids and the source byte offsets of the token boundaries."""

    def __init__(self, model: bytes):
        self._normalizer = read_normalizer(model)
        self._segmenter = segmenter = read_segmenter(model)
        ids = list(range(segmenter.vocab_size()))
        self._piece_bytes = self._sizes(ids, segmenter.id_to_piece(ids))

    def _sizes(self, ids: list[int], pieces: list[str]) -> np.ndarray:
        utf8_lengths = [len(piece.encode()) for piece in pieces]
        return np.where(self._segmenter.is_byte(ids), 1, utf8_lengths)

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        normalized_text, source_offsets = self._normalizer.normalize(source)
        ids = self._segmenter.encode_as_numpy(normalized_text)
        sizes = self._piece_bytes.take(ids)
        if self._segmenter.unk_id() in ids:
            # The unknown token can represent any text, so its size must come from the piece string.
            sizes = self._sizes(
                ids.tolist(),
                self._segmenter.encode(normalized_text.decode(), out_type=str),
            )
        return ids, source_offsets.take(np.append(0, np.cumsum(sizes)))


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays, dtype=np.int32))


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode each full text as SentencePiece does, without BOS/EOS tokens or sampling.

    Returns ``doc_id``, ``ids`` and ``bounds``: piece ``i`` corresponds to UTF-8 bytes
    ``bounds[i]`` to ``bounds[i + 1]`` of the original text. If one source character produces several
    pieces, the last gets its span and the others get empty spans. With ``round_trip``, a ``decoded``
    column holds the decoded ids, which avoids sending them to Python a second time.

    The model file is read on the driver and serialized with the UDF. A null text is treated as
    empty and produces no tokens. Null and duplicate document ids are passed through unchanged.
    Empty input returns an empty DataFrame.
    """
    model = Path(model_path).read_bytes()
    encoder = AlignedEncoder(model)
    decoder = SentencePieceProcessor(model_proto=model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, bounds = zip(*map(encoder.encode, texts.to_pylist()))
        fields = {"ids": _to_list_array(ids), "bounds": _to_list_array(bounds)}
        if round_trip:
            fields["decoded"] = pa.array(map(decoder.decode, ids), pa.string())
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    result_type = (
        f"{ENCODING_SCHEMA}, decoded string" if round_trip else ENCODING_SCHEMA
    )
    encoding = map_slices(valid_utf8_text().cast("binary"), encode_batch, result_type)
    return docs.select("doc_id", encoding.alias("encoding")).select(
        "doc_id", "encoding.*"
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text with SentencePiece, returning null for a null array."""
    decoder = SentencePieceProcessor(model_file=model_path)

    def decode(rows: pa.Array) -> pa.Array:
        texts = [decoder.decode(row.as_py()) if row.is_valid else None for row in rows]
        return pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")(ids)
