"""Test normalization, token IDs and spans against the sentencepiece library."""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from runsheet.llm.jobs import SENTENCE_PIECE_MODEL, compute_sentence_piece_digests
from runsheet.llm.piece_model import read_normalizer
from runsheet.llm.sentence_pieces import AlignedEncoder, decode_pieces, encode_pieces
from runsheet.llm.tokens import resolve_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.builders import EDGE_CASE_ROWS, documents, make_edge_case_documents

TEXT_FRAGMENTS = [
    *"   \t\n\x00\x01\xa0\u200b\u3000▁ﬁ①㈱Ａｶﾞe\u0301¨é語😀𝔘",
    "the",
    "<ﬁ>",
    "<s>",
    "\ufdfa",
]
TEXTS = [
    "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 12)) for seed in range(2500)
]


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field; append it to a model to override or extend it."""
    size, varint_bytes = len(payload), []
    while size >= 0x80:
        size, varint_bytes = size >> 7, [*varint_bytes, size & 0x7F | 0x80]
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


def encode_normalizer_spec(rule_name: str, **flags: bool) -> bytes:
    flags = {"add_dummy_prefix": True, "escape_whitespaces": True, **flags}
    return encode_proto_field(
        3,
        SentencePieceNormalizer(
            rule_name=rule_name, **flags
        ).serialized_normalizer_spec(),
    )


MODEL_VARIANTS = {
    "as given": b"",
    "compatibility forms": encode_normalizer_spec(
        "nfkc", remove_extra_whitespaces=False
    ),
    "squeezed": encode_normalizer_spec("nmt_nfkc", remove_extra_whitespaces=True),
    "folded": encode_normalizer_spec(
        "nmt_nfkc_cf", remove_extra_whitespaces=True, add_dummy_prefix=False
    ),
    "own symbol": encode_normalizer_spec("nmt_nfkc")
    + encode_proto_field(1, encode_proto_field(1, "<ﬁ>".encode()) + b"\x18\x04"),
    "space last": encode_normalizer_spec("nfkc", remove_extra_whitespaces=True)
    + encode_proto_field(2, b"\xc0\x01\x01"),
}


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(SENTENCE_PIECE_MODEL)


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_normalization_offsets_ids_and_spans_match_sentencepiece(model_path, variant):
    model = Path(model_path).read_bytes() + MODEL_VARIANTS[variant]
    reference = SentencePieceProcessor(model_proto=model)
    normalizer = read_normalizer(model)
    encoder = AlignedEncoder(model)
    for text in TEXTS:
        normalized, offsets = normalizer.normalize(text.encode())
        expected_text, expected_offsets = reference.normalize(
            text.encode(), with_offsets=True
        )
        assert normalized == expected_text, repr(text)
        assert not expected_text or offsets.tolist() == expected_offsets, repr(text)

        ids, bounds = encoder.encode(text.encode())
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == expected["ids"]
        spans = [text.encode()[start:end].decode() for start, end in pairwise(bounds)]
        assert spans == [text[start:end] for start, end in expected["offsets"]]


def test_unknown_piece_spans_consecutive_unknown_characters():
    # Synthetic vocabulary without byte pieces; the last two bytes of each entry encode its type.
    pieces = [("<unk>", 2), ("▁", 1), ("a", 1), ("f", 1), ("i", 1)]
    entries = (
        encode_proto_field(1, text.encode()) + bytes([0x18, piece_type])
        for text, piece_type in pieces
    )
    model = b"".join(encode_proto_field(1, entry) for entry in entries)
    source = "a語😀  ﬁ".encode()
    normalizer_spec = encode_normalizer_spec("nfkc", remove_extra_whitespaces=True)
    ids, bounds = AlignedEncoder(model + normalizer_spec).encode(source)
    spans = [source[start:end].decode() for start, end in pairwise(bounds)]
    assert list(zip(ids, spans)) == [
        (1, ""),
        (2, "a"),
        (0, "語😀"),
        (1, "  "),
        (3, ""),
        (4, "ﬁ"),
    ]


def test_sample_digests_match_sentencepiece(
    spark, sample_dir, sample_texts, model_path
):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = reference.encode(text)
        results = ",".join(map(str, ids)), reference.decode(ids)
        digests = [sha256(result.encode()).hexdigest() for result in results]
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_same_rows(compute_sentence_piece_digests(spark, sample_dir), expected)


def test_edge_case_rows_round_trip(spark, model_path):
    encoded_df = encode_pieces(make_edge_case_documents(spark), model_path)
    decoded_df = encoded_df.select("doc_id", decode_pieces(F.col("ids"), model_path))
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    )
    decoded_null_df = spark.range(1).select(
        decode_pieces(F.lit(None).cast("array<int>"), model_path)
    )
    assert_same_rows(decoded_null_df, [(None,)])


def test_empty_input(spark, model_path):
    assert encode_pieces(documents(spark, []), model_path).isEmpty()
