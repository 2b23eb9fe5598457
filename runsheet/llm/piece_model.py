"""Load the normalizer and segmenter from a serialized SentencePiece model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BytesIO

from sentencepiece import SentencePieceProcessor

from runsheet.llm.normalizer import CharacterMap, Normalizer

# Protobuf field numbers, one line per message: model, piece, trainer spec, normalizer spec.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
WHITESPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
USER_DEFINED = 4
# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, DELIMITED = 0, 2
FIXED_WIDTHS = {1: 8, 5: 4}


def _read_varint(stream: BytesIO) -> int:
    value, shift = 0, 0
    while (byte := stream.read(1)[0]) & 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                FIXED_WIDTHS.get(wire_type) or _read_varint(stream)
            )


def read_normalizer(model: bytes) -> Normalizer:
    fields = list(_iter_proto_fields(model))
    # Protobuf merges multiple occurrences of an embedded message as if they were concatenated.
    trainer_spec, normalizer_spec = (
        dict(
            _iter_proto_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (TRAINER_SPEC, NORMALIZER_SPEC)
    )
    pieces = (
        dict(_iter_proto_fields(value))
        for field_number, value in fields
        if field_number == PIECES
    )
    user_symbols = [
        piece[PIECE_TEXT] for piece in pieces if piece.get(PIECE_TYPE) == USER_DEFINED
    ]
    symbol_pattern = b"|".join(
        map(re.escape, sorted(user_symbols, key=len, reverse=True))
    )
    return Normalizer(
        character_map=CharacterMap(normalizer_spec.get(CHARACTER_MAP, b"")),
        verbatim=re.compile(b"(?=(%b))" % symbol_pattern) if user_symbols else None,
        add_dummy_space=bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True)),
        space_is_suffix=bool(trainer_spec.get(WHITESPACE_AS_SUFFIX, False)),
        remove_extra_spaces=bool(normalizer_spec.get(REMOVE_EXTRA_WHITESPACES, True)),
        escape_spaces=bool(normalizer_spec.get(ESCAPE_WHITESPACES, True)),
    )


def read_segmenter(model: bytes) -> SentencePieceProcessor:
    """Load the model with built-in normalization disabled, for use on already normalized text."""
    tags = (
        CHARACTER_MAP << 3 | DELIMITED,
        ADD_DUMMY_PREFIX << 3 | VARINT,
        REMOVE_EXTRA_WHITESPACES << 3 | VARINT,
    )
    # Later fields override earlier ones, and a zero byte encodes both "false" and "empty".
    cleared_fields = b"".join(bytes([tag, 0]) for tag in tags)
    override = (
        bytes([NORMALIZER_SPEC << 3 | DELIMITED, len(cleared_fields)]) + cleared_fields
    )
    return SentencePieceProcessor(model_proto=model + override)
