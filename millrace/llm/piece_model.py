"""Parse the vocabulary and settings of a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Field numbers and values in SentencePiece's public ModelProto format.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACE = 4
_ESCAPE_SPACE = 5
_BPE_MODEL_TYPE = 2
_VARINT, _SIZED, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Pieces with higher scores are merged first."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by token id, and the settings that affect encoding."""

    pieces: list[Piece]
    begin_id: int
    end_id: int
    dummy_prefix: bool
    unknown_text: str


def parse_model(content: bytes) -> PieceModel:
    """Parse the ``content`` of a ``.model`` file.

    Raises ValueError if the encoder cannot reproduce the model's token ids exactly.
    """
    fields = list(_fields(content))
    entries = (
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    pieces = [
        Piece(
            entry[_TEXT].decode(),
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
            entry.get(_KIND, PieceType.NORMAL.value),
        )
        for entry in entries
    ]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    model = PieceModel(
        pieces,
        trainer.get(_BEGIN_ID, 1),
        trainer.get(_END_ID, 2),
        bool(normalizer.get(_DUMMY_PREFIX, True)),
        trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
    )
    piece_types = {piece.kind for piece in pieces}
    checks = {
        "is not BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "has no begin or end id": max(model.begin_id, model.end_id) >= len(pieces),
        "has user-defined or unused pieces": piece_types
        & {PieceType.USER_DEFINED, PieceType.UNUSED},
        "has pieces that span words": any(
            "▁" in piece.text.lstrip("▁") for piece in pieces
        ),
        "maps characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "drops or moves spaces": normalizer.get(_REMOVE_EXTRA_SPACE, True)
        or not normalizer.get(_ESCAPE_SPACE, True)
        or trainer.get(_SPACE_AS_SUFFIX),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"This model is not supported: it {', '.join(errors)}")
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size = _FIXED_SIZES.get(wire_type)
            if wire_type == _SIZED:
                size, position = _read_varint(message, position)
            if size is None:
                raise ValueError("This is not a SentencePiece model")
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("This is not a SentencePiece model")
