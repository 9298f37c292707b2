"""Parse SentencePiece model files from the protobuf wire format."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from itertools import count
from typing import NamedTuple

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token ID is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The integer value of a byte piece such as ``<0x41>``."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its encoding settings."""

    pieces: tuple[Piece, ...]
    merges_pairs: bool
    unknown_text: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model, raising ``ValueError`` for unsupported settings."""
        message = _parse_fields(model_bytes)
        trainer = _parse_singular_fields(b"".join(message[2]))
        normalizer = _parse_singular_fields(b"".join(message[3]))
        pieces = tuple(
            Piece(
                entry[1].decode(),
                struct.unpack("<f", entry.get(2, bytes(4)))[0],
                PieceType(entry.get(3, 1)),
            )
            for entry in map(_parse_singular_fields, message[1])
        )
        model_type = trainer.get(3, 1)
        whitespace_as_suffix = trainer.get(24)
        escape_whitespaces = normalizer.get(5, 1)
        if model_type not in (1, 2) or whitespace_as_suffix or not escape_whitespaces:
            raise ValueError(
                "only unigram and BPE models that mark the starts of words are supported"
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError("user-defined and unused pieces are not supported")
        return cls(
            pieces,
            merges_pairs=model_type == 2,
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, 1)),
            squeezes_spaces=bool(normalizer.get(4, 1)),
        )


def _parse_fields(message: bytes) -> dict[int, list]:
    """Group protobuf values by field number, decoding varints as integers and leaving the rest as bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        else:
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _read_varint(stream: BytesIO) -> int:
    value = 0
    for shift in count(0, 7):
        (byte,) = stream.read(1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value
