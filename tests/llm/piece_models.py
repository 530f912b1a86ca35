"""Tiny SentencePiece model files with synthetic pieces and scores for tests."""

from __future__ import annotations

import struct
from collections.abc import Mapping
from random import Random

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6

LETTERS = "ab▁é語"


def serialize_model(model_type: int, scores: Mapping[str, float]) -> bytes:
    """Serialize a model with byte fallback and no normalisation other than a prepended space."""
    pieces = [
        ("<unk>", 0, _UNKNOWN),
        *((f"<0x{byte:02X}>", 0, _BYTE) for byte in range(256)),
        *((piece, score, _NORMAL) for piece, score in scores.items()),
    ]
    encoded_pieces = (
        _encode_message_field(
            1,
            _encode_message_field(1, piece.encode())
            + _encode_float_field(2, score)
            + _encode_int_field(3, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    trainer_spec = _encode_message_field(
        2, _encode_int_field(3, model_type) + _encode_int_field(35, 1)
    )
    normalizer_spec = _encode_message_field(3, _encode_int_field(4, 0))
    return b"".join([*encoded_pieces, trainer_spec, normalizer_spec])


def random_pieces(rng: Random, count: int = 60) -> list[str]:
    """Return `LETTERS`, random merges of two earlier pieces, and one piece that merging may not reach."""
    pieces = list(LETTERS)
    while len(pieces) < count:
        merged = rng.choice(pieces) + rng.choice(pieces)
        if merged not in pieces and len(merged) <= 5:
            pieces.append(merged)
    return [*pieces, "ab語ab語ab語ab"]


def random_texts(rng: Random, pieces: list[str], count: int = 300) -> list[str]:
    """Generate texts by concatenating random pieces and out-of-vocabulary characters."""
    choices = [*pieces, "z", "誤", "😀"]
    texts = ("".join(rng.choices(choices, k=rng.randrange(12))) for _ in range(count))
    return [text.replace("▁", " ") for text in texts]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_int_field(field_number: int, value: int) -> bytes:
    return _encode_varint(8 * field_number) + _encode_varint(value)


def _encode_message_field(field_number: int, payload: bytes) -> bytes:
    return _encode_varint(8 * field_number + 2) + _encode_varint(len(payload)) + payload


def _encode_float_field(field_number: int, value: float) -> bytes:
    return _encode_varint(8 * field_number + 5) + struct.pack("<f", value)
