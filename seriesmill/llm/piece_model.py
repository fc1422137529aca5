"""Load a SentencePiece BPE model file into lookup tables for vectorised encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_MARK = "▁"

NO_MERGE = (1 << 31) - 1


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Lookup tables for a SentencePiece BPE model.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the vocabulary size.
    """

    kinds: np.ndarray
    end_id: int
    byte_ids: np.ndarray
    # Piece id by code point, or -1 if out of vocabulary. The last entry is always -1.
    character_ids: np.ndarray
    # Character bigrams that occur in at least one piece.
    neighbours: pd.Index
    # Mergeable piece pairs. ``ranks`` has a trailing sentinel for all other pairs, whose lookup index is -1.
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    # Decoded bytes for each id, followed by the variants used at the start of a text (leading space removed).
    surfaces: pa.Array

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a local model file. It must use BPE with byte fallback, and no normalisation except a leading space."""
        model_fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(dict(model_fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALISER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECES
        ]
        texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == NORMAL
        }
        _require_supported(trainer_spec, normaliser_spec, kinds, vocab)

        code_point_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        merges = {
            pair_key(vocab[text[:split]], vocab[text[split:]]): piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        merged_ids = np.array(list(merges.values()), np.int32)
        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        unk_surface = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _piece_to_bytes(text, kind, unk_surface) for text, kind in zip(texts, kinds)
        ]
        initial_surfaces = [
            _piece_to_bytes(text.removeprefix(" "), kind, unk_surface)
            for text, kind in zip(texts, kinds)
        ]
        byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == BYTE
        }
        return cls(
            kinds=np.array(kinds, np.int8),
            end_id=trainer_spec.get(_END_ID, 2),
            byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
            character_ids=character_ids,
            neighbours=pd.Index(
                sorted(
                    {
                        pair_key(vocab[a], vocab[b])
                        for text in vocab
                        for a, b in pairwise(text)
                    }
                )
            ),
            pairs=pd.Index(list(merges)),
            ranks=np.append(
                np.unique(-scores, return_inverse=True)[1][merged_ids], NO_MERGE
            ),
            merged=merged_ids,
            surfaces=pa.array(surfaces + initial_surfaces, pa.large_binary()),
        )

    @property
    def size(self) -> int:
        return len(self.kinds)


def pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | np.int64:
    return left * np.int64(1 << 24) + right


def _piece_to_bytes(text: str, kind: int, unk_surface: bytes) -> bytes:
    if kind == BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {CONTROL: b"", UNKNOWN: unk_surface}.get(kind, text.encode())


def _require_supported(
    trainer_spec: dict, normaliser_spec: dict, kinds: list[int], vocab: dict[str, int]
) -> None:
    requirements = {
        "the BPE algorithm": trainer_spec.get(_ALGORITHM) == _BPE,
        "byte fallback": trainer_spec.get(_BYTE_FALLBACK),
        "an end id": trainer_spec.get(_END_ID, 2) < len(kinds),
        "identity normalisation": not normaliser_spec.get(_CHARACTER_MAP)
        and not normaliser_spec.get(_TRIM_SPACES, 1),
        "a leading space mark": normaliser_spec.get(_DUMMY_PREFIX, 1)
        and normaliser_spec.get(_ESCAPE_SPACES, 1),
        "no user-defined or unused pieces": set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "pieces within words": not trainer_spec.get(_SPACE_AS_SUFFIX)
        and all(" " not in text.lstrip(" ") for text in vocab),
        "pieces of known characters": set("".join(vocab)) <= vocab.keys(),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must have {', '.join(missing)}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        wire_type = tag & 7
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 128:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
