"""Executor-side tokenizers that encode texts as lists of token ids and map each id to its bytes.

Every encoder prepends one space to the text, adds no special tokens, and treats special-token strings as plain text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seriesmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lists,
    lengths_to_offsets,
    concat_ranges,
)
from seriesmill.llm.piece_model import PieceModel
from seriesmill.llm.pieces import encode_piece_ids

# Bytes that a byte-level vocabulary maps to themselves; the rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Matches any trailing character that a byte-level tokenizer's split pattern may treat as whitespace.
_ENDS_IN_SPACE = r"[\t-\r\x{1C}-\x{1F}\x{85}\x{180E}\p{Z}]\z"
_WORDS_PER_CALL = 256


class Encoder(Protocol):
    @property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, as a binary array indexed by token id."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text with a space prepended. An empty text has no tokens."""


@dataclass(frozen=True, eq=False)
class PieceEncoder:
    """Encoder for a SentencePiece model. U+2581 represents a space, and a ``<0xHH>`` piece represents that byte."""

    model: PieceModel

    @property
    def token_bytes(self) -> pa.Array:
        return self.model.surfaces[: self.model.size]

    def encode(self, texts: pa.Array) -> pa.Array:
        return encode_piece_ids(texts, self.model, add_end=False)


@dataclass(frozen=True, eq=False)
class ByteLevelEncoder:
    """A byte-level tokenizer of the ``tokenizers`` library, which executors need as well.

    Its split pattern always cuts where white space begins, so each distinct word of the texts is encoded only once.
    """

    definition: str
    token_bytes: pa.Array

    @classmethod
    def load(cls, path: str | Path) -> ByteLevelEncoder:
        """Load a local ``.json`` file. The tokenizer must use the byte-level split pattern and have no normalizer."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain = not config.get("normalizer") and all(
            token["special"] for token in config["added_tokens"]
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or not is_plain
        ):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        config |= {
            "truncation": None,
            "padding": None,
            "pre_tokenizer": pre_tokenizer | {"add_prefix_space": False},
        }
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        code_point_to_byte = {
            256 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        id_to_token = {
            token_id: text.translate(code_point_to_byte)
            for text, token_id in config["model"]["vocab"].items()
        }
        token_bytes = [
            id_to_token.get(token_id, "").encode("latin-1", "replace")
            for token_id in range(max(id_to_token) + 1)
        ]
        return cls(json.dumps(config), pa.array(token_bytes, pa.large_binary()))

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids, word_offsets = self._encode_words(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        lengths = np.diff(word_offsets)[word_indices]
        return lists(
            ids[concat_ranges(word_offsets[word_indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def __reduce__(self) -> tuple:
        """Omit the cached tokenizer so that each task rebuilds it, since pickling loses ``encode_special_tokens``."""
        return type(self), (self.definition, self.token_bytes)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks. A word with trailing whitespace ended its text, so it ends its chunk."""
        data, offsets = flatten_bytes(words)
        is_boundary = np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        is_boundary[1:] |= _ends_in_space(words)
        is_boundary[-1] = True
        chunks = (
            to_binary_array(data, offsets[is_boundary]).view(pa.string()).to_pylist()
        )
        encoded = [
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        ]
        ids = pa.array(encoded, pa.list_(pa.int32())).flatten().to_numpy()
        return ids, np.searchsorted(
            lengths_to_offsets(pc.binary_length(self.token_bytes).to_numpy()[ids]),
            offsets,
        )


def prepend_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a space to each non-empty text and return the flattened bytes and their offsets."""
    data, offsets = flatten_bytes(texts)
    has_text = np.diff(offsets) > 0
    return np.insert(
        data, offsets[:-1][has_text], ord(" ")
    ), offsets + lengths_to_offsets(has_text)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space and split before each space not preceded by whitespace. Return the words and per-text offsets."""
    data, offsets = prepend_space(texts)
    is_boundary = np.append(data == ord(" "), True)
    boundaries = np.flatnonzero(is_boundary)
    last_bytes = data[boundaries[1:] - 1]
    whitespace_candidates = np.flatnonzero(
        (last_bytes <= ord(" ")) | (last_bytes >= 0x80)
    )
    is_boundary[boundaries[whitespace_candidates + 1]] = ~_ends_in_space(
        to_binary_array(data, boundaries).view(pa.string()).take(whitespace_candidates)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _ends_in_space(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _ENDS_IN_SPACE).to_numpy(
        zero_copy_only=False
    )
