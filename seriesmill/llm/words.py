"""Hash words and n-grams to 64-bit integers. Words are delimited by ASCII whitespace (bytes 9-13 and 32)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from seriesmill.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges

# The beginning- and end-of-sequence tokens that a language model adds to each document.
BEGIN, END = 1, 2
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def slices_to_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split slices into zero-padded 8-byte blocks.

    Return the block values, the slice bytes remaining at the start of each block, and each slice's first block index.
    """
    block_counts = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - byte_offsets
    blocks = uint64_windows(data)[
        np.repeat(starts, block_counts) + byte_offsets
    ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    return blocks, remaining, lengths_to_offsets(block_counts)[:-1]


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each slice of ``data``. All slices must be non-empty."""
    blocks, remaining, block_offsets = slices_to_uint64(data, starts, lengths)
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.view(np.uint64)), block_offsets
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and each text's offset into it."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte)
    return hash_slices(data, starts, ends + 1 - starts), np.searchsorted(
        starts, offsets
    )


def hash_words_with_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``hash_words`` and wrap each text in ``BEGIN`` and ``END`` tokens."""
    word_hashes, offsets = hash_words(texts)
    boundary_tokens = np.tile(np.array([BEGIN, END], np.uint64), len(texts))
    return np.insert(
        word_hashes, np.repeat(offsets, 2)[1:-1], boundary_tokens
    ), offsets + 2 * np.arange(len(offsets))


def ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``, yield the hash of the n-gram ending at each word, and a validity mask.

    An n-gram is valid if it lies within a single text.
    """
    positions = concat_ranges(0, np.diff(offsets))
    ngram_hashes = word_hashes
    for n in range(1, order + 1):
        if n > 1:
            ngram_hashes = mix64(np.roll(ngram_hashes, 1) * GOLDEN_GAMMA + word_hashes)
        yield ngram_hashes, positions >= n - 1


def min_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute each text's MinHash over word shingles. Texts shorter than a shingle are hashed whole.

    Every text must contain at least one word.
    """
    word_counts = np.diff(offsets)
    text_hashes = np.zeros(len(offsets) - 1, np.uint64)
    for n, (ngram_hashes, is_valid) in enumerate(
        ngrams(word_hashes, offsets, shingle_size), 1
    ):
        text_hashes[word_counts == n] = ngram_hashes[offsets[1:][word_counts == n] - 1]
    min_shingle_hashes = np.minimum.reduceat(
        np.where(is_valid, ngram_hashes, np.iinfo(np.uint64).max), offsets[:-1]
    )
    return np.where(word_counts > shingle_size, min_shingle_hashes, text_hashes).view(
        np.int64
    )
