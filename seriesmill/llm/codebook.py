"""Dictionary encoding of frequent words, to reduce their serialized size.

A word's code is its index in the codebook, or its hash if it is not in the codebook. Words stay distinct either way,
so the contents of the codebook affect only the encoded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from seriesmill.llm.arrays import slices
from seriesmill.llm.bundles import (
    BUNDLE_FIELDS,
    pack_by_shard,
    rebatch_records,
    unpack_by_key,
    sum_by_key,
)
from seriesmill.llm.words import END, hash_words

# The codebook takes the most frequent words from each hash shard, which caps it at about a million entries.
_GROUPS, _CODES_PER_GROUP = 1 << 8, 1 << 12
# Approximate number of words that a task counts at a time.
_MAX_BUFFERED_WORDS = 1 << 21
# Number of most frequent words that a shard retains while its partial counts are merged.
_CANDIDATES = 1 << 18


def fit_codebook(texts: DataFrame, slice_size: int) -> pd.Index:
    """Return the reserved markers, then the hashes of the most frequent words in ``text`` by descending count."""
    counts = texts.mapInArrow(partial(_partial_counts, slice_size), BUNDLE_FIELDS)
    sharded_df = counts.repartition("shard").sortWithinPartitions("shard")
    top_words = sharded_df.mapInArrow(
        _reduce_word_counts, "word long, count long"
    ).toArrow()
    word_hashes = top_words["word"].to_numpy().view(np.uint64)
    counts = top_words["count"].to_numpy()
    return pd.Index(
        np.append(np.arange(END + 1, dtype=np.uint64), word_hashes[np.argsort(-counts)])
    )


def encode_words(codebook: pd.Index, word_hashes: np.ndarray) -> np.ndarray:
    indices = codebook.get_indexer(word_hashes)
    return np.where(indices < 0, word_hashes, indices.view(np.uint64))


def _partial_counts(
    slice_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        hash_words(batch["text"])[0][None]
        for batch in slices(batches, "text", slice_size)
    )
    for (word_hashes,) in rebatch_records(chunks, _MAX_BUFFERED_WORDS):
        word_hashes, counts = np.unique(word_hashes, return_counts=True)
        yield pa.record_batch(
            pack_by_shard(
                np.stack([word_hashes, counts.view(np.uint64)]),
                (word_hashes % _GROUPS).view(np.int64),
            )
        )


def _reduce_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in unpack_by_key(batches):
        counts = np.zeros((2, 0), np.uint64)
        for chunk in rebatch_records(chunks):
            counts = _top_k_by_count(
                sum_by_key(np.hstack([counts, chunk])), _CANDIDATES
            )
        word_hashes, counts = _top_k_by_count(
            counts[:, (counts[0] > END) & (counts[1] > 1)], _CODES_PER_GROUP
        ).view(np.int64)
        yield pa.record_batch({"word": word_hashes, "count": counts})


def _top_k_by_count(counts: np.ndarray, k: int) -> np.ndarray:
    return counts.take(np.argsort(counts[1])[-k:], axis=1)
