"""Stupid Backoff scoring (Brants et al., "Large Language Models in Machine Translation", 2007) using count joins.

Documents are exploded into n-grams, which are counted in a hash-partitioned table and joined to their counts within
the same partitions. The resulting scores are summed per document.

The overhead of one Spark row per n-gram would dominate the job, so n-grams are shuffled in bundles. Documents are
packed into blocks of a few megabytes. Each block sends its distinct n-grams and their partial counts to the shards of
the count table, and receives the corpus counts in the same order. This pre-aggregation also limits skew, since even
the most frequent n-gram has only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
    run_lengths,
    slices,
)
from seriesmill.llm.frames import (
    lasting,
    quoted_col,
    build_output_schema,
    text_or_empty,
    workspace,
)
from seriesmill.llm.words import hash_words_with_boundaries, ngrams
from seriesmill.operators.keyed import repartition_if_small, union_by_name
from seriesmill.sources.scratch import materialize

_BLOCK_BYTES = 3 << 20
# Each row holds a whole block or bundle, so use a small reader batch size.
_LARGE_ROW_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "8"}
# Nearly all counts are below this value and fit in one byte. The rest use it as a sentinel and are stored separately
# at full width.
_LARGE_COUNT = 255


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = 1 << 20,
) -> DataFrame:
    """Score each row of ``docs``, returning id, ``n_tokens``, ``n_unknown``, ``log10_score`` and ``mean_log10_score``.

    A text's tokens are its words plus an end marker. Each token's score is the relative frequency of the longest
    observed n-gram ending in it, multiplied by ``alpha`` for each backoff step. An unknown word is scored as if seen
    once, with one more factor of ``alpha``. Counts come from all of ``corpus`` or, by default, from all other rows of
    ``docs`` (leave-one-out), so that no text inflates its own score. N-grams are identified by 64-bit hashes, and each
    shard holds about ``shard_size`` of them.

    Null or blank text consists of only the end marker, and long texts are never truncated. Duplicate rows are counted
    separately and get equal scores. Ids may be null, empty input produces no rows, an empty corpus makes every word
    unknown, and other columns are ignored.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError("order must be positive, and alpha above 0 and at most 1")
    texts = docs.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    blocks = _build_blocks(texts).withColumns(
        {"is_scored": F.lit(True), "is_counted": F.lit(corpus is None)}
    )
    if corpus is not None:
        null_id = F.lit(None).cast(texts.schema["id"].dataType).alias("id")
        corpus_blocks = _build_blocks(
            corpus.select(null_id, text_or_empty(text_column).alias("text"))
        )
        blocks = blocks.union(
            corpus_blocks.withColumns(
                {"is_scored": F.lit(False), "is_counted": F.lit(True)}
            )
        )

    with workspace(docs.sparkSession, _LARGE_ROW_CONF):
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id()), "blocks"
        )
        corpus_token_count = (
            blocks.where("is_counted").agg(F.sum("tokens")).first()[0] or 0
        )
        # Run a separate job per n-gram length, so that only one length's n-grams are on disk at a time.
        shards = (blocks.agg(F.sum("tokens")).first()[0] or 0) // shard_size + 1
        counts = [
            materialize(_join_corpus_counts(blocks, length, shards), "counts")
            for length in range(order, 0, -1)
        ]
        blocks_to_score, counts = (
            df.repartition(shards, "block")
            for df in (blocks.where("is_scored"), union_by_name(*counts))
        )
        cogrouped = blocks_to_score.groupBy("block").cogroup(counts.groupBy("block"))
        scores = cogrouped.applyInArrow(
            lambda block, bundles: _score_block(
                block, bundles, order, alpha, corpus_token_count
            ),
            build_output_schema(
                texts, "id", "n_tokens long, n_unknown long, log10_score double"
            ),
        )
        scores = lasting(
            scores.withColumn("mean_log10_score", F.expr("log10_score / n_tokens")),
            "scores",
        )
    return scores.withColumnRenamed("id", id_column)


def _build_blocks(texts: DataFrame) -> DataFrame:
    ids = texts.select(F.array("id").alias("ids"))
    schema = build_output_schema(
        ids, "ids", "offsets binary, words binary, codes binary, tokens long"
    )
    return repartition_if_small(texts).mapInArrow(_pack_blocks, schema)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack documents into blocks of dictionary-encoded words. Codes are split into byte planes to compress better."""
    for batch in slices(batches, "text", _BLOCK_BYTES):
        word_hashes, offsets = hash_words_with_boundaries(batch["text"])
        codes, words = pd.factorize(word_hashes)
        arrays = {
            "offsets": offsets,
            "words": words,
            "codes": codes.astype("<i4").view(np.uint8).reshape(-1, 4).T,
        }
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        ids = lists(batch["id"], [0, len(batch)])
        yield pa.record_batch(
            {"ids": ids, **packed, "tokens": [len(codes) - len(batch)]}
        )


def _unpack_block(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into word hashes, including boundary markers, and document offsets."""
    dtypes = {"offsets": np.int64, "words": np.uint64, "codes": np.uint8}
    offsets, words, codes = (
        np.frombuffer(block[name][0].as_py(), dtype) for name, dtype in dtypes.items()
    )
    return words[codes.reshape(4, -1).T.ravel().view("<i4")], offsets


def _join_corpus_counts(blocks: DataFrame, length: int, shards: int) -> DataFrame:
    """Return the corpus counts of each scored block's distinct n-grams in hash order, one row per block and shard."""
    exploded = blocks.drop("ids").mapInArrow(
        partial(_explode_ngrams, length, shards),
        "block long, shard int, is_scored boolean, grams binary, counts binary",
    )
    sharded = exploded.repartitionById(shards, F.col("shard")).groupBy("shard")
    joined = sharded.applyInArrow(
        _count_and_join, "block long, shard int, small binary, large binary"
    )
    return joined.withColumn("length", F.lit(length))


def _explode_ngrams(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        *_, (hashes, is_complete) = ngrams(*_unpack_block(block), length)
        hashes = np.sort(hashes[is_complete])
        is_run_start = run_start_mask(hashes)
        hashes = hashes[is_run_start]
        counts = (
            run_lengths(is_run_start).astype(np.int32) * block["is_counted"][0].as_py()
        )
        shard_ids = ((hashes >> 32) * shards >> 32).astype(np.int32)
        is_shard_start = run_start_mask(shard_ids)
        offsets = lengths_to_offsets(run_lengths(is_shard_start))
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "shard": shard_ids[is_shard_start],
                "is_scored": pa.repeat(block["is_scored"][0], len(offsets) - 1),
                "grams": to_binary_array(hashes, offsets),
                "counts": to_binary_array(counts, offsets),
            }
        )


def _count_and_join(shard: pa.Table) -> pa.Table:
    """Merge a shard's sorted bundles, sum the partial counts per n-gram, and join the totals back to each entry."""
    hashes, offsets = flatten_bytes(shard["grams"].combine_chunks())
    hashes = hashes.view(np.uint64)
    counts = flatten_bytes(shard["counts"].combine_chunks())[0].view(np.int32)
    sort_order = np.argsort(hashes, kind="stable")
    is_run_start = run_start_mask(hashes[sort_order])
    count_table = np.add.reduceat(
        counts[sort_order].astype(np.int64), np.flatnonzero(is_run_start)
    )
    totals = np.empty(len(hashes), np.int64)
    totals[sort_order] = count_table[np.cumsum(is_run_start) - 1]
    bundle_offsets = offsets // hashes.itemsize
    large_indices = np.flatnonzero(totals >= _LARGE_COUNT)
    count_columns = {
        "small": to_binary_array(
            np.minimum(totals, _LARGE_COUNT).astype(np.uint8), bundle_offsets
        ),
        "large": to_binary_array(
            totals[large_indices], np.searchsorted(large_indices, bundle_offsets)
        ),
    }
    return pa.table(
        {"block": shard["block"], "shard": shard["shard"], **count_columns}
    ).filter(shard["is_scored"])


def _score_block(
    block: pa.Table,
    bundles: pa.Table,
    order: int,
    alpha: float,
    corpus_token_count: int,
) -> pa.Table:
    words, offsets = _unpack_block(block)
    doc_indices = lengths_to_row_indices(np.diff(offsets))
    token_counts = np.diff(offsets) - 1
    is_counted = block["is_counted"][0].as_py()
    context_counts = np.maximum(corpus_token_count - token_counts * is_counted, 1)[
        doc_indices
    ]
    scores = -np.log10(context_counts)
    for length, (hashes, is_complete) in enumerate(ngrams(words, offsets, order), 1):
        length_bundles = bundles.filter(bundles["length"].to_numpy() == length).sort_by(
            "shard"
        )
        small, large = (
            flatten_bytes(length_bundles[name].combine_chunks())[0]
            for name in ("small", "large")
        )
        totals = small.astype(np.int64)
        totals[small == _LARGE_COUNT] = large.view(np.int64)
        counts = _leave_one_out_counts(
            hashes,
            np.flatnonzero(is_complete),
            totals,
            doc_indices if is_counted else None,
        )
        seen = np.flatnonzero(counts > 0)
        scores += is_complete * math.log10(alpha)
        scores[seen] = np.log10(counts[seen] / context_counts[seen])
        context_counts = np.roll(counts, 1)
        if length == 1:
            is_unknown = counts == 0
    # The start marker only provides context and is not scored.
    scores[offsets[:-1]] = is_unknown[offsets[:-1]] = 0
    return pa.table(
        {
            "id": block["ids"][0].values,
            "n_tokens": token_counts,
            "n_unknown": np.add.reduceat(is_unknown, offsets[:-1], dtype=np.int64),
            "log10_score": np.add.reduceat(scores, offsets[:-1]),
        }
    )


def _leave_one_out_counts(
    hashes: np.ndarray,
    positions: np.ndarray,
    totals: np.ndarray,
    doc_indices: np.ndarray | None,
) -> np.ndarray:
    """Scatter the totals of the sorted distinct n-grams to the positions where they occur.

    If ``doc_indices`` is given, subtract each document's own occurrences.
    """
    positions = positions[np.argsort(hashes[positions])]
    is_run_start = run_start_mask(hashes[positions])
    ranks = np.cumsum(is_run_start) - 1
    matched_counts = totals[ranks]
    if doc_indices is not None:
        positions = np.sort(ranks << 32 | positions) & 0xFFFFFFFF
        in_doc_counts = run_lengths(
            is_run_start | run_start_mask(doc_indices[positions])
        )
        matched_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(len(hashes), np.int64)
    counts[positions] = matched_counts
    return counts
