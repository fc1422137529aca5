"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained and scored with sharded joins.

N-grams are sharded by their second-to-last word, the pivot. This co-locates an n-gram with its contexts and its
suffixes down to the bigram, so one shuffle counts every order and each shard derives its weights from its own counts.
Only counts are stored, as they are much smaller than weights. A second, smaller shuffle by last word supplies the
unigram counts. Skewed pivots are salted with the preceding word; the second shuffle also aggregates their bigram counts
across shards.

A text's log likelihood is a constant per token plus the weights of its contexts and n-grams found in the model. Scoring
is therefore one join and one sum. Like counting, it can process the shards in sequential groups, called waves. Each
wave releases its shuffle files, so only a fraction of the n-grams is on disk at any time.
All waves read from a materialized table of encoded words, which avoids tokenizing and hashing the texts again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.arrays import lists, run_start_mask, slices, concat_ranges
from seriesmill.llm.bundles import (
    BUNDLE_FIELDS,
    pack_by_shard,
    rebatch_records,
    hash_records,
    pack,
    unpack_by_key,
    sum_by_key,
)
from seriesmill.llm.codebook import encode_words, fit_codebook
from seriesmill.llm.frames import lasting, text_or_empty, workspace
from seriesmill.llm.mapping import map_column
from seriesmill.llm.words import (
    BEGIN,
    END,
    GOLDEN_GAMMA,
    hash_words_with_boundaries,
    min_hashes,
    mix64,
)
from seriesmill.operators.keyed import repartition_if_small, union_by_name
from seriesmill.sources.scratch import materialize, materialize_with_metrics

# Weights are fixed-point integers in units of this many nats, so sums don't depend on summation order.
_UNIT = 2.0**-20
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Padding for positions before the BEGIN token.
_NO_WORD = 0
# MinHash shingle size. Unrelated texts rarely share this many consecutive words, even in a very large corpus.
_MIN_HASH_WORDS = 8
# Target training tokens per shard, and the approximate limit on tokens scored per task as a multiple of that.
_SHARD_TOKENS, _SCORED_PER_TOKEN = 1 << 19, 8
# Minimum tokens per wave. The number of waves is capped, so rescanning the encoded texts stays linear in input size.
_WAVE_TOKENS = 1 << 22
_COUNTING_WAVES = 3
_SCORING_WAVES = 7
# A shard has far fewer distinct last words than tokens, so one task can aggregate this many shards' worth.
_SHARDS_PER_WORD_RANGE = 4
# Skew detection only counts a pivot where it makes up at least one in this many of a task's tokens.
_FREQUENT_ONE_IN = 1 << 14
# Texts whose IDs differ only in this many low bits share a partition, which keeps the ID deltas small.
_NEIGHBOUR_BITS = 12
# Bias added to weight sums before packing, so that negative sums also become small unsigned integers.
_WEIGHT_OFFSET = 1 << 31
# Text bytes and n-grams per slice, small enough for the working arrays' memory to be reused.
_SLICE_BYTES, _SLICE_GRAMS = 1 << 17, 1 << 15
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_COUNTED_FIELDS = f"{BUNDLE_FIELDS}, tally array<long>"
# Values of the ``part`` column, in the order that a scoring task reads them.
_LOWER, _COUNTS, _SCORED = range(3)


@dataclass(frozen=True)
class Sharding:
    """N-gram partitioner. A pivot spans ``splits[code]`` consecutive shards; the last entry, 1, covers higher codes."""

    shards: int
    splits: np.ndarray

    def splits_of(self, pivots: np.ndarray) -> np.ndarray:
        return self.splits.take(np.minimum(pivots, len(self.splits) - 1).view(np.int64))

    def shard_of(self, pivots: np.ndarray, salts: np.ndarray) -> np.ndarray:
        shards = _hash_to_range(pivots, self.shards)
        splits = self.splits_of(pivots)
        skewed_idx = np.flatnonzero(splits > 1)
        shards[skewed_idx] = (
            shards[skewed_idx] + _hash_to_range(salts[skewed_idx], splits[skewed_idx])
        ) % self.shards
        return shards

    def copied(
        self, records: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replicate each record for every shard of its pivot. Return the replicas and their shard IDs."""
        splits = self.splits_of(pivots)
        return (
            np.repeat(records, splits, axis=1),
            concat_ranges(_hash_to_range(pivots, self.shards), splits) % self.shards,
        )


@dataclass(frozen=True)
class Smoothing:
    """Per-order ``discounts``, the ``total`` of the adjusted unigram counts, and the unknown-word probability."""

    discounts: np.ndarray
    total: int
    unknown_chance: float


@dataclass(frozen=True)
class NgramModel:
    """``counts`` holds each shard's highest-order n-grams, and ``lower`` the unigrams and salted bigrams it needs.

    Words are encoded using the hashes in ``codebook``. ``grams`` is the number of distinct n-grams of all orders.
    """

    order: int
    codebook: pd.Index
    counts: DataFrame
    lower: DataFrame
    sharding: Sharding
    smoothing: Smoothing
    grams: int
    unknown_log_chance: float
    vocabulary: int


def train_ngram_model(
    docs: DataFrame, order: int = 3, text_column: str = "text", vocabulary: int = 0
) -> NgramModel:
    """Train a model on all rows of ``docs``, treating each as a sequence of words between BEGIN and END tokens.

    Null texts are treated as empty and rows are not deduplicated. With no rows, every token has probability 1. ``docs``
    is read twice, so it must be deterministic.

    A smaller vocabulary penalizes unknown words less. To compare likelihoods with a model trained on more text, pass
    that model's ``vocabulary`` size.
    """
    with workspace(docs.sparkSession, _SMALL_BATCH_CONF):
        return _estimate_model(docs, order, text_column, vocabulary, None, lasting)


@contextmanager
def temporary_ngram_model(
    docs: DataFrame,
    order: int = 3,
    text_column: str = "text",
    vocabulary: int = 0,
    codebook: pd.Index | None = None,
) -> Iterator[NgramModel]:
    """Context manager form of ``train_ngram_model``. The model's tables, which grow with ``docs``, are dropped on exit.

    If ``docs`` is a subset of another model's training data, pass that model's ``codebook`` to save a scan.
    """
    with workspace(docs.sparkSession, _SMALL_BATCH_CONF):
        yield _estimate_model(
            docs, order, text_column, vocabulary, codebook, materialize
        )


def log_likelihoods(
    docs: DataFrame,
    model: NgramModel,
    text_column: str = "text",
    max_broadcast: int = 1 << 21,
) -> DataFrame:
    """Replace the text column with ``n_tokens`` (words plus the END token) and their ``log_likelihood`` in nats.

    Also adds a ``min_hash``, shared by exact duplicates and most near-duplicates. A model with at most
    ``max_broadcast`` n-grams is broadcast, which doesn't affect the results. ``docs`` is read once. Null texts are
    treated as empty. Other columns pass through unless an output column has the same name.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    rows = docs.withColumns(
        {"n_tokens": F.lit(0), "log_likelihood": F.lit(0.0), "min_hash": F.lit(0)}
    )
    rows = rows.select(
        F.struct("*").dropFields(f"`{text_column}`").alias("row"), text.alias("text")
    )
    with workspace(spark, _SMALL_BATCH_CONF):
        weights_bc = _broadcast_weights(model) if model.grams <= max_broadcast else None
        codebook_bc = spark.sparkContext.broadcast(model.codebook)
        scorer = _TextScorer(codebook_bc, weights_bc, model.order)
        fields = "n_tokens long, min_hash long, weight long"
        text_stats = map_column(
            rows,
            "text",
            F.col("text"),
            scorer,
            f"{fields}, bundle binary",
            _SLICE_BYTES,
        )
        # IDs are consecutive within a task, so a bundle's texts are numbered from the ID of the row that holds it.
        text_stats = text_stats.withColumn("number", F.monotonically_increasing_id())
        text_stats, (num_tokens,) = materialize_with_metrics(
            text_stats, "measured-texts", F.sum("n_tokens")
        )
        codebook_bc.destroy()
        if weights_bc is None and num_tokens:
            weight_sums = _score_with_shuffle_join(
                text_stats.select("number", "bundle").dropna(), model, num_tokens
            )
            text_stats = text_stats.drop("weight").join(weight_sums, "number", "left")
        log_likelihood = (
            F.col("n_tokens") * model.unknown_log_chance
            + F.coalesce("weight", F.lit(0)) * _UNIT
        )
        row = (
            F.col("row")
            .withField("n_tokens", F.col("n_tokens"))
            .withField("log_likelihood", log_likelihood)
        )
        row = row.withField("min_hash", F.col("min_hash"))
        scored = lasting(text_stats.select(row.alias("row")), "likelihoods")
    if weights_bc is not None:
        weights_bc.destroy()
    return scored.select("row.*")


def _estimate_model(
    docs: DataFrame,
    order: int,
    text_column: str,
    vocabulary: int,
    codebook: pd.Index | None,
    persist: Callable[[DataFrame, str], DataFrame],
) -> NgramModel:
    if order < 1:
        raise ValueError("order must be positive")
    texts = repartition_if_small(docs.select(text_or_empty(text_column).alias("text")))
    codebook = fit_codebook(texts, _SLICE_BYTES) if codebook is None else codebook
    codebook_bc = docs.sparkSession.sparkContext.broadcast(codebook)
    texts = materialize(
        texts.mapInArrow(
            partial(_encode_texts, codebook_bc), "number long, bundle binary"
        ),
        "coded-texts",
    )
    codebook_bc.destroy()
    sharding, num_tokens = _plan_sharding(texts, len(codebook))
    waves = _num_waves(num_tokens, sharding, _COUNTING_WAVES)
    wave_counts = []
    for wave in range(waves):
        bundles = texts.mapInArrow(
            partial(_partial_counts, order, sharding, waves, wave), BUNDLE_FIELDS
        )
        shards = _partition_by_shard(bundles, sharding, waves)
        wave_counts.append(
            persist(
                shards.mapInArrow(
                    partial(_reduce_ngram_counts, order, sharding), _COUNTED_FIELDS
                ),
                "ngram-counts",
            )
        )
    counts = union_by_name(*wave_counts)
    ranges = math.ceil(sharding.shards / _SHARDS_PER_WORD_RANGE)
    continuations = counts.drop("tally").mapInArrow(
        partial(_partial_continuation_counts, order, sharding, ranges), BUNDLE_FIELDS
    )
    continuations = continuations.repartitionById(ranges, F.col("shard"))
    lower_counts = persist(
        continuations.mapInArrow(
            partial(_reduce_continuation_counts, order, sharding), _COUNTED_FIELDS
        ),
        "ngram-lower-counts",
    )

    count_stats = np.zeros((order, 6), np.int64)
    for pos, value in (
        union_by_name(counts, lower_counts)
        .select(F.posexplode("tally"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        count_stats.flat[pos] = value
    discounts = np.array(
        [
            _estimate_discounts(count_of_counts)
            for count_of_counts in count_stats.tolist()
        ]
    )
    total, n1, n2, *n3_plus = count_stats[0].tolist()
    vocabulary = max(vocabulary, n1 + n2 + sum(n3_plus))
    backoff_mass = (
        float(discounts[0] @ [n1, n2, sum(n3_plus)]) / total if total else 1.0
    )
    smoothing = Smoothing(discounts, total, backoff_mass / (1 + vocabulary))
    unknown_log_prob = round(math.log(backoff_mass) / _UNIT) * _UNIT - math.log(
        1 + vocabulary
    )
    counts = counts.drop("tally")
    lower_counts = lower_counts.drop("tally")
    num_ngrams = int(count_stats[:, 1:].sum())
    return NgramModel(
        order,
        codebook,
        counts,
        lower_counts,
        sharding,
        smoothing,
        num_ngrams,
        unknown_log_prob,
        vocabulary,
    )


def _encode_texts(
    codebook: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode whole texts, with boundary tokens, into bundles. Counting needs no text IDs, so ``number`` is always 0."""
    for batch in slices(batches, "text", _SLICE_BYTES):
        codes = encode_words(
            codebook.value, hash_words_with_boundaries(batch["text"])[0]
        )
        yield pa.record_batch({"number": [0], "bundle": [pack(codes[None])]})


def _plan_sharding(texts: DataFrame, codes: int) -> tuple[Sharding, int]:
    """Return the sharding and token count for encoded texts. Collects at most a few pivots per shard to the driver."""
    pivot_counts = (
        texts.mapInArrow(
            partial(_count_frequent_pivots, codes), "pivot long, count long"
        )
        .groupBy("pivot")
        .sum("count")
    )
    skewed_counts = dict(
        pivot_counts.where(
            (F.col("sum(count)") > _SHARD_TOKENS // 2) | (F.col("pivot") == _NO_WORD)
        ).collect()
    )
    num_tokens = skewed_counts.pop(_NO_WORD, 0)
    counts = np.zeros(max(skewed_counts, default=0) + 2, np.int64)
    counts[list(skewed_counts)] = list(skewed_counts.values())
    num_shards = num_tokens // _SHARD_TOKENS + 1
    return (
        Sharding(
            num_shards, np.minimum(counts // (_SHARD_TOKENS // 2) + 1, num_shards)
        ),
        num_tokens,
    )


def _count_frequent_pivots(
    codes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the frequent pivots in a codebook of size ``codes``. The token total is emitted under ``_NO_WORD``."""
    for (words,) in rebatch_records(
        chunk for _, chunks in unpack_by_key(batches, "number") for chunk in chunks
    ):
        counts = np.bincount(np.minimum(words, codes).view(np.int64))[:codes]
        counts[_NO_WORD], counts[END] = len(words) - counts[END], 0
        pivots = np.flatnonzero(counts * _FREQUENT_ONE_IN >= len(words))
        yield pa.record_batch({"pivot": pivots, "count": counts[pivots]})


def _hash_to_range(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map each value to a bucket in ``[0, num_buckets)`` using Fibonacci hashing."""
    return (values * GOLDEN_GAMMA >> 32).view(np.int64) * num_buckets >> 32


def _num_waves(num_tokens: int, sharding: Sharding, max_waves: int) -> int:
    return min(num_tokens // _WAVE_TOKENS + 1, sharding.shards, max_waves)


def _partition_by_shard(
    bundles: DataFrame, sharding: Sharding, waves: int = 1
) -> DataFrame:
    """Repartition a wave's bundles into one partition per shard."""
    return bundles.repartitionById(
        math.ceil(sharding.shards / waves), F.expr(f"int(shard div {waves})")
    )


def _extract_ngrams(words: np.ndarray, pivot_idx: np.ndarray, order: int) -> np.ndarray:
    """Extract n-grams at the given pivot indices from words with boundary tokens. Unigram models also get bigrams."""
    ngrams = [words[pivot_idx], words[pivot_idx + 1]]
    for lag in range(1, order - 1):
        ngrams.insert(
            0,
            np.where(
                ngrams[0] > BEGIN, words.take(pivot_idx - lag, mode="clip"), _NO_WORD
            ),
        )
    return np.stack(ngrams)


def _extract_wave_ngrams(
    order: int,
    sharding: Sharding,
    waves: int,
    wave: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Extract the n-grams for one wave's shards from encoded texts, appending the text ID and shard ID to each."""
    is_in_wave = np.arange(sharding.shards) % waves == wave
    for first_id, chunks in unpack_by_key(batches, "number"):
        for (words,) in chunks:
            # Below order 3 there are no longer n-grams to co-locate, so salt skewed pivots with the next word.
            shards = sharding.shard_of(words, np.roll(words, 1 if order > 2 else -1))
            is_end = words == END
            pivot_idx = np.flatnonzero(is_in_wave.take(shards) & ~is_end)
            ngrams_per_text = np.diff(
                np.searchsorted(pivot_idx, np.flatnonzero(is_end)), prepend=0
            )
            text_ids = np.repeat(
                np.arange(first_id, first_id + len(ngrams_per_text), dtype=np.uint64),
                ngrams_per_text,
            )
            yield np.vstack(
                [
                    _extract_ngrams(words, pivot_idx, order),
                    text_ids,
                    shards[pivot_idx].view(np.uint64),
                ]
            )


def _partial_counts(
    order: int,
    sharding: Sharding,
    waves: int,
    wave: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for ngrams in rebatch_records(
        _extract_wave_ngrams(order, sharding, waves, wave, batches)
    ):
        counts = sum_by_key(
            np.vstack([ngrams[-1:], ngrams[:-2], np.ones_like(ngrams[-1])])
        )
        yield pa.record_batch(pack_by_shard(counts[1:], counts[0].view(np.int64)))


def _reduce_ngram_counts(
    order: int, sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, chunks in unpack_by_key(batches):
        counts = np.zeros((max(order, 2) + 1, 0), np.uint64)
        for chunk in rebatch_records(chunks):
            counts = sum_by_key(np.hstack([counts, chunk]))
        bigrams, *higher_orders = _adjusted_counts_by_order(counts)
        levels = [bigrams[:, sharding.splits_of(bigrams[0]) == 1], *higher_orders]
        count_stats = _count_of_counts(
            order, {len(level) - 1: level[-1][level[0] != _NO_WORD] for level in levels}
        )
        # Sort by context so that the context words compress well.
        sort_keys = counts[-3] << 32 | counts[max(order - 3, 0)] << 32 >> 32
        bundle = pack(counts.take(np.argsort(sort_keys), axis=1))
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "bundle": [bundle],
                "tally": [count_stats],
            }
        )


def _adjusted_counts_by_order(counts: np.ndarray) -> list[np.ndarray]:
    """Return the n-grams of each order from bigrams up, with adjusted counts (the number of distinct preceding words).

    N-grams of the highest order or at the start of a text have no preceding word, so they keep their raw counts.
    """
    levels = [counts]
    while len(higher_order := levels[0]) > 3:
        levels.insert(
            0,
            sum_by_key(
                np.vstack(
                    [
                        higher_order[1:-1],
                        np.where(higher_order[0] == _NO_WORD, higher_order[-1], 1),
                    ]
                )
            ),
        )
    return levels


def _count_of_counts(order: int, adjusted_counts: dict[int, np.ndarray]) -> np.ndarray:
    """Return, per order, the sum of the adjusted counts and the number of n-grams with counts of 1, 2, 3, 4 and 5+."""
    count_stats = np.zeros((order, 6), np.int64)
    for length, counts in adjusted_counts.items():
        if length <= order:
            count_stats[length - 1] = np.bincount(
                np.minimum(counts, 5).view(np.int64), minlength=6
            )
            count_stats[length - 1, 0] = counts.sum()
    return count_stats.ravel()


def _partial_continuation_counts(
    order: int, sharding: Sharding, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit per-shard adjusted counts of salted bigrams and unigrams (pivot ``_NO_WORD``), bucketed by last word."""
    for shard, chunks in unpack_by_key(batches):
        pivots, words, adjusted_counts = _adjusted_counts_by_order(
            np.hstack(list(chunks))
        )[0]
        is_salted = (sharding.splits_of(pivots) > 1) & (order > 1)
        adjusted_counts = np.where(is_salted | (order == 1), adjusted_counts, 1)
        continuations = sum_by_key(
            np.stack([np.where(is_salted, pivots, _NO_WORD), words, adjusted_counts])
        )
        continuations = np.vstack(
            [continuations, np.full(continuations.shape[1], shard, np.uint64)]
        )
        yield pa.record_batch(
            pack_by_shard(
                continuations, _hash_to_range(mix64(continuations[1]), ranges)
            )
        )


def _reduce_continuation_counts(
    order: int, sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate adjusted counts into (salted pivot or ``_NO_WORD``, word, bigram count, unigram count) records."""
    for _, chunks in unpack_by_key(batches):
        continuations = np.hstack(list(chunks))
        partial_unigrams = continuations[:, continuations[0] == _NO_WORD]
        bigrams = sum_by_key(continuations[:3, continuations[0] != _NO_WORD])
        words, adjusted_counts = sum_by_key(
            np.hstack(
                [
                    partial_unigrams[1:3],
                    np.stack([bigrams[1], np.ones_like(bigrams[1])]),
                ]
            )
        )
        zeros = np.zeros_like(words)
        unigrams = np.stack([zeros, words, zeros, adjusted_counts])
        routed_records = [
            (
                unigrams.take(np.searchsorted(words, partial_unigrams[1]), axis=1),
                partial_unigrams[3].astype(np.int64),
            ),
            sharding.copied(unigrams, _as_pivots(words)),
            sharding.copied(
                np.vstack(
                    [bigrams, adjusted_counts[np.searchsorted(words, bigrams[1])]]
                ),
                bigrams[0],
            ),
        ]
        columns = pack_by_shard(*map(np.hstack, zip(*routed_records)))
        count_stats = _count_of_counts(order, {1: adjusted_counts, 2: bigrams[2]})
        yield pa.record_batch(
            {
                **columns,
                "tally": lists(
                    count_stats, [0, *[len(count_stats)] * len(columns["shard"])]
                ),
            }
        )


def _as_pivots(words: np.ndarray) -> np.ndarray:
    """Map END to BEGIN. A unigram's weight is applied where the word is the pivot, and END is never a pivot."""
    return np.where(words == END, BEGIN, words)


def _estimate_discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate one order's discounts from the number of n-grams with adjusted counts of 1 to 4."""
    if not all(count_of_counts[1:5]):
        return _FALLBACK_DISCOUNTS
    base = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        count - (count + 1) * base * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _compute_weights(
    order: int, smoothing: Smoothing, lower_counts: np.ndarray, counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's keys and weights: log-probability gains by n-gram hash, back-offs by inverted context hash.

    Interpolates from the lowest order up. Each context's discounted probability mass goes to the next lower order.
    """
    ngram_keys, first_idx = np.unique(lower_counts[1], return_index=True)
    adjusted_counts = lower_counts[3][first_idx].view(np.int64)
    discounted_probs = (
        adjusted_counts - smoothing.discounts[0][np.minimum(adjusted_counts, 3) - 1]
    ) / smoothing.total
    pivots = _as_pivots(ngram_keys)
    unigram_gains = np.log1p(discounted_probs / smoothing.unknown_chance)
    probs = discounted_probs + smoothing.unknown_chance
    entries = [(~pivots, unigram_gains)] if order == 1 else []

    levels = _adjusted_counts_by_order(
        np.hstack([np.zeros((max(order, 2) + 1, 0), np.uint64), *counts])
    )
    salted_bigrams = lower_counts[:3, lower_counts[0] > 0]
    levels[0] = np.hstack(
        [
            levels[0][:, ~np.isin(levels[0][0], np.unique(salted_bigrams[0]))],
            salted_bigrams,
        ]
    )
    for level, discounts in zip(levels, smoothing.discounts[1:]):
        level = level[:, level[0] != _NO_WORD]
        (context_idx, contexts), adjusted_counts = pd.factorize(
            hash_records(level[:-2])
        ), level[-1].astype(np.int64)
        discount_idx = np.minimum(adjusted_counts, 3) - 1
        context_totals = np.bincount(context_idx, adjusted_counts)
        count_of_counts = np.bincount(
            3 * context_idx + discount_idx, minlength=3 * len(contexts)
        ).reshape(-1, 3)
        backoff_mass = (count_of_counts * discounts).sum(axis=1) / context_totals
        discounted_probs = (adjusted_counts - discounts[discount_idx]) / context_totals[
            context_idx
        ]
        backoff_probs = (
            backoff_mass[context_idx]
            * probs[pd.Index(ngram_keys).get_indexer(hash_records(level[1:-1]))]
        )
        ngram_keys = hash_records(level[:-1])
        probs = discounted_probs + backoff_probs
        log_backoffs = np.log(backoff_mass)
        if len(level) == 3:
            log_backoffs += unigram_gains[pd.Index(pivots).get_indexer(contexts)]
        entries += [
            (~contexts, log_backoffs),
            (ngram_keys, np.log1p(discounted_probs / backoff_probs)),
        ]
    keys, weights = map(np.concatenate, zip(*entries))
    return keys, np.rint(weights / _UNIT).astype(np.int64)


def _score_tokens(
    ngrams: np.ndarray, order: int, keys: pd.Index, weights: np.ndarray
) -> np.ndarray:
    """Return the weight of each token. ``weights`` must end with a zero, which is used for missing keys."""
    token_weights = np.zeros(ngrams.shape[1], np.int64)
    active_idx = np.arange(ngrams.shape[1])
    for length in range(2, max(order, 2) + 1):
        contexts = hash_records(ngrams[-length:-1])
        key_idx = keys.get_indexer(~contexts)
        token_weights += weights[key_idx]
        # An n-gram can be in the model only if both its context and its lower-order suffix are.
        active_idx = active_idx[key_idx[active_idx] >= 0]
        key_idx = keys.get_indexer(
            hash_records([contexts[active_idx], ngrams[-1][active_idx]])
        )
        token_weights[active_idx] += weights[key_idx]
        active_idx = active_idx[key_idx >= 0]
    return token_weights


def _union_model_parts(model: NgramModel) -> DataFrame:
    return union_by_name(
        model.lower.withColumn("part", F.lit(_LOWER)),
        model.counts.withColumn("part", F.lit(_COUNTS)),
    )


def _shard_weights(
    order: int, smoothing: Smoothing, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]]:
    """Yield one shard's keys, weights and n-grams to score. The input bundles must be sorted by ``part``."""
    model_parts = {_LOWER: [], _COUNTS: []}
    query_ngrams = iter(())
    for part, records in unpack_by_key(batches, "part"):
        if part == _SCORED:
            query_ngrams = records
            break
        model_parts[part].extend(records)
    if model_parts[_LOWER]:
        yield *_compute_weights(
            order, smoothing, np.hstack(model_parts[_LOWER]), model_parts[_COUNTS]
        ), query_ngrams


def _broadcast_weights(model: NgramModel) -> Broadcast:
    order, smoothing = model.order, model.smoothing

    def emit_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, weights, _ in _shard_weights(order, smoothing, batches):
            yield pa.record_batch({"key": keys.view(np.int64), "weight": weights})

    shards = _partition_by_shard(
        _union_model_parts(model), model.sharding
    ).sortWithinPartitions("part")
    table = shards.mapInArrow(emit_weights, "key long, weight long").toArrow()
    keys, first_idx = np.unique(
        table["key"].to_numpy().view(np.uint64), return_index=True
    )
    return shards.sparkSession.sparkContext.broadcast(
        (keys, np.append(table["weight"].to_numpy()[first_idx], 0))
    )


def _score_with_shuffle_join(
    texts: DataFrame, model: NgramModel, num_tokens: int
) -> DataFrame:
    """Return the total token ``weight`` of each encoded text, keyed by ``number``.

    Every shard that receives n-grams from a text computes a partial sum for it. Partial sums are shuffled in bundles,
    with at most one record per token, and only each text's total per wave becomes a row.
    """
    order = model.order
    sharding = model.sharding
    smoothing = model.smoothing
    waves = _num_waves(num_tokens, sharding, _SCORING_WAVES)
    wave_sums = []
    max_task_tokens = _SHARD_TOKENS * _SCORED_PER_TOKEN
    # If the input is much larger than the training data, replicate each shard and split its texts across tasks.
    tasks_per_shard = math.ceil(num_tokens / (sharding.shards * max_task_tokens))
    num_reducers = math.ceil(num_tokens / (waves * max_task_tokens))

    def route_ngrams(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for ngrams in rebatch_records(
            _extract_wave_ngrams(order, sharding, waves, wave, batches)
        ):
            partitions = ngrams[-1].view(
                np.int64
            ) // waves * tasks_per_shard + _hash_to_range(
                ngrams[-2] >> _NEIGHBOUR_BITS, tasks_per_shard
            )
            yield pa.record_batch(pack_by_shard(ngrams[:-1], partitions, stepwise=True))

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for keys, weights, query_ngrams in _shard_weights(order, smoothing, batches):
            keys = pd.Index(keys)
            weights = np.append(weights, 0)
            for ngrams in rebatch_records(query_ngrams, _SLICE_GRAMS):
                text_starts = np.flatnonzero(run_start_mask(ngrams[-1]))
                text_weights = np.add.reduceat(
                    _score_tokens(ngrams[:-1], order, keys, weights), text_starts
                )
                yield np.stack(
                    [
                        (text_weights + _WEIGHT_OFFSET).view(np.uint64),
                        ngrams[-1][text_starts],
                    ]
                )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in rebatch_records(compute_partial_sums(batches)):
            yield pa.record_batch(
                pack_by_shard(
                    records,
                    _hash_to_range(records[-1] >> _NEIGHBOUR_BITS, num_reducers),
                    stepwise=True,
                )
            )

    for wave in range(waves):
        model_parts = _union_model_parts(model).where(F.col("shard") % waves == wave)
        model_parts = model_parts.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(tasks_per_shard - 1)))
        )
        model_parts = model_parts.withColumn(
            "shard", F.expr(f"int(shard div {waves} * {tasks_per_shard} + task)")
        ).drop("task")
        bundles = texts.mapInArrow(
            partial(route_ngrams, wave), BUNDLE_FIELDS
        ).withColumn("part", F.lit(_SCORED))
        joined = union_by_name(model_parts, bundles).repartitionById(
            math.ceil(sharding.shards / waves) * tasks_per_shard, F.col("shard")
        )
        partial_sums = joined.sortWithinPartitions("part").mapInArrow(
            score_partition, BUNDLE_FIELDS
        )
        totals = partial_sums.repartitionById(num_reducers, F.col("shard")).mapInArrow(
            _sum_text_weights, "number long, weight long"
        )
        wave_sums.append(materialize(totals, "weight-sums"))
    return (
        union_by_name(*wave_sums).groupBy("number").agg(F.sum("weight").alias("weight"))
    )


def _sum_text_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in unpack_by_key(batches):
        totals = np.zeros((2, 0), np.uint64)
        for weights, text_ids in rebatch_records(chunks):
            totals = sum_by_key(
                np.hstack([totals, np.stack([text_ids, weights - _WEIGHT_OFFSET])])
            )
        yield pa.record_batch(
            {"number": totals[0].view(np.int64), "weight": totals[1].view(np.int64)}
        )


@dataclass
class _TextScorer:
    """Computes each text's token count, MinHash and, if the model is broadcast, total weight.

    Otherwise, the word codes of the whole batch are packed into a bundle on its first row.
    """

    codebook: Broadcast
    shipped: Broadcast | None
    order: int
    keys: pd.Index | None = None

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        word_hashes, offsets = hash_words_with_boundaries(texts)
        codes = encode_words(self.codebook.value, word_hashes)
        bundles = [None] * len(texts)
        token_counts = np.diff(offsets) - 1
        weight_sums = np.zeros(len(texts), np.int64)
        if self.shipped is None:
            bundles[0] = pack(codes[None])
        else:
            keys, weights = self.shipped.value
            if self.keys is None:
                self.keys = pd.Index(keys)
            ngrams = _extract_ngrams(codes, np.flatnonzero(codes != END), self.order)
            weight_sums = np.add.reduceat(
                _score_tokens(ngrams, self.order, self.keys, weights),
                np.cumsum(token_counts) - token_counts,
            )
        signatures = min_hashes(word_hashes, offsets, _MIN_HASH_WORDS)
        return [
            pa.array(token_counts),
            pa.array(signatures),
            pa.array(weight_sums),
            pa.array(bundles, pa.binary()),
        ]
