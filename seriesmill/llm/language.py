"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is trained with stochastic
gradient descent on a bounded sample, and its probabilities are calibrated by temperature scaling on a held-out part of
that sample. Prediction is a single pass over the full texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.arrays import (
    flatten_code_points,
    flatten_lists,
    lengths_to_row_indices,
    concat_ranges,
)
from seriesmill.llm.frames import quoted_col, text_or_empty
from seriesmill.llm.mapping import map_column
from seriesmill.llm.words import GOLDEN_GAMMA

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LONGEST_SUBWORD = 4
_BUCKET_BITS = 17
# Extra padding bucket for subwords that would cross a word boundary. It doesn't contribute to predictions.
_NO_SUBWORD = 1 << _BUCKET_BITS
# Extra texts to sample, since 2x oversampling could still fall short of a small quota by chance.
_SAMPLE_MARGIN = 30
# Every fifth example of each language is held out for calibration.
_CALIBRATION_STRIDE = 5
_DRAWS_PER_CALIBRATION_EXAMPLE = 8
_TEMPERATURES = np.geomspace(0.05, 20, 61)

# A text's subword buckets and their cumulative counts.
_Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``embeddings`` has a row per bucket and ``weights`` one per language, so model size doesn't grow with the data."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def train_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_size: int = 2000,
    dimensions: int = 16,
    steps: int = 20_000,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on at most ``sample_size`` full texts, sampled evenly across languages.

    Rows with a null label, a null text or a text without letters are dropped, and the rest are deduplicated. If none
    remain, the model has no languages. Training is deterministic for given rows and seed, regardless of partitioning.
    """
    examples = _stratified_sample(
        labelled, text_column, label_column, sample_size, seed
    )
    schema = "label string, turn int, buckets binary, totals binary"
    rows = sorted(
        examples.mapInArrow(_build_subword_bags, schema).collect(),
        key=lambda row: (row.label, row.turn),
    )
    languages = tuple(sorted({row.label for row in rows}))
    train_set, calibration_set = [], []
    for row in rows:
        bag = np.frombuffer(row.buckets, np.int32), np.frombuffer(
            row.totals, np.float32
        )
        (train_set if row.turn % _CALIBRATION_STRIDE else calibration_set).append(
            (bag, languages.index(row.label))
        )

    rng = np.random.default_rng(seed)
    # Zero-initialize the embeddings, so unseen subwords only shrink the mean towards zero.
    embeddings = np.zeros((_NO_SUBWORD + 1, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (len(languages), dimensions)).astype(
        np.float32
    )
    for step in range(steps if train_set else 0):
        bag, label_idx = train_set[rng.integers(len(train_set))]
        _sgd_step(
            embeddings,
            weights,
            _sample_subwords(bag, rng),
            label_idx,
            learning_rate * (1 - step / steps),
        )
    return LanguageModel(
        languages,
        embeddings,
        weights,
        _fit_temperature(embeddings @ weights.T, calibration_set, rng),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_confidence: float = 0.8,
) -> DataFrame:
    """Replace the text column with ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    The most likely language is always returned, with ties broken by code point order; it is rejected if its score is
    below ``min_confidence``. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    model has no languages. Predictions use only the text, which is never truncated. Duplicate rows are preserved and
    empty input gives empty output. Other columns pass through, including nulls, unless an output column replaces them.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    # Averaging commutes with the linear layer, so the logits can be precomputed per bucket.
    bucket_logits = model.weights @ model.embeddings.T / np.float32(model.temperature)

    def predict(texts: pa.Array) -> list[pa.Array]:
        predictions = np.full(len(texts), len(bucket_logits))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if len(bucket_logits) and has_letter.any():
            probs = _softmax(_mean_logits(texts.filter(has_letter), bucket_logits))
            predictions[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return [
            labels.take(predictions),
            pa.array(scores),
            pa.array(scores < min_confidence),
        ]

    text = F.make_valid_utf8(text_or_empty(text_column))
    return map_column(
        docs,
        text_column,
        text,
        predict,
        "lang_pred string, score double, rejected boolean",
    )


def _stratified_sample(
    labelled: DataFrame,
    text_column: str,
    label_column: str,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample the texts with the smallest hashes per language. A hash pre-filter avoids sorting or shuffling the rest.

    Its threshold is based on the distinct valid texts, so a language that is mostly duplicates still fills its quota.
    """
    text = F.make_valid_utf8(text_or_empty(text_column))
    label = quoted_col(label_column).cast("string")
    rows = labelled.select(text.alias("text"), label.alias("label"))
    rows = rows.filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER))
    counts = (
        rows.groupBy("label").agg(F.approx_count_distinct("text")).take(sample_size + 1)
    )
    if len(counts) > sample_size:
        raise ValueError(f"a sample of {sample_size} texts can't hold every language")
    quota = sample_size // max(len(counts), 1)
    fractions = F.map_from_arrays(
        F.lit([language for language, _ in counts]).cast("array<string>"),
        F.lit([(2 * quota + _SAMPLE_MARGIN) / count for _, count in counts]).cast(
            "array<double>"
        ),
    )
    hashed = rows.withColumn("draw", F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5)
    candidates = hashed.filter(F.col("draw") <= fractions[F.col("label")]).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    return candidates.select("label", rank.alias("turn"), "text").filter(
        F.col("turn") <= quota
    )


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hash the subwords of each distinct word, after lowercasing it and adding a boundary marker at each end.

    Returns the bucket matrix (a row per subword length, a column per character), the words' column offsets, the word ID
    of each token, and the texts' token offsets.
    """
    words, text_offsets = flatten_lists(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    )
    encoded_words = words.cast(pa.string()).dictionary_encode()
    padded_words = pc.binary_join_element_wise(
        " ", pc.utf8_lower(encoded_words.dictionary), " ", ""
    )
    code_points, word_offsets = flatten_code_points(padded_words)
    char_positions = concat_ranges(0, np.diff(word_offsets))
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = np.empty((_LONGEST_SUBWORD, len(code_points)), np.intp)
    for lookback, row in enumerate(buckets):
        hashes = (np.roll(hashes, 1) + code_points) * GOLDEN_GAMMA
        row[:] = np.where(
            char_positions >= lookback, hashes >> (64 - _BUCKET_BITS), _NO_SUBWORD
        )
    buckets[0, code_points == ord(" ")] = _NO_SUBWORD
    return buckets, word_offsets, encoded_words.indices.to_numpy(), text_offsets


def _build_subword_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each text to a bag of subwords, whose size is bounded by the number of buckets."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            example = batch.slice(row_idx, 1)
            buckets, word_offsets, word_ids, _ = _hash_subwords(example["text"])
            frequencies = np.bincount(word_ids)[
                lengths_to_row_indices(np.diff(word_offsets))
            ]
            counts = np.bincount(buckets.ravel(), np.tile(frequencies, len(buckets)))[
                :_NO_SUBWORD
            ]
            nonzero_buckets = np.flatnonzero(counts > 0).astype(np.int32)
            cumulative_counts = np.cumsum(counts[nonzero_buckets]).astype(np.float32)
            bag = {
                "buckets": [nonzero_buckets.tobytes()],
                "totals": [cumulative_counts.tobytes()],
            }
            yield pa.record_batch(
                {"label": example["label"], "turn": example["turn"], **bag}
            )


def _mean_logits(texts: pa.Array, bucket_logits: np.ndarray) -> np.ndarray:
    buckets, word_offsets, word_ids, text_offsets = _hash_subwords(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        word_sums = np.add.reduceat(values.sum(axis=0), word_offsets[:-1]).astype(
            np.float64
        )
        return np.add.reduceat(word_sums.take(word_ids), text_offsets[:-1])

    logit_sums = np.stack(
        [sum_per_text(logits.take(buckets)) for logits in bucket_logits], axis=1
    )
    return logit_sums / sum_per_text(buckets != _NO_SUBWORD)[:, None]


def _sample_subwords(bag: _Bag, rng: np.random.Generator) -> np.ndarray:
    """Sample 32 to 1,024 subwords from a text, so that the model is trained on both short and long inputs."""
    buckets, cumulative_counts = bag
    draws = np.sort(rng.random(int(2 ** rng.uniform(5, 10)), np.float32))
    return buckets[np.searchsorted(cumulative_counts, draws * cumulative_counts[-1])]


def _sgd_step(
    embeddings: np.ndarray,
    weights: np.ndarray,
    subwords: np.ndarray,
    label_idx: int,
    learning_rate: float,
) -> None:
    """Take one cross-entropy SGD step. Embedding updates are scaled to move their mean equally at any input length."""
    buckets, counts = np.unique(subwords, return_counts=True)
    frequencies = (counts / len(subwords)).astype(np.float32)
    vectors = embeddings[buckets]
    mean = frequencies @ vectors
    logit_grad = _softmax(weights @ mean)
    logit_grad[label_idx] -= 1
    embeddings[buckets] = vectors - np.outer(
        frequencies * (learning_rate / (frequencies @ frequencies)),
        logit_grad @ weights,
    )
    weights -= np.outer(
        logit_grad, mean * (learning_rate / (1 + mean @ mean) / len(mean))
    )


def _fit_temperature(
    bucket_logits: np.ndarray,
    examples: list[tuple[_Bag, int]],
    rng: np.random.Generator,
) -> float:
    """Grid-search the softmax temperature that minimizes cross-entropy on subword samples of the examples."""
    examples = examples * _DRAWS_PER_CALIBRATION_EXAMPLE
    if not examples:
        return 1.0
    logits = np.array(
        [bucket_logits[_sample_subwords(bag, rng)].mean(axis=0) for bag, _ in examples],
        np.float64,
    )
    # Smooth the targets as in Platt scaling; otherwise a perfectly classified sample would push confidence to 1.
    one_hot = np.eye(logits.shape[1])[[label_idx for _, label_idx in examples]]
    targets = (one_hot * len(examples) + 1) / (len(examples) + logits.shape[1])
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
