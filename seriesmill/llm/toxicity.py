"""Score texts for toxicity using context-aware fuzzy matching against a lexicon.

The lexicon is learned from labelled texts in any language: a word's weight is the probability that it is abusive,
given its document frequency in toxic and clean texts. Levenshtein automata then find the terms and their misspellings.
Each match contributes its weight times a context score, which is low if the term is quoted, reported or negated. The
final score is a logistic function of the matches' sum and density. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.arrays import lists, lengths_to_row_indices, run_start_mask, slices
from seriesmill.llm.context import CONTEXT_FLAGS, Cues, detect_context_flags
from seriesmill.llm.frames import quoted_col, text_or_empty, workspace
from seriesmill.llm.lexicon import (
    MAX_EDITS,
    NO_TERM,
    LexiconTrie,
    Words,
    as_text,
    build_folding_table,
    normalize_word,
)
from seriesmill.llm.mapping import map_column
from seriesmill.llm.sharing import broadcast_with_code
from seriesmill.llm.words import hash_words_with_boundaries, min_hashes
from seriesmill.operators.keyed import earliest_per_key, repartition_if_small
from seriesmill.sources.scratch import materialize, materialize_with_metrics

# Each distinct word is looked up in the trie once per slice, so larger slices save more lookups.
_SLICE_BYTES = 4 << 20
_MATCHES_SCHEMA = "matches array<struct<start: int, stop: int, term: string, edits: int, weight: double, abuse: double>>"
# One row per combination of context flags, with a leading intercept column.
_CONTEXT_FEATURES = np.array(
    [
        [1, *(bitmask >> bit & 1 for bit in range(len(CONTEXT_FLAGS)))]
        for bitmask in range(1 << len(CONTEXT_FLAGS))
    ]
)

# Priors: the expected number of abusive words in a language; the factor by which one raises the odds of a toxic label;
# the probability that a user-supplied term is abusive; and the fraction of that probability retained per edit.
_EXPECTED_TERMS = 100
_LIFT = 30.0
_GIVEN_CHANCE = 0.95
_EDIT_SHARE = 0.75
# Coefficient order: score intercept, sum weight, density weight, context intercept, then one weight per context flag.
_PRIOR_MEAN = np.array([-4.5, 2.5, 2.5, 2.0, -3.5, -2.5, -2.5, 1.0])
_PRIOR_STD = np.array([2.0, 2.0, 2.0, 0.5, 0.5, 0.5, 0.5, 0.5])
_MIN_WEIGHT = 0.1
_DENSITY_WORDS = 100
_SHINGLE_WORDS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is fitted on up to ``sample_size`` labelled texts, selected by smallest id hash.

    Besides the ``given_terms``, it keeps the ``max_terms`` best-supported terms and allowlists the ``max_innocents``
    most frequent benign words that resemble misspelled terms. These limits bound the size of the broadcast model.
    """

    sample_size: int = 20_000
    max_terms: int = 500
    max_innocents: int = 20_000
    given_terms: Sequence[str] = ()
    cues: Cues = Cues()


@dataclass(frozen=True)
class _Matches:
    """Parallel arrays of each match's word index, text index, term id, edit distance and context bitmask."""

    at: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    folding: np.ndarray
    trie: LexiconTrie
    cues: Cues
    innocents: pa.Array
    # Log odds that a matched word is abusive, indexed by term and edit distance.
    log_odds: np.ndarray
    coefficients: np.ndarray

    @property
    def terms(self) -> dict[str, float]:
        """Mapping from each normalized term to its weight."""
        return dict(
            zip(
                map(as_text, self.trie.terms.to_pylist()),
                _sigmoid(self.log_odds[:, 0]).tolist(),
            )
        )

    def matches(self, words: Words) -> _Matches:
        term_ids, edits = self.trie.nearest(words.spellings)
        is_match = (term_ids != NO_TERM) & ~pc.is_in(
            words.spellings, self.innocents
        ).to_numpy(zero_copy_only=False)
        word_indices = np.flatnonzero(is_match[words.kinds])
        context_masks = detect_context_flags(
            words, word_indices, self.cues, self.folding
        ) @ (1 << np.arange(len(CONTEXT_FLAGS)))
        text_indices = np.searchsorted(words.offsets, word_indices, "right") - 1
        return _Matches(
            word_indices,
            text_indices,
            term_ids[words.kinds[word_indices]],
            edits[words.kinds[word_indices]],
            context_masks,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of the labelled ``docs``. A label of 0 or false means clean; any other means toxic.

    Rows with a null id or label are ignored, and an id with conflicting labels is toxic. Duplicate texts and rows and
    most near duplicates count once; otherwise all their words would appear abusive. Unless both classes are present,
    the model uses only the given terms and its priors. Other columns are ignored.
    """
    spark = docs.sparkSession
    folding = build_folding_table()
    given_terms = list(
        dict.fromkeys(normalize_word(term, folding) for term in config.given_terms)
    )
    with workspace(spark):
        sample = _sample_labelled_texts(
            docs, labels, config.sample_size, id_column, text_column, label_column
        )
        metrics = (
            F.sum("toxic"),
            F.sum("clean"),
            F.count_if(F.col("toxic") + F.col("clean") > 1),
        )
        word_counts, (toxic_count, clean_count, recurring_count) = (
            materialize_with_metrics(
                _count_words_by_label(sample, folding), "words", *metrics
            )
        )
        increments = _log_odds_increments(toxic_count, clean_count)
        word_counts = word_counts.withColumn(
            "evidence", F.col("clean") * increments[0] + F.col("toxic") * increments[1]
        )
        terms = _select_terms(
            word_counts,
            given_terms,
            math.log(min(_EXPECTED_TERMS / max(recurring_count, 1), 0.01)),
            config.max_terms,
        )
        trie = LexiconTrie(list(terms))
        allowlist, log_odds = _fit_misspellings(
            word_counts, trie, np.array(list(terms.values())), config.max_innocents
        )
        model = ToxicityModel(
            folding, trie, config.cues, allowlist, log_odds, _PRIOR_MEAN
        )
        return (
            replace(
                model,
                coefficients=_fit_coefficients(
                    *_build_training_examples(sample, model, increments)
                ),
            )
            if any(increments)
            else model
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Return ``docs`` with the text column replaced by ``score`` (0 to 1), ``n_words`` and ``matches``.

    Each match has zero-based ``start`` and ``stop`` code point offsets, its ``term``, ``edits`` and ``weight``, and
    ``abuse``, its context score from 0 to 1. Texts are never truncated. Null, empty and unmatched texts get the model's
    lowest score. Rows are scored independently, so duplicates are preserved and empty input returns no rows. Other
    columns pass through unchanged, including nulls, unless their name collides with an output column.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return _score_texts(texts, broadcast_model.value)

    schema = f"score double, n_words long, {_MATCHES_SCHEMA}"
    return map_column(
        docs,
        text_column,
        _to_valid_utf8(text_column),
        score_batch,
        schema,
        _SLICE_BYTES,
    )


def _to_valid_utf8(text_column: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_column))


def _score_texts(texts: pa.Array, model: ToxicityModel) -> list[pa.Array]:
    words = Words.of(texts, model.folding)
    matches = model.matches(words)
    n_words = np.diff(words.offsets)
    weights = _sigmoid(model.log_odds[matches.terms, matches.edits])
    scores = _sigmoid(
        _logits_and_jacobian(
            model.coefficients,
            _sum_context_weights(matches, weights, len(texts)),
            n_words,
        )[0]
    )
    match_fields = {
        "start": (words.starts[matches.at] - words.text_places[matches.texts]).astype(
            np.int32
        ),
        "stop": (words.stops[matches.at] - words.text_places[matches.texts]).astype(
            np.int32
        ),
        "term": pa.array(model.terms.keys(), pa.string()).take(matches.terms),
        "edits": matches.edits.astype(np.int32),
        "weight": weights,
        "abuse": _context_scores(model.coefficients)[matches.contexts],
    }
    match_structs = pa.StructArray.from_arrays(
        list(match_fields.values()), list(match_fields)
    )
    return [
        pa.array(scores),
        pa.array(n_words),
        lists(match_structs, np.searchsorted(matches.at, words.offsets)),
    ]


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Return a sample of labelled texts, deduplicated by MinHash."""
    valid_labels = labels.select(
        quoted_col(id_column).alias("id"),
        (quoted_col(label_column).cast("double") != 0).alias("is_toxic"),
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("is_toxic").alias("is_toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
    )
    texts = docs.select(
        quoted_col(id_column).alias("id"), _to_valid_utf8(text_column).alias("text")
    ).join(F.broadcast(sampled_labels), "id")

    def add_min_hash(values: pa.Array) -> list[pa.Array]:
        return [
            values,
            pa.array(min_hashes(*hash_words_with_boundaries(values), _SHINGLE_WORDS)),
        ]

    hashed_texts = map_column(
        texts, "text", F.col("text"), add_min_hash, "text string, family long"
    )
    return repartition_if_small(
        materialize(
            earliest_per_key(hashed_texts, ["family"], ["id"]).select(
                "text", "is_toxic"
            ),
            "labelled",
        )
    )


def _count_words_by_label(sample: DataFrame, folding: np.ndarray) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = Words.of(batch["text"], folding)
            word_text_keys = np.sort(
                words.kinds.astype(np.int64) * len(batch)
                + lengths_to_row_indices(np.diff(words.offsets))
            )
            word_ids, text_indices = np.divmod(
                word_text_keys[run_start_mask(word_text_keys)], len(batch)
            )
            bins = (
                2 * word_ids
                + batch["is_toxic"].to_numpy(zero_copy_only=False)[text_indices]
            )
            clean_counts, toxic_counts = (
                np.bincount(bins, minlength=2 * len(words.spellings)).reshape(-1, 2).T
            )
            yield pa.record_batch(
                {"word": words.spellings, "toxic": toxic_counts, "clean": clean_counts}
            )

    partial_counts = sample.mapInArrow(
        count_words, "word binary, toxic long, clean long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _log_odds_increments(
    toxic_count: int | None, clean_count: int | None
) -> tuple[float, float]:
    """Return the change in a word's log odds of being abusive per clean text and per toxic text containing it."""
    if not (toxic_count and clean_count):
        return 0.0, 0.0
    base_rate = toxic_count / (toxic_count + clean_count)
    lifted_rate = _LIFT * toxic_count / (_LIFT * toxic_count + clean_count)
    return math.log((1 - lifted_rate) / (1 - base_rate)), math.log(
        lifted_rate / base_rate
    )


def _select_terms(
    word_counts: DataFrame, given_terms: list[bytes], prior: float, limit: int
) -> dict[bytes, float]:
    """Map terms to their log odds, with the given terms first and then the learned terms by descending evidence."""
    is_given = F.col("word").isin(given_terms)
    min_log_odds = float(_log_odds(_MIN_WEIGHT))
    given_evidence = {
        bytes(word): evidence
        for word, evidence in word_counts.filter(is_given)
        .select("word", "evidence")
        .collect()
    }
    candidates = word_counts.filter(
        ~is_given & (F.col("toxic") > 1) & (F.col("evidence") + prior >= min_log_odds)
    )
    learned_terms = (
        candidates.orderBy(F.desc("evidence"), "word")
        .limit(limit)
        .select("word", "evidence")
        .collect()
    )
    terms = {
        term: _log_odds(_GIVEN_CHANCE) + max(given_evidence.get(term, 0.0), 0.0)
        for term in given_terms
    }
    return terms | {bytes(word): prior + evidence for word, evidence in learned_terms}


def _fit_misspellings(
    word_counts: DataFrame, trie: LexiconTrie, exact_log_odds: np.ndarray, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return an allowlist of benign fuzzy matches, and log odds by term and edit distance fitted on the rest."""

    def find_nearest_terms(words: pa.Array) -> list[pa.Array]:
        return [words, *map(pa.array, trie.nearest(words))]

    matched = map_column(
        word_counts,
        "word",
        F.col("word"),
        find_nearest_terms,
        "word binary, term long, edits long",
    )
    fuzzy_matches = materialize(matched.filter("edits > 0"), "near-terms")
    allowlist = (
        fuzzy_matches.filter("clean > 1 AND evidence < 0")
        .orderBy(F.desc("clean"), "word")
        .limit(limit)
        .select("word")
    )
    # Sum as decimals so the result doesn't depend on row order.
    total_evidence = F.sum(F.col("evidence").cast("decimal(24, 6)")).cast("double")
    misspellings = (
        fuzzy_matches.join(F.broadcast(allowlist), "word", "left_anti")
        .groupBy("term", "edits")
        .agg(total_evidence)
    )
    edit_decay = _EDIT_SHARE ** np.arange(1, MAX_EDITS + 1)
    log_odds = np.column_stack(
        [exact_log_odds, _log_odds(np.outer(_sigmoid(exact_log_odds), edit_decay))]
    )
    for term, edits, evidence in misspellings.collect():
        log_odds[term, edits] += evidence
    return allowlist.toArrow()["word"].combine_chunks(), log_odds


def _build_training_examples(
    sample: DataFrame, model: ToxicityModel, increments: tuple[float, float]
) -> tuple[np.ndarray, ...]:
    """Return context weight sums, word counts and labels, excluding each text's own evidence to avoid label leakage."""
    broadcast_model = broadcast_with_code(sample.sparkSession, model)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = Words.of(batch["text"], broadcast_model.value.folding)
            matches = broadcast_model.value.matches(words)
            own_evidence = np.where(
                batch["is_toxic"].to_numpy(zero_copy_only=False),
                increments[1],
                increments[0],
            )[matches.texts]
            weight_sums = _sum_context_weights(
                matches,
                _sigmoid(
                    broadcast_model.value.log_odds[matches.terms, matches.edits]
                    - own_evidence
                ),
                len(batch),
            )
            weight_lists = pa.FixedSizeListArray.from_arrays(
                weight_sums.ravel(), len(_CONTEXT_FEATURES)
            ).cast(pa.list_(pa.float64()))
            yield pa.record_batch(
                {
                    "masses": weight_lists,
                    "size": np.diff(words.offsets),
                    "is_toxic": batch["is_toxic"],
                }
            )

    table = sample.mapInArrow(
        extract_features, "masses array<double>, size long, is_toxic boolean"
    ).toArrow()
    weight_sums = (
        pc.list_flatten(table["masses"]).to_numpy().reshape(-1, len(_CONTEXT_FEATURES))
    )
    n_words = table["size"].to_numpy()
    is_toxic = table["is_toxic"].to_numpy()
    # Sort the examples so the fit is exactly reproducible regardless of how the sample was partitioned.
    order = np.lexsort([*weight_sums.T, n_words, is_toxic])
    return weight_sums[order], n_words[order], is_toxic[order]


def _sum_context_weights(
    matches: _Matches, weights: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum match weights by text and context bitmask."""
    bins = matches.texts * len(_CONTEXT_FEATURES) + matches.contexts
    return (
        np.bincount(bins, weights, n_texts * len(_CONTEXT_FEATURES))
        .astype(float)
        .reshape(n_texts, -1)
    )


def _context_scores(coefficients: np.ndarray) -> np.ndarray:
    return _sigmoid(_CONTEXT_FEATURES @ coefficients[3:])


def _logits_and_jacobian(
    coefficients: np.ndarray, weight_sums: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's toxicity logit and its derivatives with respect to the coefficients."""
    context_scores = _context_scores(coefficients)
    length_norm = 1 + n_words / _DENSITY_WORDS
    total_weight = (weight_sums * context_scores).sum(1)
    features = np.column_stack(
        [
            np.ones(len(total_weight)),
            np.log1p(total_weight),
            np.log1p(total_weight / length_norm),
        ]
    )
    weight_gradient = coefficients[1] / (1 + total_weight) + coefficients[2] / (
        length_norm + total_weight
    )
    context_gradient = weight_gradient[:, None] * (
        (weight_sums * (context_scores * (1 - context_scores))) @ _CONTEXT_FEATURES
    )
    return (features * coefficients[:3]).sum(1), np.column_stack(
        [features, context_gradient]
    )


def _fit_coefficients(
    weight_sums: np.ndarray, n_words: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Fit MAP coefficients by damped Gauss-Newton. Slopes stay non-negative so more abuse never lowers a score."""
    precision = _PRIOR_STD**-2
    is_slope = np.isin(np.arange(len(_PRIOR_MEAN)), (1, 2))

    def loss(candidate: np.ndarray) -> float:
        logits = _logits_and_jacobian(candidate, weight_sums, n_words)[0]
        return (np.logaddexp(0, logits) - is_toxic * logits).sum() + precision @ (
            candidate - _PRIOR_MEAN
        ) ** 2 / 2

    coefficients = _PRIOR_MEAN
    while True:
        logits, jacobian = _logits_and_jacobian(coefficients, weight_sums, n_words)
        probabilities = _sigmoid(logits)
        gradient = jacobian.T @ (probabilities - is_toxic) + precision * (
            coefficients - _PRIOR_MEAN
        )
        hessian = (
            jacobian.T * (probabilities * (1 - probabilities))
        ) @ jacobian + np.diag(precision)
        is_free, step = ~(is_slope & (coefficients == 0) & (gradient > 0)), np.zeros(
            len(coefficients)
        )
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        candidates = [
            np.where(
                is_slope,
                np.maximum(coefficients - step / 2**n, 0),
                coefficients - step / 2**n,
            )
            for n in range(8)
        ]
        if loss(best := min(candidates, key=loss)) > loss(coefficients) - 1e-6:
            return coefficients
        coefficients = best


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))
