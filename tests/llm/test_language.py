from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from seriesmill.llm import queries
from seriesmill.llm.language import (
    LanguageModel,
    _sgd_step,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import to_multiset, documents, make_edge_case_texts, stored

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta"],
    "bb": ["sch", "ung", "ta", "ei"],
    "cc": ["да", "но", "語", "ри"],
}


def generate_language_text(language, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def reference_probabilities(embeddings, weights, buckets, temperature=1.0):
    exp_logits = np.exp(
        weights
        @ np.mean([embeddings[bucket] for bucket in buckets], axis=0)
        / temperature
    )
    return exp_logits / exp_logits.sum()


def test_predictions_match_reference_forward_pass(spark):
    def hash_subwords(text):
        for word in (f" {word} " for word in text.lower().split()):
            for subword in (
                word[i : i + n] for n in range(1, 5) for i in range(len(word) - n + 1)
            ):
                hash_value = 0
                for char in subword:
                    hash_value = (hash_value + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
                yield from [hash_value >> 47] * (subword != " ")

    rng = np.random.default_rng(0)
    model = LanguageModel(
        tuple(SYLLABLES), rng.normal(size=(2**17 + 1, 4)), rng.normal(size=(3, 4)), 0.3
    )
    model.embeddings[-1] = 0
    texts = [
        generate_language_text(language, n, 1 + n).title()
        for language in SYLLABLES
        for n in range(10)
    ]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        probabilities = reference_probabilities(
            model.embeddings,
            model.weights,
            hash_subwords(texts[row.doc_id]),
            model.temperature,
        )
        assert (row.lang_pred, row.score) == (
            model.languages[probabilities.argmax()],
            pytest.approx(probabilities.max()),
        )


def test_sgd_step_follows_negative_gradient():
    rng = np.random.default_rng(1)
    buckets = np.array([0, 2, 2, 5])
    initial_params = rng.normal(size=(6, 4)), rng.normal(size=(3, 4))
    updated_params = [values.copy() for values in initial_params]
    _sgd_step(*updated_params, buckets, 1, 0.1)
    for old, new in zip(initial_params, updated_params):
        gradient = np.zeros_like(old)
        for index in np.ndindex(old.shape):
            for epsilon in (1e-6, -1e-6):
                old[index] += epsilon
                gradient[index] -= np.log(
                    reference_probabilities(*initial_params, buckets)[1]
                ) / (2 * epsilon)
                old[index] -= epsilon
        assert (old - new) / np.linalg.norm(old - new) == pytest.approx(
            gradient / np.linalg.norm(gradient), abs=1e-5
        )


def test_edge_cases_full_text_classification_and_rejection(spark):
    labelled_rows = [
        (n, generate_language_text(language, n, 30), language)
        for language in SYLLABLES
        for n in range(60)
    ]
    training_df = documents(
        spark,
        [
            *labelled_rows,
            *labelled_rows[:20],
            *make_edge_case_texts(),
            (1, None, "dd"),
            (2, "12 + 3", "dd"),
        ],
    )
    model = train_language_model(training_df, sample_size=120, steps=2000)
    retrained_model = train_language_model(
        training_df.repartition(3), sample_size=120, steps=2000
    )
    assert model.languages == ("aa", "bb", "cc") and np.array_equal(
        model.embeddings, retrained_model.embeddings
    )

    rows = [
        *[
            (n, generate_language_text(language, 100 + n, 8).upper(), "wrong")
            for n, language in enumerate(SYLLABLES)
        ],
        (
            3,
            f"{generate_language_text('aa', 0, 20_000)} {generate_language_text('bb', 0, 100_000)}",
        ),
        (4, "12 + 3 🙂"),
        (5, "ξξξ ψψψ"),
        *make_edge_case_texts(),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert to_multiset((row.doc_id,) for row in predictions) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 and row["a.b"] is not None for row in predictions)
    predictions_by_id = {
        row.doc_id: (row.lang_pred, row.rejected) for row in predictions
    }
    assert [predictions_by_id[n] for n in range(4)] == [
        ("aa", False),
        ("bb", False),
        ("cc", False),
        ("bb", False),
    ]
    assert {predictions_by_id[n] for n in (4, 9001, 9002, 9003)} == {("und", True)}
    assert predictions_by_id[5][0] in SYLLABLES and predictions_by_id[5][1]


def test_training_sample_excludes_duplicates_and_texts_without_letters(spark):
    labelled_rows = [
        (n, generate_language_text(language, n, 30), language)
        for language in SYLLABLES
        for n in range(12)
    ]
    noise_rows = [
        *[(100 + n, *labelled_rows[0][1:]) for n in range(3000)],
        *[(5000 + n, str(n), "bb") for n in range(3000)],
    ]
    baseline_model, noisy_model = (
        train_language_model(documents(spark, rows), sample_size=30, steps=200)
        for rows in (labelled_rows, labelled_rows + noise_rows)
    )
    assert noisy_model.languages == ("aa", "bb", "cc") and np.array_equal(
        baseline_model.embeddings, noisy_model.embeddings
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    predictions_df = identify_languages(documents(spark, [(1, "words")]), model)
    assert to_multiset(predictions_df.select("lang_pred", "score")) == to_multiset(
        [("und", 0.0)]
    )


def test_held_out_accuracy_and_calibration(spark, small_dir):
    true_labels = dict(stored(small_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in true_labels
    }
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert (
        accuracy >= 0.98
        and abs(np.mean([row.score for row in held_out]) - accuracy) < 0.02
    )
