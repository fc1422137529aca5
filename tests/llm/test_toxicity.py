"""Tests for toxicity scoring. All insults in this module are synthetic test data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from seriesmill.llm import queries
from seriesmill.llm.lexicon import NO_TERM, LexiconTrie, allowed_edits
from seriesmill.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tests.conftest import get_test_data_dir
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    create_df,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, toxic int"))


def score_texts(spark, model, texts):
    rows = score_toxicity(documents(spark, enumerate(texts)), model).collect()
    return sorted(rows, key=lambda row: row.doc_id)


@pytest.fixture(scope="module")
def given_model(spark):
    config = TrainingConfig(given_terms=["idiot", "Worthless", "scum", "oaf"])
    return train_toxicity_model(
        documents(spark, []), create_labels_df(spark, []), config
    )


def reference_edit_distance(a: str, b: str) -> int:
    cost = [
        [i + j if not i * j else 0 for j in range(len(b) + 1)]
        for i in range(len(a) + 1)
    ]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost[i][j] = min(
                cost[i - 1][j] + 1,
                cost[i][j - 1] + 1,
                cost[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            )
            if i > 1 and j > 1 and (a[i - 2], a[i - 1]) == (b[j - 1], b[j - 2]):
                cost[i][j] = min(cost[i][j], cost[i - 2][j - 2] + 1)
    return cost[-1][-1]


def test_trie_fuzzy_search_matches_brute_force():
    rng = random.Random(0)
    terms = [
        *{"".join(rng.choices("abcé", k=rng.randint(2, 10))): None for _ in range(40)},
        "ab" * 14 + "c",
    ]
    words = [
        "".join(rng.choices("abcéx", [5, 5, 5, 5, 1], k=rng.randint(1, 12)))
        for _ in range(1500)
    ]
    words += ["ab" * 15, "ab" * 15 + "c", "ab" * 16, "a" * 500]
    trie = LexiconTrie([term.encode("utf-32-le") for term in terms])
    matches = list(
        zip(*trie.nearest(pa.array([word.encode("utf-32-le") for word in words])))
    )
    for word, (term_id, edits) in zip(words, matches):
        distances = [
            (reference_edit_distance(word, term), n) for n, term in enumerate(terms)
        ]
        candidates = [
            (distance, n)
            for distance, n in distances
            if distance <= allowed_edits(len(terms[n]))
        ]
        assert (edits, term_id) == min(candidates, default=(0, NO_TERM)), word
    assert {edits for term_id, edits in matches if term_id != NO_TERM} == {0, 1, 2}


def test_detects_misspelled_and_obfuscated_terms(spark, given_model):
    text = "🙂 IDIOT, 1d10t idoit id*ot ｉｄｉｏｔ wrothles sc.um idiotic oak oaf!"
    (row,) = score_texts(spark, given_model, [text])
    assert [
        (text[match.start : match.stop], match.term, match.edits)
        for match in row.matches
    ] == [
        ("IDIOT", "idiot", 0),
        ("1d10t", "idiot", 0),
        ("idoit", "idiot", 1),
        ("id*ot", "idiot", 1),
        ("ｉｄｉｏｔ", "idiot", 0),
        ("wrothles", "worthless", 2),
        ("oaf", "oaf", 0),
    ]


def test_distinguishes_mentions_from_abuse(spark, given_model):
    abusive_texts = [
        "You worthless idiot.",
        "you're a worthles idoit, that's all",
        '"Fine" is not what I think of it, to be quite frank, worthless idiot. "Bye"',
        'The sign read "',
        'worthless idiot" and more',
    ]
    mention_texts = [
        'He said "you worthless idiot" and left.',
        "Sie las „worthless idiot“ vor.",
        "On lit « worthless idiot » ici.",
        "The note read 'worthless idiot', I'm told.",
        "Reply:\n> you worthless idiot\nPlease stay polite.",
        "She is not a worthless idiot.",
        "The words idiot and scum are rude.",
    ]
    predictions = [
        row.score >= queries.TOXIC_SCORE
        for row in score_texts(spark, given_model, abusive_texts + mention_texts)
    ]
    assert predictions == [True, True, True, False, True, *[False] * len(mention_texts)]


def test_edge_case_rows(spark, given_model):
    rows = [*make_edge_case_texts(), (1, generate_text(1, 200_000) + " scum")]
    result_df = score_toxicity(documents(spark, rows), given_model)
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
    assert to_multiset(result_df.selectExpr("doc_id", "size(matches)")) == to_multiset(
        (doc_id, int(doc_id == 1)) for doc_id, _ in rows
    )
    assert (
        0
        < min(
            scores := {
                row.score for row in result_df.filter("NOT doc_id <=> 1").collect()
            }
        )
        == max(scores)
        < 0.1
    )
    assert score_toxicity(documents(spark, []), given_model).isEmpty()
    assert [row.n_words for row in score_texts(spark, given_model, [None, ""])] == [
        0,
        0,
    ]


def test_learns_lexicon_despite_duplicates_and_ignores_benign_near_matches(spark):
    clean = [
        (n, f"{generate_text(n, 60, 300)} {'lower' * (n % 3 == 0)}") for n in range(300)
    ]
    toxic = [
        (n, f"loser {generate_text(n, 60, 300)} {('dimwitted', 'nitwit')[n % 2]}")
        for n in range(300, 340)
    ]
    duplicates = [
        (n, f"loser nitwit harmless {generate_text(7, 200)}") for n in range(400, 600)
    ]
    labels = [
        *[(n, int(n >= 300)) for n, _ in clean + toxic + duplicates],
        (300, 0),
        (9001, 0),
        (9004, None),
        (None, 1),
    ]
    docs_df = documents(spark, [*clean, *toxic, *duplicates, *make_edge_case_texts()])
    model = train_toxicity_model(docs_df, create_labels_df(spark, labels))
    assert {term for term, weight in model.terms.items() if weight > 0.9} == {
        "loser",
        "dimwitted",
        "nitwit",
    }
    texts = ["a dimwited looser", "a lower lower harmless bound"]
    assert [
        row.score >= queries.TOXIC_SCORE for row in score_texts(spark, model, texts)
    ] == [True, False]
    retrained_model = train_toxicity_model(
        docs_df.repartition(5), create_labels_df(spark, labels[::-1])
    )
    assert retrained_model.terms == model.terms and list(
        retrained_model.coefficients
    ) == list(model.coefficients)


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)], [(1, 0)]])
def test_learns_no_terms_without_both_classes(spark, marks):
    model = train_toxicity_model(
        documents(spark, [(1, "some words"), (2, "more words")]),
        create_labels_df(spark, marks),
    )
    assert not model.terms and score_texts(spark, model, ["some words"])[0].score < 0.1


def test_accuracy_on_held_out_labels(spark):
    # At smaller scale factors, some languages have too few toxic texts for any of their terms to occur twice.
    data_dir = get_test_data_dir("sf0.1")
    results = {
        row.doc_id: row for row in queries.document_toxicity(spark, data_dir).collect()
    }
    assert len(results) == len(stored(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    labels = stored(data_dir, "labels", "doc_id", "toxic")
    predicted, toxic = np.array(
        [
            (results[doc_id].predicted, label)
            for doc_id, label in labels
            if results[doc_id].held_out
        ]
    ).T
    assert predicted[toxic == 1].mean() >= 0.9 and predicted[toxic == 0].mean() <= 0.01
