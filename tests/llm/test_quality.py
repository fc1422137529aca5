from __future__ import annotations

import math
from collections import Counter, defaultdict
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from seriesmill.llm import queries
from seriesmill.llm.kneser_ney import (
    log_likelihoods,
    temporary_ngram_model,
    train_ngram_model,
)
from seriesmill.llm.quality import (
    ThresholdConfig,
    classify_quality,
    train_quality_model,
)
from seriesmill.llm.words import hash_words_with_boundaries, min_hashes
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    create_df,
    split_words,
)


class ReferenceKneserNey:
    """Reference modified Kneser-Ney model using the textbook recursive formula."""

    def __init__(self, texts, order, vocabulary=0):
        self.vocabulary = vocabulary
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        raw_counts = Counter(gram for text in texts for gram in self.grams(text))
        suffixes = {gram[start:] for gram in raw_counts for start in range(len(gram))}
        adjusted_counts = raw_counts + Counter(
            gram[1:] for gram in suffixes if gram[1:]
        )
        for gram, count in adjusted_counts.items():
            self.following[gram[:-1]][gram[-1]] = count
        for length in range(1, order + 1):
            n = Counter(
                count for gram, count in adjusted_counts.items() if len(gram) == length
            )
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                c - (c + 1) * y * n[c + 1] / n[c] if n[c] and n[c + 1] else 0
                for c in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
        self.sums = {
            context: (
                sum(counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)] for c in counts.values()
                ),
            )
            for context, counts in self.following.items()
        }

    def grams(self, text):
        tokens = (0, *split_words(text), 1)
        return [
            tokens[max(0, i + 1 - self.order) : i + 1] for i in range(1, len(tokens))
        ]

    def chance(self, gram):
        if not gram:
            return 1 / (max(len(self.following[()]), self.vocabulary) + 1)
        if gram[:-1] not in self.sums:
            return self.chance(gram[1:])
        count, (total, discount_mass) = (
            self.following[gram[:-1]].get(gram[-1], 0),
            self.sums[gram[:-1]],
        )
        return (
            count
            - self.discounts[len(gram)][min(count, 3)]
            + discount_mass * self.chance(gram[1:])
        ) / total


def test_log_likelihoods_match_reference_regardless_of_broadcast_limit(spark):
    trusted = [(n, generate_text(n, 2 * n, 2000)) for n in range(70)]
    reference = ReferenceKneserNey([text for _, text in trusted], 3)
    assert sum(
        reference.chance(("w1", "w2", word))
        for word in [*reference.following[()], "unknown"]
    ) == pytest.approx(1)

    rows = list(
        enumerate(
            [text for _, text in make_edge_case_texts()]
            + [generate_text(n, 80, 2000) for n in range(60, 80)]
        )
    )
    model = train_ngram_model(documents(spark, trusted))
    docs_df = documents(spark, rows)
    join_results, mixed_results = (
        log_likelihoods(docs_df, model, max_broadcast=limit).collect()
        for limit in (1, 5000)
    )
    assert to_multiset(join_results) == to_multiset(mixed_results) and len(
        join_results
    ) == len(rows)
    for row in join_results:
        grams = reference.grams(rows[row.doc_id][1])
        assert row.n_tokens == len(grams)
        assert row.log_likelihood == pytest.approx(
            sum(math.log(reference.chance(gram)) for gram in grams), rel=1e-6
        )


def test_edge_case_rows_and_per_language_thresholds(spark):
    rows = [(n, generate_text(n, 150, 300), "xx") for n in range(60)]
    rows += [(n, generate_text(n, 150, 30_000), "yy") for n in range(100, 130)]
    # Synthetic junk: words that appear in no trusted text.
    rows += [
        (200, generate_text(1, 150).upper(), "xx"),
        *[(*row, None) for row in make_edge_case_texts()],
    ]
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df,
        docs_df.filter("doc_id BETWEEN 0 AND 39 OR doc_id IS NULL"),
        sample_size=30,
    )
    sample_ids = {row.id for row in model.sample.collect()}
    results = classify_quality(docs_df, model).collect()

    assert len(sample_ids) == 30 and to_multiset(
        (row.doc_id, row.n_words) for row in results
    ) == to_multiset((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
    assert [row.doc_id for row in results if row.lang and not row.kept] == [200]
    assert all(
        row.perplexity is None and not row.kept for row in results if not row.n_words
    )
    median_results = classify_quality(
        docs_df, model, ThresholdConfig(upper=0.5, whisker=0)
    ).collect()
    for language in ("xx", "yy", None):
        held_out = [
            row
            for row in median_results
            if row.lang == language and row.n_words and row.doc_id not in sample_ids
        ]
        median = math.exp(
            np.median([math.log(row.perplexity) for row in set(held_out)])
        )
        assert all(row.threshold == pytest.approx(median, rel=1e-3) for row in held_out)


def test_large_duplicate_clusters_do_not_shift_thresholds(spark):
    # Synthetic data: 80% of each language is duplicates of a trusted text, near-duplicates of it, or duplicates of junk.
    trusted = [(n, generate_text(n, 150, 300), "ww") for n in range(30)]
    junk = generate_text(1, 150).upper()
    templates = {"xx": trusted[0][1], "yy": trusted[0][1] + " {}", "zz": junk}
    clean = [
        (100 + n, generate_text(100 + n, 150, 300), language)
        for language in templates
        for n in range(40)
    ]
    duplicates = [
        (1000 + n, text.format(n), language)
        for language, text in templates.items()
        for n in range(160)
    ]
    rows = [
        *trusted,
        *clean,
        *duplicates,
        *[(2000, junk, language) for language in templates],
    ]
    docs_df = documents(spark, rows)
    result_df = classify_quality(
        docs_df, train_quality_model(docs_df, documents(spark, trusted))
    )
    rejected_df = result_df.filter("NOT kept").select("doc_id", "lang")
    assert to_multiset(rejected_df) == to_multiset(
        (doc_id, language) for doc_id, text, language in rows if text == junk
    )


def test_rejects_distinct_junk_regardless_of_trusted_holdout_size(spark, caplog):
    # xx has many trusted texts outside the training sample and yy has few; zz has no trusted texts.
    languages = ["xx"] * 150 + ["yy"] * 30 + ["xx", "yy", "zz", "zz"] * 30
    clean = [
        (n, generate_text(n, 150, 300), language)
        for n, language in enumerate(languages)
    ]
    model = train_quality_model(
        documents(spark, clean), documents(spark, clean[:180]), sample_size=120
    )
    thresholds = []
    # Distinct synthetic junk: first a third of each language, then 80% of the languages with trusted texts.
    for junk_counts in (
        {"xx": 90, "yy": 30, "zz": 30},
        {"xx": 720, "yy": 240, "zz": 30},
    ):
        junk = [
            (1000 + n, generate_text(n, 150).upper(), language)
            for n, language in enumerate(Counter(junk_counts).elements())
        ]
        results = classify_quality(documents(spark, clean + junk), model).collect()
        assert {row.doc_id for row in results if not row.kept} == {
            row[0] for row in junk
        }
        thresholds.append({(row.lang, row.threshold) for row in results})
    assert thresholds[0] == thresholds[1]
    assert "1 language(s), such as 'zz'" in caplog.text


def test_rejects_junk_when_all_trusted_texts_are_sampled(spark):
    def make_text(seed: int, suffix: str) -> str:
        return generate_text(seed, 150, 300).replace(" ", f"{suffix} ")

    # A third of each language is synthetic junk. The last three also have untrusted clean texts,
    # and a word suffix gives a language its own vocabulary.
    language_specs = [(n_trusted, 0, "") for n_trusted in (1, 5, 19, 20, 21)] + [
        (1, 9, "a"),
        (5, 9, "b"),
        (0, 10, ""),
    ]
    rows = []
    for n_trusted, n_clean, suffix in language_specs:
        for kind in (
            ["trusted"] * n_trusted
            + ["clean"] * n_clean
            + ["junk"] * ((n_trusted + n_clean + 1) // 2)
        ):
            text = make_text(len(rows), suffix)
            rows.append(
                (
                    len(rows),
                    text.upper() if kind == "junk" else text,
                    f"{n_trusted}{suffix}",
                    kind,
                )
            )
    docs_df = documents(spark, rows)
    result_df = classify_quality(
        docs_df, train_quality_model(docs_df, docs_df.filter("source = 'trusted'"))
    )
    expected = [
        (doc_id, kind != "junk", language != "0") for doc_id, _, language, kind in rows
    ]
    assert (
        sorted(map(tuple, result_df.select("doc_id", "kept", "anchored").collect()))
        == expected
    )


def test_query_matches_reference(spark, tiny_dir):
    rows = stored(tiny_dir, "documents", "doc_id", "text", "lang")
    labels = stored(tiny_dir, "labels", "doc_id", "quality", "toxic")
    trusted_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    signatures = dict(
        zip(
            rows,
            min_hashes(
                *hash_words_with_boundaries(pa.array([row[1] for row in rows])), 8
            ),
        )
    )
    trusted, untrusted = (
        [row for row in rows if (row[0] in trusted_ids) == is_trusted]
        for is_trusted in (True, False)
    )
    full_model = ReferenceKneserNey([row[1] for row in trusted], 3)
    folds = ([], [])
    for row in trusted:
        folds[
            sorted(
                {signatures[other] for other in trusted if other[2] == row[2]}
            ).index(signatures[row])
            % 2
        ].append(row)

    def log_perplexity(row, model=full_model) -> float:
        return round(
            -np.mean([math.log(model.chance(gram)) for gram in model.grams(row[1])]), 3
        )

    def group_by_language(scores: dict) -> dict[str, np.ndarray]:
        max_scores = {
            (row[2], signatures[row]): value
            for row, value in sorted(scores.items(), key=lambda item: item[1])
        }
        return {
            language: np.array(
                [max_scores[key] for key in max_scores if key[0] == language]
            )
            for language, _ in max_scores
        }

    fold_models = [
        ReferenceKneserNey([row[1] for row in fold], 3, len(full_model.following[()]))
        for fold in reversed(folds)
    ]
    trusted_scores = group_by_language(
        {
            row: log_perplexity(row, model)
            for fold, model in zip(folds, fold_models)
            for row in fold
        }
    )
    centred_scores = np.concatenate(
        [
            values - np.median(values)
            for values in trusted_scores.values()
            if len(values) > 1
        ]
    )
    pooled_iqr = np.ptp(np.quantile(centred_scores, [0.25, 0.75]))

    def compute_upper_fence(values: np.ndarray) -> float:
        (q1, q3), n = np.quantile(values, [0.25, 0.75]), len(values)
        return (
            q3
            + 2
            * max(q3 - q1, ((n - 1) * (q3 - q1) + 20 * pooled_iqr) / (n + 19))
            * (1 + 2 / n) ** 0.5
        )

    thresholds = {}
    for language, values in group_by_language(
        {row: log_perplexity(row) for row in untrusted}
    ).items():
        untrusted_fence = compute_upper_fence(
            values[values <= 6 * np.median(values) - 5 * np.quantile(values, 0.25)]
        )
        trusted_fence = compute_upper_fence(trusted_scores[language])
        thresholds[language] = trusted_fence - max(
            trusted_fence - untrusted_fence, 0
        ) / 2 ** (len(trusted_scores[language]) - 1)
    results = {
        row.doc_id: row for row in queries.document_quality(spark, tiny_dir).collect()
    }
    assert len(results) == len(rows)
    for row in rows:
        assert math.log(results[row[0]].threshold) == pytest.approx(
            thresholds[row[2]], abs=0.003
        )
        assert results[row[0]].kept == (log_perplexity(row) <= thresholds[row[2]])


def test_query_trains_on_all_trusted_texts(spark, tmp_path):
    # Each synthetic text has a unique word, so omitting any of them from training changes the scores.
    texts = [f"{generate_text(n, 12, 300)} own{n}" for n in range(2500)]
    documents(spark, [(n, text, "xx") for n, text in enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = create_df(
        spark,
        [(n, 1, 0) for n in range(len(texts))],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    results = sorted(queries.document_quality(spark, str(tmp_path)).collect())

    def log_perplexity(text: str, model: ReferenceKneserNey) -> float:
        return -np.mean([math.log(model.chance(gram)) for gram in model.grams(text)])

    full_model = ReferenceKneserNey(texts, 3)
    assert [math.log(row.perplexity) for row in results] == pytest.approx(
        [log_perplexity(text, full_model) for text in texts]
    )

    signatures = min_hashes(*hash_words_with_boundaries(pa.array(texts)), 8)
    folds = np.unique(signatures, return_inverse=True)[1] % 2
    fold_models = [
        ReferenceKneserNey(
            np.array(texts)[folds != fold], 3, len(full_model.following[()])
        )
        for fold in (0, 1)
    ]
    max_scores = defaultdict(float)
    for text, signature, fold in zip(texts, signatures, folds):
        max_scores[signature] = max(
            max_scores[signature], round(log_perplexity(text, fold_models[fold]), 3)
        )
    q1, q3 = np.quantile(list(max_scores.values()), [0.25, 0.75])
    (threshold,) = {row.threshold for row in results}
    assert math.log(threshold) == pytest.approx(
        q3 + 2 * (q3 - q1) * (1 + 2 / len(max_scores)) ** 0.5, abs=0.001
    )


def test_trusted_duplicates_of_sample_do_not_lower_thresholds(spark):
    trusted = [(n, generate_text(n % 40, 150, 300)) for n in range(240)]
    docs_df = documents(
        spark, trusted + [(n, generate_text(n, 150, 300)) for n in range(1000, 1040)]
    )
    model = train_quality_model(docs_df, documents(spark, trusted), sample_size=120)
    assert all(
        row.kept and row.threshold for row in classify_quality(docs_df, model).collect()
    )


def test_only_one_fold_model_is_on_disk_at_a_time(spark, monkeypatch):
    events = []

    @contextmanager
    def spy_temporary_model(*args, **kwargs):
        events.append("made")
        with temporary_ngram_model(*args, **kwargs) as fold_model:
            yield fold_model
        events.append("removed")

    monkeypatch.setattr(
        "seriesmill.llm.quality.temporary_ngram_model", spy_temporary_model
    )
    docs_df = documents(spark, [(n, generate_text(n, 50, 300)) for n in range(20)])
    assert (
        classify_quality(docs_df, train_quality_model(docs_df, docs_df)).count() == 20
    )
    assert events == ["made", "removed"] * 2


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, empty_df)
    assert classify_quality(empty_df, model).isEmpty()
    result_df = classify_quality(
        documents(spark, [(1, "some words"), (2, None)]), model
    )
    assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(
        [(1, True), (2, False)]
    )


def test_accuracy_on_held_out_labels(spark, small_dir):
    docs_df, labels_df = (
        queries.table(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 3 != 0")
    )
    is_kept = dict(classify_quality(docs_df, model).select("doc_id", "kept").collect())
    labels = stored(small_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                is_kept[doc_id]
                for doc_id, quality in labels
                if quality and doc_id % 3 == 0
            ]
        )
        >= 0.97
    )
    assert (
        np.mean([not is_kept[doc_id] for doc_id, quality in labels if not quality])
        >= 0.6
    )
