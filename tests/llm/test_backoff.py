from __future__ import annotations

import math
from collections import Counter

from seriesmill.llm import queries
from seriesmill.llm.backoff import backoff_scores
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    split_words,
)


def tokenize_with_boundaries(text):
    return (0, *split_words(text), 1)


def reference_ngram_counts(texts, order):
    sequences = [tokenize_with_boundaries(text) for text in texts]
    return Counter(
        s[i : i + n]
        for s in sequences
        for n in range(1, order + 1)
        for i in range(len(s) - n + 1)
    )


def reference_backoff_scores(rows, corpus=None, order=3, alpha=0.4):
    texts = [text for _, text in (rows if corpus is None else corpus)]
    counts = reference_ngram_counts(texts, order)
    total_tokens = sum(len(tokenize_with_boundaries(text)) - 1 for text in texts)
    for doc_id, text in rows:
        tokens, doc_counts = tokenize_with_boundaries(text), reference_ngram_counts(
            [text] if corpus is None else [], order
        )
        num_train_tokens = max(1, total_tokens - (len(tokens) - 1 if doc_counts else 0))

        def score(ngram):
            if not ngram:
                return 1 / num_train_tokens
            if ngram_count := counts[ngram] - doc_counts[ngram]:
                return ngram_count / (
                    counts[ngram[:-1]] - doc_counts[ngram[:-1]]
                    if ngram[:-1]
                    else num_train_tokens
                )
            return alpha * score(ngram[1:])

        log10_score = sum(
            math.log10(score(tokens[max(0, i + 1 - order) : i + 1]))
            for i in range(1, len(tokens))
        )
        yield doc_id, len(tokens) - 1, sum(
            counts[word,] == doc_counts[word,] for word in tokens[1:]
        ), round(log10_score, 4)


def collect_rounded_scores(scores_df):
    return to_multiset(
        (*row[:3], round(row.log10_score, 4)) for row in scores_df.collect()
    )


def test_leave_one_out_scores_on_edge_cases_across_shards(spark):
    rows = [
        *make_edge_case_texts(),
        *[(n, generate_text(n, 3 * n, 30)) for n in range(30)],
    ]
    assert collect_rounded_scores(
        backoff_scores(documents(spark, rows), shard_size=5000)
    ) == to_multiset(reference_backoff_scores(rows))


def test_separate_corpus_with_custom_parameters(spark):
    rows = [(n, generate_text(n, n, 12)) for n in range(20)]
    corpus = [(n, generate_text(n + 15, 60, 9)) for n in range(20)]
    scores_df = backoff_scores(
        documents(spark, rows),
        documents(spark, corpus),
        order=4,
        alpha=0.3,
        shard_size=100,
    )
    assert collect_rounded_scores(scores_df) == to_multiset(
        reference_backoff_scores(rows, corpus, 4, 0.3)
    )


def test_empty_tables(spark):
    rows = [(1, None), (2, "")]
    assert backoff_scores(documents(spark, [])).isEmpty()
    assert collect_rounded_scores(
        backoff_scores(documents(spark, rows), documents(spark, []))
    ) == to_multiset(reference_backoff_scores(rows, []))


def test_query_matches_reference(spark, tiny_dir):
    expected = reference_backoff_scores(stored(tiny_dir, "documents", "doc_id", "text"))
    assert collect_rounded_scores(
        queries.backoff_scores(spark, tiny_dir)
    ) == to_multiset(expected)
