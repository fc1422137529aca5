from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from seriesmill.llm import queries
from seriesmill.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
)


def reference_repeated_spans(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= i else i,
                        i + min_length,
                    )
                )
        bounds = [0, *[bound for span in spans for bound in span], len(text)]
        yield doc_id, len(text), tuple(spans), b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )


def removed(spark, rows, min_length, **options):
    results = remove_duplicate_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


def test_edge_case_rows_periodic_text_and_min_length_boundary(spark):
    passage = generate_text(5, 200)
    rows = [
        *make_edge_case_texts(),
        (1, f"A{passage[:199]}B"),
        (2, f"C{passage[:199]}D"),
        (3, f"E{passage[300:500]}F"),
        (4, f"G{passage[300:500]}H"),
        (5, "a" * 300_000),
        (6, "b" * 200),
        (7, "c" * 201),
        (8, f"{generate_text(6, 50)}{' héhé' * 90} {generate_text(7, 50)}"),
        # Documents 10 and 11 concatenated would duplicate 12, but matches never cross document boundaries.
        (10, passage[520:650]),
        (11, passage[650:780]),
        (12, passage[520:780]),
    ]
    assert removed(spark, rows, 200) == to_multiset(reference_repeated_spans(rows, 200))


def test_splits_oversized_buckets_without_losing_windows(spark):
    line = generate_text(1, 100)[:170]
    passage = generate_text(2, 100)[:260]
    rows = [
        (
            n,
            f"{generate_text(n, n % 40)} {(line, passage)[n % 2]} {generate_text(-n - 1, 45)}",
        )
        for n in range(10, 90)
    ]
    rows += [(n, generate_text(3, 150)) for n in range(100, 130)]
    assert removed(spark, rows, 200, bucket_limit=2) == to_multiset(
        reference_repeated_spans(rows, 200)
    )


@pytest.mark.parametrize(
    ("depth", "letters", "limit"), [(1, "abcdefghijklmnop", 50), (13, "ab", 3)]
)
def test_random_texts_with_small_alphabet(spark, depth, letters, limit):
    rng = random.Random(depth)
    rows = [
        (n, "".join(rng.choices(letters, k=rng.randrange(200))) + chr(200 + n))
        for n in range(40)
    ]
    assert removed(spark, rows, depth, bucket_limit=limit) == to_multiset(
        reference_repeated_spans(rows, depth)
    )


def test_empty_table(spark):
    assert not removed(spark, [], 200)


def test_query_matches_reference(spark, tiny_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_repeated_spans(
            stored(tiny_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, tiny_dir)) == to_multiset(
        expected
    )
