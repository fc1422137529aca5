from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from seriesmill.llm import near_dedup, queries
from seriesmill.llm.near_dedup import near_duplicates
from seriesmill.llm.sketches import SimilarityConfig, find_spanning_edges
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    split_words,
)


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def reference_near_duplicates(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        overlap = len(left_shingles & right_shingles)
        if (
            overlap
            and None not in (left_id, right_id)
            and 100 * overlap
            >= 75 * (len(left_shingles) + len(right_shingles) - overlap)
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return to_multiset(
        (
            doc_id,
            len(doc_shingles),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, doc_shingles in shingle_sets
    )


def make_unique_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_edge_cases_short_texts_and_threshold_boundary(spark):
    rows = [
        *make_edge_case_texts(),
        (1, "One two"),
        (2, "one\tTWO "),
        (3, "one two three"),
        (4, "É"),
        (5, "é"),
        (6, make_unique_words("a", 0, 304)),
        (7, make_unique_words("a", 0, 404)),
        (8, make_unique_words("b", 0, 304)),
        (9, make_unique_words("b", 0, 405)),
        (10, generate_text(3, 12)),
        (11, apply_random_edits(generate_text(9007, 60_000), 500, 1)),
    ]
    assert to_multiset(
        near_duplicates(documents(spark, rows))
    ) == reference_near_duplicates(rows)


def test_transitive_matches_borderline_clusters_and_boilerplate_with_small_tiles(spark):
    texts = [make_unique_words("c", 25 * n, 25 * n + 220) for n in range(25)]
    texts += [
        apply_random_edits(make_unique_words("d", 0, 200), 3 + n % 5, n)
        for n in range(90)
    ]
    texts += [
        f"{make_unique_words('e', 0, 80)} {make_unique_words(f'f{n // 2}_', 0, 4 + n)}"
        for n in range(60)
    ]
    texts += [texts[30]] * 20
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert to_multiset(
        near_duplicates(documents(spark, rows), tile_size=4000)
    ) == reference_near_duplicates(rows)


def test_templated_text_pairs_are_compared_at_most_once_without_missing_matches(
    spark, monkeypatch
):
    # Every fifteenth word is a template slot with 20 possible values. Some texts copy enough slots from an earlier text to be near the similarity threshold.
    rng, slots = random.Random(1), []
    for doc_id in range(240):
        slots.append([rng.randrange(20) for _ in range(20)])
        for slot in rng.sample(range(20), 11 * (doc_id % 4 == 3)):
            slots[-1][slot] = slots[doc_id // 2][slot]
    rows = [
        *enumerate(
            " ".join(f"w{i}_{doc_slots[i // 15] * (i % 15 == 7)}" for i in range(300))
            for doc_slots in slots
        )
    ]
    candidates_by_pivot = defaultdict(list)
    find_candidates = near_dedup._meetings

    def record_candidates(unresolved_df):
        for candidate in find_candidates(unresolved_df).collect():
            candidates_by_pivot[candidate.pivot].append(candidate)
        return find_candidates(unresolved_df)

    monkeypatch.setattr(near_dedup, "_meetings", record_candidates)
    actual = to_multiset(near_duplicates(documents(spark, rows), tile_size=2000))
    assert (
        actual == reference_near_duplicates(rows)
        and 10 < sum(not is_kept for *_, is_kept in actual) < 60
    )
    candidate_pairs = [
        pair
        for candidates in candidates_by_pivot.values()
        for pair in combinations(candidates, 2)
    ]
    compared_pairs = [
        frozenset((left.id, right.id))
        for left, right in candidate_pairs
        if not set(left.earlier) & set(right.earlier)
    ]
    assert (
        len(set(compared_pairs)) == len(compared_pairs)
        and len(candidate_pairs) < 0.3 * len(rows) ** 2
    )


def test_sketches_have_no_false_negatives_at_threshold():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    for union_size in [*range(4, 1200, 4), *[4000] * 200]:
        hashes = rng.integers(-(2**63), 2**63 - 1, union_size)
        overlap_start = rng.integers(union_size // 4 + 1)
        pair = np.sort(hashes[overlap_start:]), np.sort(
            hashes[: overlap_start + union_size * 3 // 4]
        )
        sizes = np.array([len(doc_hashes) for doc_hashes in pair])
        offsets = np.array([0, *np.cumsum(sizes)])
        edges = find_spanning_edges(
            np.concatenate(pair), offsets, np.array([True, False]), np.arange(2), config
        )
        assert list(edges) == [(0, 1)]
        assert (
            len(np.intersect1d(pair[0][:128], pair[1][:128]))
            >= config.least_shared(sizes).max()
        )


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=10, sketch_size=16)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference(spark, tiny_dir):
    assert to_multiset(
        queries.near_duplicates(spark, tiny_dir)
    ) == reference_near_duplicates(stored(tiny_dir, "documents", "doc_id", "text"))
