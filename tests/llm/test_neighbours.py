from __future__ import annotations

import numpy as np
import pytest

from seriesmill.llm import queries
from seriesmill.llm.neighbours import TreeShape, build_forest, nearest_neighbours
from tests.llm.corpus import stored, create_df, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(rows, query_ids, k=5):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        similarities = (
            (unit_vectors * unit_vectors[ids.index(query_id)]).sum(axis=1).tolist()
        )
        ranked = sorted(
            (-round(similarity, 12), vec_id)
            for similarity, vec_id in zip(similarities, ids)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_similarity)
            for rank, (neg_similarity, vec_id) in enumerate(ranked[:k], 1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def test_edge_case_vectors_ties_and_duplicates_across_shards_and_blocks(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(0).normal(size=(120, 3)).tolist())
    )
    valid_rows += [(n, [1.0, 2.0, 3.0]) for n in range(200, 260)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, float("nan"), 1.0],
        [float("-inf"), 1.0, 1.0],
    ]
    other_dimension_rows = [
        (400, [3e300, 4e300]),
        (410, [4e-300, 3e-300]),
        (420, [1.0]),
    ]
    embeddings_df = embeddings(
        spark,
        [
            *valid_rows,
            *valid_rows[:30],
            *enumerate(invalid_vectors, 300),
            (None, [1.0, 2.0, 3.0]),
            *other_dimension_rows,
        ],
    )
    forest = build_forest(embeddings_df, TreeShape(trees=4, leaf_size=4), shard_size=70)
    actual = sorted(
        nearest_neighbours(
            forest,
            embeddings_df.filter("vec_id % 10 = 0 OR vec_id > 299"),
            block_size=9,
        ).collect()
    )

    expected = [
        *brute_force_neighbours(valid_rows, [n for n, _ in valid_rows if n % 10 == 0]),
        (400, 1, 410, 0.96),
        (410, 1, 400, 0.96),
    ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-11
    )


def test_recall_on_full_shard_of_unclustered_vectors_with_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(16_000, 64))
    vectors[::8] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows)
    forest = build_forest(embeddings_df)
    query_df = embeddings_df.filter("vec_id % 331 = 0")
    expected = list(brute_force_neighbours(rows, range(0, len(rows), 331)))
    assert (
        compute_recall(nearest_neighbours(forest, query_df).collect(), expected) >= 0.9
    )
    assert (
        compute_recall(
            nearest_neighbours(forest, query_df, leaves=8).collect(), expected
        )
        < 0.6
    )


def test_queries_on_clustered_vectors_probe_few_shards_as_index_grows(spark):
    rng = np.random.default_rng(2)
    candidate_counts = []
    for size in (3000, 12_000):
        vectors = rng.normal(size=(size // 100, 32))[
            rng.integers(size // 100, size=size)
        ]
        vectors += 0.2 * rng.normal(size=vectors.shape)
        rows = list(enumerate(vectors.tolist()))
        embeddings_df = embeddings(spark, rows)
        forest = build_forest(embeddings_df, TreeShape(trees=8), shard_size=500)
        actual = nearest_neighbours(
            forest, embeddings_df.filter("vec_id % 50 = 0")
        ).collect()
        assert (
            compute_recall(actual, brute_force_neighbours(rows, range(0, size, 50)))
            >= 0.9
        )
        router = forest.routers[32]
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        candidate_counts.append(
            np.bincount(router.visits(unit_vectors)[1])[
                router.visits(unit_vectors[::50], router.reach)[1]
            ].sum()
        )
    assert (
        candidate_counts[1] < 6 * candidate_counts[0]
        and candidate_counts[1] < 0.1 * size * size / 50
    )


def test_recall_on_unclustered_vectors_across_shards(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(4000, 32)).tolist()))
    embeddings_df = embeddings(spark, rows)
    forest = build_forest(
        embeddings_df, TreeShape(trees=8), shard_size=500, sample_size=1000
    )
    actual = nearest_neighbours(
        forest, embeddings_df.filter("vec_id % 50 = 0")
    ).collect()
    assert (
        forest.cells.count() >= 8
        and compute_recall(actual, brute_force_neighbours(rows, range(0, 4000, 50)))
        >= 0.9
    )


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0, 2.0])])
    for indexed_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert not nearest_neighbours(build_forest(indexed_df), query_df).collect()


def test_query_meets_recall_target(spark, tiny_dir):
    rows = stored(tiny_dir, "embeddings", "vec_id", "embedding")
    neighbours_df = queries.nearest_neighbours(spark, tiny_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            neighbours_df.collect(),
            brute_force_neighbours(
                rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
            ),
        )
        >= 0.9
    )
