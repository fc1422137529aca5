from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from seriesmill.llm import queries
from seriesmill.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    create_df,
    split_words,
)

SOURCES = {"hot": 150, "B": 40, "a": 12, "é": 2, None: 30, "unweighted": 5}
ROWS = [
    *[
        (None, generate_text(n, 1 + n % 23), None, source)
        for source, count in SOURCES.items()
        for n in range(count)
    ],
    *[(*row, None, "odd") for row in make_edge_case_texts()[:-1]],
    (7, " ", None, "wordless"),
]
WEIGHTS = {"hot": 1, "B": 2, "a": 1, "é": 9, None: 0.5, "odd": 0.1, "wordless": 3}


def reference_water_filling(sizes, weights, budget, max_epochs):
    targets = dict.fromkeys(sizes, 0)
    remaining_budget = Fraction(budget) * sum(sizes.values())
    remaining_weights = dict(weights)
    for source in sorted(weights, key=lambda name: sizes[name] / weights[name]):
        share = Fraction(weights[source]) / sum(
            map(Fraction, remaining_weights.values())
        )
        targets[source] = min(max_epochs * sizes[source], remaining_budget * share)
        remaining_budget -= targets[source]
        del remaining_weights[source]
    return targets


def assert_matches_mixture(plan, rows, weights, config):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_water_filling(
        source_sizes, weights, config.budget, config.max_epochs
    )
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset(
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.copies <= config.max_epochs
        sampled_sizes[row.source] += row.size * row.copies
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in plan if row.source == source) / 2 + 1e-6
        )


@pytest.mark.parametrize(
    "mix", [MixConfig(1.5, 2), MixConfig(0.2, 1, seed=5), MixConfig(9, 3)]
)
def test_plan_meets_water_filling_targets_within_half_a_document(spark, mix):
    weights_df = create_df(
        spark,
        [*WEIGHTS.items(), ("absent", 5), ("unweighted", None)],
        "source string, weight double",
    )
    assert_matches_mixture(
        plan_mix(documents(spark, ROWS), weights_df, mix).collect(), ROWS, WEIGHTS, mix
    )


@pytest.mark.parametrize("budget", [0.9, 1.5])
def test_identical_rows_meet_target(spark, budget):
    rows = [(1, generate_text(1, 10), None, "only")] * 1000
    config = MixConfig(budget, 2)
    docs_df = documents(spark, rows)
    weights_df = create_df(spark, [("only", 1)], "source string, weight double")
    assert_matches_mixture(
        plan_mix(docs_df, weights_df, config).collect(), rows, {"only": 1}, config
    )
    assert to_multiset(mix_sources(docs_df, weights_df, config)) == {
        tuple(docs_df.first()): 1000 * budget
    }


def test_mix_replicates_rows_unchanged_and_is_deterministic_per_seed(spark):
    docs_df = documents(spark, [*ROWS, (*make_edge_case_texts()[-1], None, "odd")])
    weights_df = cyclic_weights(docs_df, (3, 1, 2))
    sorted_sources = ("B", "a", "hot", "odd", "unweighted", "wordless", "é", None)
    assert dict(weights_df.collect()) == dict(zip(sorted_sources, (3, 1, 2) * 3))
    mixed_df = mix_sources(docs_df, weights_df, MixConfig(0.1, 2))
    plan = plan_mix(docs_df.repartition(5), weights_df, MixConfig(0.1, 2)).collect()
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and to_multiset(mixed_df).keys() <= to_multiset(docs_df).keys()
    )
    assert to_multiset(
        (row.doc_id, row.source, len(split_words(row.text)))
        for row in mixed_df.collect()
    ) == to_multiset(
        (row.doc_id, row.source, row.size) for row in plan for _ in range(row.copies)
    )
    assert to_multiset(plan) != to_multiset(
        plan_mix(docs_df, weights_df, MixConfig(0.1, 2, seed=1))
    )


def test_mix_matches_plan_in_dense_buckets_without_shuffling_text(spark):
    rows = [
        (n if n % 7 else None, f"w{n} " * (n % 4), None, ("hot", "hot", None)[n % 3])
        for n in range(6000)
    ]
    docs_df = documents(spark, rows + rows[::5])
    config = MixConfig(1.1, 2)
    weights_df = create_df(
        spark, [("hot", 1), (None, 1)], "source string, weight double"
    )
    mixed_df = mix_sources(docs_df, weights_df, config)
    plan = plan_mix(docs_df, weights_df, config).collect()
    assert {row.copies for row in plan} == {0, 1, 2}
    assert to_multiset(
        (row.doc_id, row.source, len(split_words(row.text)))
        for row in mixed_df.collect()
    ) == to_multiset(
        (row.doc_id, row.source, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        "hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, cyclic_weights(docs_df, (1,))).isEmpty()


def test_query_meets_source_targets(spark, small_dir):
    rows = stored(small_dir, "documents", "doc_id", "text", "lang", "source")
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted({row[3] for row in rows}))
    }
    plan = queries.source_mix(spark, small_dir).collect()
    assert_matches_mixture(plan, rows, weights, MixConfig(1.5, 2))
    assert all(row.taken == row.size * row.copies for row in plan)
