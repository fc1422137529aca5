from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_texts,
    stored,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, tiny_dir):
    rows = stored(tiny_dir, "documents", "doc_id", "text", "lang", "source")
    high_quality_ids = {
        doc_id
        for doc_id, quality in stored(tiny_dir, "labels", "doc_id", "quality")
        if quality
    }
    original = max(
        (row for row in rows if row[0] in high_quality_ids and row[2] == "en"),
        key=lambda row: len(row[1]),
    )
    # Synthetic low-quality and duplicate texts, keyed by the stage that should drop them.
    injected_texts = {
        "quality": " ".join(f"#{n}#" for n in range(200)),
        "exact_dedup": original[1].replace(" ", " \t"),
        "near_dedup": f"{original[1]} the end",
    }
    injected_ids = {name: 5000 + n for n, name in enumerate(injected_texts)}
    docs_df = documents(
        spark,
        [
            *rows,
            *make_edge_case_texts(),
            *[
                (injected_ids[name], text, "en")
                for name, text in injected_texts.items()
            ],
        ],
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, output_df = (
            to_multiset(docs_df),
            stage(spark, docs_df, tiny_dir).checkpoint(),
        )
        output_rows = to_multiset(output_df)
        assert (
            output_df.dtypes == docs_df.dtypes
            and output_rows.keys() <= input_rows.keys()
        )
        if name in injected_texts:
            assert {row[0] for row in input_rows - output_rows} & set(
                injected_ids.values()
            ) == {injected_ids[name]}
            assert output_rows.total() > 0.8 * input_rows.total()
        docs_df = output_df
    assert set(Counter(output_rows.values())) == {1, 2}

    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, tiny_dir).collect()
    assert to_multiset(
        (row.doc_id, row.token_ids[-1]) for row in tokenized_rows
    ) == to_multiset((row[0], 2) for row in output_rows.elements())


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("exact_dedup", [(9002, 0), (None, 0), (9005, 70)]), ("near_dedup", [(9005, 70)])],
)
def test_deduplication_stages_handle_unfiltered_edge_cases(
    spark, tiny_dir, name, dropped
):
    docs_df = documents(spark, make_edge_case_texts())
    output_rows = to_multiset(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, tiny_dir)
    )
    assert output_rows <= to_multiset(docs_df)
    assert to_multiset(
        (row[0], len(split_words(row[1])))
        for row in (to_multiset(docs_df) - output_rows).elements()
    ) == to_multiset(dropped)


def test_mix_and_tokenizer_stages_handle_unfiltered_edge_cases(spark, tiny_dir):
    docs_df = documents(spark, make_edge_case_texts())
    stages = dict(corpus_pipeline.STAGES)
    assert (
        to_multiset(docs_df)
        <= to_multiset(stages["mix"](spark, docs_df, tiny_dir))
        <= to_multiset(docs_df) + to_multiset(docs_df)
    )
    has_tokens_df = stages["tokenise"](spark, docs_df, tiny_dir).selectExpr(
        "doc_id", "size(token_ids) > 1"
    )
    assert to_multiset(has_tokens_df) == to_multiset(
        (doc_id, bool(text)) for doc_id, text in make_edge_case_texts()
    )


def test_pipeline_handles_empty_corpus(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
    ]
