from __future__ import annotations

from contextlib import ExitStack
from contextvars import copy_context

from pyspark.sql import functions as F

from seriesmill.llm.frames import document_key, select_kept_rows, workspace
from tests.llm.corpus import to_multiset, documents, make_edge_case_texts

KEY_COLUMNS = ("doc_id", "text")


def filter_docs(docs_df, condition):
    return select_kept_rows(
        docs_df,
        document_key(*KEY_COLUMNS),
        docs_df.select(document_key(*KEY_COLUMNS), F.expr(condition).alias("kept")),
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_deduplicates_rows_with_skewed_keys(spark, capsys):
    rows = [
        *make_edge_case_texts(),
        *[(1, "stays")] * 200,
        *[(2, "goes")] * 50,
        *[(None, None)] * 50,
    ]
    docs_df = documents(spark, rows)
    filtered_df = filter_docs(docs_df, "NOT (doc_id <=> 2)")
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df.select(*KEY_COLUMNS)
    ) == to_multiset(set(rows) - {(2, "goes")})
    # Each task deduplicates its own partition before the shuffle.
    assert "row_number(), 1, Partial" in get_query_plan(filtered_df, capsys)


def test_dropping_few_rows_does_not_shuffle_text(spark, capsys):
    filtered_df = filter_docs(
        documents(spark, [(n, f"text {n}") for n in range(20)]), "doc_id > 2"
    )
    assert "hashpartitioning" not in get_query_plan(filtered_df, capsys)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(3, 20))


def test_overlapping_workspaces_restore_original_config(spark):
    config_key = "spark.sql.parquet.compression.codec"
    original_codec = spark.conf.get(config_key)
    first_stack = ExitStack()
    second_stack = ExitStack()
    contexts = [copy_context(), copy_context()]
    for context, stack, codec in zip(
        contexts, (first_stack, second_stack), ("gzip", "lz4")
    ):
        context.run(stack.enter_context, workspace(spark, {config_key: codec}))
    contexts[0].run(first_stack.close)
    assert spark.conf.get(config_key) == "lz4"
    contexts[1].run(second_stack.close)
    assert spark.conf.get(config_key) == original_codec
