from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from seriesmill.llm import queries
from seriesmill.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import to_multiset, documents, make_edge_case_texts, generate_text

ROWS = [
    *make_edge_case_texts(),
    *enumerate(
        ["a b", "a  b", "a\t\r\nb", "a \x0bb", " a b", "a b ", "A b", "a\u00a0b", "ab"],
        1,
    ),
    *[(n, f"{generate_text(0, 40)} {n % 30}") for n in range(100, 200)],
    *[(n, "one text in a third of the rows") for n in range(400, 330, -1)],
]


def find_duplicates_with_sql(docs_df):
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    return connection.sql(queries.read_query_sql("exact_duplicates")).fetchall()


def find_duplicates_with_python(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]


@pytest.mark.parametrize("ranges", [1, 16])
def test_edge_cases_long_common_prefixes_and_group_spanning_ranges(spark, ranges):
    docs_df = documents(spark, ROWS)
    assert (
        to_multiset(exact_duplicates(docs_df, ranges=ranges))
        == to_multiset(find_duplicates_with_sql(docs_df))
        == to_multiset(find_duplicates_with_python(ROWS))
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and to_multiset(
        deduplicated_df
    ) <= to_multiset(docs_df)
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,)
        for doc_id, _, _, is_kept, _ in find_duplicates_with_sql(docs_df)
        if is_kept
    )


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    assert to_multiset(queries.exact_duplicates(spark, small_dir)) == to_multiset(
        find_duplicates_with_sql(queries.table(spark, small_dir, "documents"))
    )
