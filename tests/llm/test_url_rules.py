from __future__ import annotations

import random
import re

import duckdb
import pytest

from seriesmill.llm import queries
from seriesmill.llm.url_rules import apply_url_rules
from tests.llm.corpus import to_multiset, create_df, with_conflicting_columns

# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.net/en/",
        "://",
        "://net",
        "http://NET/",
        "http://internet/",
        "http://example.net/EN/",
    ],
    *[
        "http://Example.NET/en/x?y=://org/fr/",
        "http://example.net?/en/",
        "http://example.net#/en/",
        "x://y://net/",
    ],
    *[
        "http://badexample.net/en/",
        "http://example.net:80/en/",
        "http://É.org/fr/\n🙂",
        "http://.net/",
        "http://net./",
    ],
    f"http://{'a.' * 50_000}example.com/de/{'b' * 100_000}",
]


def reference_url_decisions(pages, rules, default_action):
    for page_id, url in pages:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (len(domain + path_prefix), len(domain), action, domain + path_prefix)
            for domain, path_prefix, action in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, decision, rule = max(matching_rules, default=(default_action, None))
        yield page_id, host, path, rule, decision


def collect_url_decisions(spark, pages, rules, **options):
    urls_df = with_conflicting_columns(
        create_df(spark, pages, "page_id long, url string")
    )
    return to_multiset(
        apply_url_rules(
            urls_df,
            create_df(spark, rules, "host string, path string, action string"),
            **options,
        )
    )


def test_edge_case_urls_and_rules(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://net/"),
        (3, "://"),
        (3, "http://org/fr/"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("org", "/fr/x", None),
        ("internet", "/", "maybe"),
    ]
    rules = [
        *queries.URL_RULES,
        *queries.URL_RULES,
        *invalid_rules,
        ("Y:", None, "block"),
    ]
    expected = reference_url_decisions(
        pages, [*queries.URL_RULES, ("y:", "", "block")], "allow"
    )
    assert collect_url_decisions(spark, pages, rules) == to_multiset(expected)


@pytest.mark.parametrize("ranges", [1, 20])
def test_nested_rules_and_skewed_host_across_ranges(spark, ranges):
    rng = random.Random(ranges)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length):
        return "/" + "".join(rng.choices("x/", k=rng.randrange(max_length)))

    rules = [
        (generate_host(3), generate_path(4), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    pages = [
        (n, f"https://{generate_host(4) if n % 3 else 'a.b.a'}{generate_path(6)}")
        for n in range(1500)
    ]
    assert collect_url_decisions(
        spark, pages, rules, default="block", ranges=ranges
    ) == to_multiset(reference_url_decisions(pages, rules, "block"))


def test_empty_tables(spark):
    assert not collect_url_decisions(spark, [], queries.URL_RULES)
    assert collect_url_decisions(spark, [(1, "http://net/")], []) == to_multiset(
        [(1, "net", "/", None, "allow")]
    )


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/pages.parquet").create_view("pages")
    assert to_multiset(queries.url_verdicts(spark, small_dir)) == to_multiset(
        connection.sql(queries.read_query_sql("url_verdicts")).fetchall()
    )
