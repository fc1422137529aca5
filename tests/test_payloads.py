"""Tests for parsing downloaded payloads. Malformed payloads are synthetic."""

from __future__ import annotations

import random
from datetime import date

import pytest

from seriesmill.operators import payloads
from seriesmill.operators.downloads import extract_download_rejects, downloads
from seriesmill.plans.refresh import read_landed_fetches
from seriesmill.queries import all_queries
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import SERIES_PAYLOADS
from tests.support import plain_queries
from tests.support.portal import make_series_page
from tests.support.tables import (
    NOW,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

DAY = date(2020, 1, 1)


def parse(spark, payload: str | None) -> list[tuple]:
    lines_df = payloads.parse_lines(
        create_df(spark, SERIES_PAYLOADS, [(1, "A", NOW, payload)])
    )
    return collect_sorted_tuples(lines_df, "line_no", "date", "value", "reason")


def test_classifies_values_as_numeric_missing_or_invalid(spark):
    numeric = {
        "1.5": 1.5,
        "-2": -2.0,
        "1E3": 1000.0,
        ".5": 0.5,
        "+12.": 12.0,
        ' "7" ,x': 7.0,
    }
    missing = ["", "NA", "NaN", "#N/A N/A", '""', "  "]
    invalid = [
        ".",
        "abc",
        "1_000",
        "1d",
        "inf",
        "1e999",
        "0x1F",
        "Nan",
        "١٢",
        '"1,234.5"',
        '"1',
        "1 2",
    ]
    parsed = parse(
        spark,
        "DATE,V\n"
        + "\n".join(f"2020-01-01,{value}" for value in [*numeric, *missing, *invalid]),
    )
    assert [value for _, _, value, reason in parsed if not reason] == [
        *numeric.values(),
        *[None] * len(missing),
    ]
    assert [reason for *_, reason in parsed if reason] == ["bad_value"] * len(invalid)


def test_rejects_invalid_or_malformed_dates(spark):
    invalid_dates = [
        "2020",
        "2020-1-1",
        "2023-02-29",
        "0000-01-01",
        "2020-01-01 00:00:00",
        "01/02/2020",
        "",
    ]
    parsed = parse(spark, "DATE,V\n" + "".join(f"{text},1\n" for text in invalid_dates))
    assert [reason for *_, reason in parsed] == ["bad_date"] * len(invalid_dates)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, (0, None, None, "no_data")),
        ("DATE,V\n \n", (0, None, None, "no_data")),
        ('"DATE,V"\n2020-01-01,1', (0, None, None, "one_column")),
        ("\nDATE,V\r\n \r\n\r\n2020-01-01,1\r\n", (1, DAY, 1.0, None)),
        (
            "<html><body>x<pre class=a>DATE,V\n2020-01-01,1</pre>y</body>",
            (1, DAY, 1.0, None),
        ),
        (
            "<html><title>x</title><body>DATE,V\n2020-01-01,1</body>",
            (1, DAY, 1.0, None),
        ),
        (
            "<html><pre>DATE,V\n<b>2020-01-01</b>,&amp;quot;1&amp;quot;",
            (1, DAY, 1.0, None),
        ),
    ],
)
def test_strips_wrappers_and_rejects_unusable_payloads(spark, text, expected):
    assert parse(spark, text) == [expected]


@pytest.fixture(scope="module")
def random_downloads(tmp_path_factory):
    rng = random.Random(5)
    fragments = [
        "\n2020-01-01,",
        "\r\n2020-02-30,",
        '\n"2021-12-31" , ',
        "\n2019-06-01",
        "1",
        "2.5",
        "e3",
        "-",
        "NA",
    ] * 4
    fragments += [",", '"', " ", "\t", "\r", "\n"]
    fragments += [
        "<html>",
        "<pre",
        ">",
        "</pre>",
        "<body>",
        "</body>",
        "&lt;",
        "&amp;quot;",
    ]
    headers = rng.choices(["a,b", "a,b", ""], k=2000)
    raw_payloads = [
        header + "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        for header in headers
    ]
    fetches = [
        {"fetch_id": fetch_id, "series_id": f"S{fetch_id}", "fetched_at": NOW}
        for fetch_id in range(len(raw_payloads))
    ]
    tables = {
        "series_payloads": [
            {**fetch, "payload": payload}
            for fetch, payload in zip(fetches, raw_payloads)
        ],
        "series_pages": [{**fetch, "html": make_series_page()} for fetch in fetches],
    }
    return write_tables(tmp_path_factory.mktemp("downloads"), **tables), tables


def test_download_rejects_match_reference_implementation(spark, random_downloads):
    landing_dir, tables = random_downloads
    downloads_df = downloads(read_landed_fetches(Landing(spark, landing_dir)))
    assert_same_rows(
        extract_download_rejects(downloads_df), plain_queries.payload_rejects(tables)
    )
