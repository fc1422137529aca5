"""Tests for change detection between downloads and the store. Malformed payloads and edge-case rows are synthetic."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from seriesmill.operators.changes import detect_value_changes
from seriesmill.sources.schemas import SERIES_PAYLOADS, SERIES_VALUES
from tests.support.tables import NOW, ago, create_df, collect_sorted_tuples


def day(day_no: int) -> date:
    return date(2020, 1, 1) + timedelta(day_no - 1)


def make_payload(*observations: tuple) -> str:
    return "DATE,V\n" + "".join(
        f"{day(day_no)},{value}\n" for day_no, value in observations
    )


def collect_value_changes(
    spark, stored_rows: list[tuple], fetches: list[tuple]
) -> list[tuple]:
    return collect_sorted_tuples(
        detect_value_changes(
            create_df(spark, SERIES_VALUES, stored_rows),
            create_df(spark, SERIES_PAYLOADS, fetches),
        )
    )


def test_compares_last_valid_line_per_date_with_stored_value(spark):
    stored_rows = [
        ("A", day(day_no), value)
        for day_no, value in enumerate([1.0, 2.0, None, None, 5.0, -0.0, 7.0, None], 1)
    ]
    payload = make_payload(
        (1, 9),
        (2, 2),
        (3, "NA"),
        (4, 4),
        (5, ""),
        (6, 0),
        (7, "x"),
        (9, "NA"),
        (1, 1),
        (2, 1),
        (1, "x"),
    )
    assert collect_value_changes(spark, stored_rows, [(1, "A", NOW, payload)]) == [
        ("A", day(2), "revised", 2.0, 1.0),
        ("A", day(4), "revised", None, 4.0),
        ("A", day(5), "revised", 5.0, None),
        ("A", day(7), "withdrawn", 7.0, None),
        ("A", day(8), "withdrawn", None, None),
        ("A", day(9), "added", None, None),
    ]


def test_withdraws_dates_only_when_latest_payload_is_parseable(spark):
    stored_rows = [
        (series_id, day(1), 1.0)
        for series_id in ("failed", "header", "invalid", "unfetched")
    ]
    fetches = [
        (1, "failed", ago(days=1), make_payload((2, 2))),
        (2, "failed", NOW, None),
        (3, "header", NOW, make_payload()),
        (4, "invalid", NOW, make_payload((1, "x"))),
    ]
    assert collect_value_changes(spark, stored_rows, fetches) == [
        ("invalid", day(1), "withdrawn", 1.0, None)
    ]


def test_deduplicates_rows_and_keeps_max_stored_value(spark):
    stored_rows = [("A", day(1), value) for value in (1.0, math.inf, None, 1.0)] + [
        ("A", day(2), 2.0)
    ] * 2
    fetches = [(1, "A", NOW, make_payload((1, 1), (2, 2), (3, 3)))] * 2
    assert collect_value_changes(spark, stored_rows, fetches) == [
        ("A", day(1), "revised", math.inf, 1.0),
        ("A", day(3), "added", None, 3.0),
    ]


def test_null_join_keys_never_match(spark):
    stored_rows = [
        (None, day(1), 1.0),
        (None, day(2), 2.0),
        ("", day(1), 1.0),
        ("", None, 3.0),
    ]
    fetches = [
        (1, None, NOW, make_payload((1, 5), (1, 1), (3, "x"))),
        (2, "", NOW, make_payload((1, 1))),
    ]
    assert collect_value_changes(spark, stored_rows, fetches) == [
        (None, day(1), "added", None, 1.0),
        ("", None, "withdrawn", 3.0, None),
    ]


def test_handles_empty_store_or_no_fetches(spark):
    assert collect_value_changes(spark, [], [(1, "A", NOW, make_payload((1, 1)))]) == [
        ("A", day(1), "added", None, 1.0)
    ]
    assert collect_value_changes(spark, [("A", day(1), 1.0)], []) == []


def test_skewed_series_is_spread_across_partitions(spark):
    days = range(1, 3001)
    stored_rows = [("hot", day(day_no), 1.0) for day_no in days] + [
        ("hot", None, 1.0),
        ("A", day(1), 1.0),
    ]
    payload = make_payload(
        *[(day_no + 1, value) for value in (1, 2) for day_no in days]
    )
    fetches = [(1, "hot", NOW, payload), (2, "A", NOW, make_payload((1, 1), (2, 2)))]
    changes_df = detect_value_changes(
        create_df(spark, SERIES_VALUES, stored_rows),
        create_df(spark, SERIES_PAYLOADS, fetches),
    )
    assert collect_sorted_tuples(changes_df) == [
        ("A", day(2), "added", None, 2.0),
        ("hot", None, "withdrawn", 1.0, None),
        ("hot", day(1), "withdrawn", 1.0, None),
        *[("hot", day(day_no), "revised", 1.0, 2.0) for day_no in days[1:]],
        ("hot", day(3001), "added", None, 2.0),
    ]
    assert (
        changes_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(days) / 3
    )
