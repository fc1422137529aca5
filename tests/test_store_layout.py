"""Tests for the store layout: incremental writes, bucketing, daily partitions and externally partitioned stores."""

from __future__ import annotations

import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seriesmill.functions.log import SUCCESS, UPDATE, entry
from seriesmill.plans.refresh import daily_refresh
from seriesmill.session import run_concurrently
from seriesmill.sources import bucketed
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import (
    SERIES_METADATA,
    SERIES_VALUES,
    STORE_TABLES,
    UPDATE_LOG,
)
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import Changes
from tests.support import plain_queries
from tests.support.portal import make_series_page, stored_series
from tests.support.tables import (
    HOT_SERIES,
    NOW,
    ago,
    assert_same_rows,
    create_df,
    get_query_plan,
    read_tables,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def refreshed(spark, small_dir, tmp_path_factory) -> Store:
    source_store = Store(spark, small_dir)
    store = Store(spark, str(tmp_path_factory.mktemp("loaded"))).create()
    store.load(
        source_store.metadata(), source_store.values(), source_store.recent_log(NOW, 20)
    )
    daily_refresh(store, Landing(spark, small_dir), NOW)
    return store


def test_daily_refresh_writes_only_changed_observations(spark, refreshed, small_dir):
    tables = read_tables(small_dir)
    expected = plain_queries.daily_refresh_values(tables)
    original_rows = {tuple(row.values()) for row in tables["series_values"]}
    assert_same_rows(refreshed.values(), expected)
    revision_df = spark.read.parquet(refreshed.paths(SERIES_VALUES)[1]).select(
        SERIES_VALUES.columns
    )
    assert_same_rows(
        revision_df,
        [row for row in expected if tuple(row.values()) not in original_rows],
    )


def test_reads_do_not_shuffle_with_default_session_config(spark, refreshed):
    store = Store(spark.newSession(), refreshed.location)
    assert not any(
        "Exchange" in get_query_plan(store.read(table)) for table in STORE_TABLES
    )


@pytest.mark.parametrize("named_series", [0, 1])
def test_upsert_shuffles_only_incoming_rows(
    spark, refreshed, monkeypatch, named_series
):
    monkeypatch.setattr(bucketed, "NAMED_SERIES", named_series)
    incoming_df = create_df(spark, SERIES_VALUES, [(HOT_SERIES, date(2030, 1, 1), 1.0)])
    changed_df = refreshed.parts(SERIES_VALUES).revised().differing(incoming_df)
    plan = get_query_plan(changed_df)
    assert (
        len(re.findall(r"\) Exchange", plan)) == 1 and plan.count("Bucketed: true") == 2
    )
    assert plan.count("SelectedBucketsCount: 1 out of") == 2 * named_series
    assert collect_sorted_tuples(changed_df, "is_new") == [(True,)]


def test_values_are_bucketed_by_series_and_sorted_by_year(refreshed):
    assert "SelectedBucketsCount: 1 out of" in get_query_plan(
        refreshed.values().filter(F.col("series_id") == HOT_SERIES)
    )
    base_dir = Path(refreshed.paths(SERIES_VALUES)[0].removeprefix("file:"))
    buckets = [pq.read_table(path) for path in base_dir.glob("*.parquet")]
    series_ids = [
        series_id
        for bucket in buckets
        for series_id in bucket["series_id"].unique().to_pylist()
    ]
    assert len(buckets) > 1 and len(series_ids) == len(set(series_ids))
    for bucket in buckets:
        years = [day.year for day in bucket["date"].to_pylist()]
        assert years == sorted(years)


def test_recent_log_prunes_partitions_after_ten_nightly_runs(
    spark, refreshed, tmp_path
):
    store = refreshed.branch(str(tmp_path))
    log_entry_df = spark.range(1).select(*entry(F.lit("A"), UPDATE, SUCCESS, "night"))
    for day_offset in range(1, 11):
        changes = Changes(
            {
                UPDATE_LOG: store.new_log_rows(
                    NOW + timedelta(days=day_offset), log_entry_df
                )
            }
        )
        store.apply_once(f"night {day_offset}", lambda changes=changes: changes)
    assert (
        store.log().count()
        == store.log().select("id").distinct().count()
        == refreshed.log().count() + 10
    )

    # Corrupt the older partitions so that the read fails unless they are pruned.
    for path in tmp_path.glob("tables/update_log/*/day=2024-02-0[1-7]/*.parquet"):
        path.write_text("no Parquet")
    recent_log_df = store.recent_log(NOW + timedelta(days=10), 1)
    assert collect_sorted_tuples(recent_log_df, "timestamp") == [
        (NOW + timedelta(days=day_offset),) for day_offset in (9, 10)
    ]
    plan = get_query_plan(recent_log_df)
    assert len(
        re.findall(r"PartitionFilters: .*day#\d+ >= 2024-02-08", plan)
    ) == plan.count("ReadSchema")


def test_partitioned_stores_match_unpartitioned_after_refreshes_and_compaction(
    spark, tmp_path
):
    days = [date(2020, month, 1) for month in (1, 2)]
    rows_by_table = {
        SERIES_METADATA: [
            stored_series(series_id, ("Daily", "Weekly")[series_id > "B"])
            for series_id in ("007", "B", "C", "D")
        ],
        SERIES_VALUES: [
            (series_id, day, 1.0)
            for series_id in ("007", "B", "C", "D")
            for day in days
        ],
        UPDATE_LOG: [
            (1, ago(days=3), "B", "UPDATE", "SUCCESS"),
            (2, ago(days=3), "C", "RETRY", "ERROR"),
        ],
    }
    fetches = [
        (fetch_id, series_id, ago(days=2))
        for fetch_id, series_id in enumerate(("007", "C"))
    ]
    landing_tables = dict(
        series_pages=[(*fetch, make_series_page()) for fetch in fetches],
        series_payloads=[
            (*fetch, "DATE,V\n2020-02-01,2\n2020-03-01,3") for fetch in fetches
        ],
    )
    landing = Landing(spark, write_tables(tmp_path / "landing", **landing_tables))

    def refresh_and_snapshot(store_name: str, *partition_specs: list[str]) -> list:
        store = Store(spark, str(tmp_path / store_name))
        snapshots = []
        for table, partition_columns in zip(STORE_TABLES, partition_specs):
            source_df = create_df(spark, table, rows_by_table[table]).coalesce(1)
            source_df.write.partitionBy(partition_columns).parquet(
                table.path_in(store.location)
            )
        daily_refresh(store, landing, ago(days=1), limit=1)
        daily_refresh(store, landing, NOW)
        for _ in range(2):
            snapshots.append(
                [
                    collect_sorted_tuples(store.read(table).drop("id"))
                    for table in STORE_TABLES
                ]
            )
            store.compact()
        return snapshots

    unpartitioned, by_series, by_date = run_concurrently(
        spark,
        lambda: refresh_and_snapshot("plain", [], [], []),
        lambda: refresh_and_snapshot(
            "by-series", ["frequency"], ["series_id"], ["status"]
        ),
        lambda: refresh_and_snapshot("by-date", ["series_id"], ["date"], ["action"]),
    )
    assert (
        unpartitioned == by_series == by_date
        and unpartitioned[0] == unpartitioned[1]
        and len(unpartitioned[0][1]) == 10
    )
