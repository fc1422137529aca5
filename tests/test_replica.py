"""Tests that replica sync copies only new or changed rows, atomically and exactly once."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest

from seriesmill.plans.replica import sync_replica
from seriesmill.sources.schemas import (
    SERIES_METADATA,
    SERIES_VALUES,
    STORE_TABLES,
    UPDATE_LOG,
)
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import Changes
from tests.support.faults import InjectedFailure, stop_at_call
from tests.support.portal import stored_series
from tests.support.tables import (
    NOW,
    ago,
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

DAYS = [date(2020, 1, day) for day in range(1, 7)]
INITIAL_ROWS = {
    SERIES_METADATA: [stored_series("A"), stored_series("B", "Weekly")],
    SERIES_VALUES: [
        *zip("AAAAA", DAYS, [1.0, None, math.nan, 0.0, 5.0]),
        ("B", DAYS[0], 1.0),
    ],
    UPDATE_LOG: [(1, ago(days=2), "A", "UPDATE", "SUCCESS")],
}
NIGHTLY_CHANGES = {
    SERIES_METADATA: [stored_series("A"), stored_series("B", "Weekly", "2024-01-30")],
    SERIES_VALUES: [
        ("A", day, value)
        for day, value in zip(DAYS, [1.0, None, math.nan, -0.0, None, 6.0])
    ],
    UPDATE_LOG: [
        (2, NOW, "A", "UPDATE", "SUCCESS"),
        (3, NOW, "SYSTEM", "DAILY_UPDATE", "SUCCESS"),
    ],
}
EXPECTED_SYNC_SUMMARY = [
    ("A", False, 1, 1, 1, 6),
    ("B", True, 0, 0, 0, 1),
    ("SYSTEM", False, 0, 0, 1, 0),
]


def change(store: Store, rows_by_table: dict) -> Store:
    upserts = {
        table: create_df(store.spark, table, rows)
        for table, rows in rows_by_table.items()
    }
    store.apply_once(f"change {store.version}", lambda: Changes(upserts))
    return store


def assert_stores_equal(replica: Store, store: Store) -> None:
    for table in STORE_TABLES:
        assert_same_rows(replica.read(table), store.read(table))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store_dir = write_tables(
        tmp_path / "store", **{table.name: rows for table, rows in INITIAL_ROWS.items()}
    )
    return change(Store(spark, store_dir), NIGHTLY_CHANGES)


@pytest.fixture
def replica(spark, tmp_path) -> Store:
    for table, partition_col in zip(STORE_TABLES, ("frequency", "series_id", "status")):
        create_df(spark, table, INITIAL_ROWS[table]).write.partitionBy(
            partition_col
        ).parquet(table.path_in(str(tmp_path / "replica")))
    return Store(spark, str(tmp_path / "replica"))


def test_interrupted_sync_is_atomic_and_retries_copy_each_changed_row_once(
    spark, store, replica
):
    with stop_at_call(Store, "_publish"), pytest.raises(InjectedFailure):
        sync_replica(store, replica, NOW)
    assert [replica.read(table).count() for table in STORE_TABLES] == [2, 6, 1]
    with stop_at_call(Store, "_publish", afterwards=True), pytest.raises(
        InjectedFailure
    ):
        sync_replica(store, replica, NOW)
    assert (
        collect_sorted_tuples(sync_replica(store, replica, NOW))
        == EXPECTED_SYNC_SUMMARY
    )
    assert_stores_equal(replica, store)
    assert [
        spark.read.parquet(replica.paths(table)[-1]).count() for table in STORE_TABLES
    ] == [1, 2, 2]
    assert sync_replica(store, replica, ago(hours=-1)).isEmpty()


def test_incremental_sync_reads_only_files_written_since_last_sync(store, replica):
    sync_replica(store, replica, NOW)
    change(store, {SERIES_VALUES: [("B", DAYS[0], 2.0)]})
    change(store, {SERIES_VALUES: [("B", DAYS[0], 3.0), ("C", DAYS[0], 4.0)]})
    # Corrupt the store's older files so the sync fails if it reads them.
    for path in Path(store.location.removeprefix("file:")).glob("*.parquet/*.parquet"):
        path.write_text("no Parquet")
    assert collect_sorted_tuples(sync_replica(store, replica, NOW)) == [
        ("B", False, 0, 1, 0, 1),
        ("C", False, 1, 0, 0, 1),
    ]
    assert collect_sorted_tuples(
        replica.values().filter("series_id > 'A'"), "value"
    ) == [(3.0,), (4.0,)]


def test_new_replica_gets_full_load_then_only_changes_after_compaction(
    spark, store, tmp_path
):
    replica = Store(spark, str(tmp_path / "new")).create()
    assert collect_sorted_tuples(sync_replica(store, replica, NOW))[0] == (
        "A",
        True,
        6,
        0,
        2,
        6,
    )
    assert replica.parts(SERIES_VALUES).revised().is_bucketed
    change(store, {SERIES_METADATA: [stored_series("C")]}).compact()
    assert collect_sorted_tuples(sync_replica(store, replica, NOW)) == [
        ("C", True, 0, 0, 0, 0)
    ]
    assert_stores_equal(replica, store)


def test_sync_rejects_replica_with_diverged_log(store, replica):
    change(replica, {UPDATE_LOG: [(2, NOW, "B", "RETRY", "ERROR")]})
    with pytest.raises(ValueError, match="1 log entries"):
        sync_replica(store, replica, NOW)
    assert replica.version == 1
