"""Tests that compaction limits a store's folder count at a bounded cost without affecting readers or replicas."""

from __future__ import annotations

from datetime import date
from itertools import count
from pathlib import Path

import pytest

from seriesmill.plans import monitor
from seriesmill.plans.replica import sync_replica
from seriesmill.sources import files, parts
from seriesmill.sources.landing import Landing
from seriesmill.sources.parts import TableParts
from seriesmill.sources.schemas import SERIES_VALUES, STORE_TABLES, UPDATE_LOG
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import Changes
from tests.support.tables import (
    NOW,
    ago,
    create_df,
    get_query_plan,
    collect_sorted_tuples,
)

DAY = date(2020, 1, 1)
LOG_IDS = count(10_000)


def night(store: Store, **values_by_series: float) -> None:
    """Simulate a nightly run that upserts one value per given series and appends a log entry."""
    version = store.version
    rows_by_table = {
        SERIES_VALUES: [
            (series_id, DAY, value) for series_id, value in values_by_series.items()
        ],
        UPDATE_LOG: [(next(LOG_IDS), ago(days=9 - version), "A", "UPDATE", "SUCCESS")],
    }
    merge_dfs = {
        table: create_df(store.spark, table, rows)
        for table, rows in rows_by_table.items()
    }
    store.apply_once(f"night {version}", lambda: Changes(merge_dfs))


def get_revised_values(store: Store) -> list[tuple]:
    return collect_sorted_tuples(
        store.values().filter("series_id NOT LIKE 'old%'"), "series_id", "value"
    )


@pytest.fixture(scope="module")
def revised(spark, tmp_path_factory) -> Store:
    """Return a store with a large initial load followed by two small nightly revisions."""
    store = Store(spark, str(tmp_path_factory.mktemp("revised"))).create()
    base_df = spark.range(5000)
    base_df = base_df.selectExpr("*", "concat('old', md5(string(id))) AS series_id")
    initial_dfs = {
        SERIES_VALUES: base_df.selectExpr(
            "series_id", f"date '{DAY}' AS date", "sin(id) AS value"
        ),
        UPDATE_LOG: base_df.selectExpr(
            "*",
            f"timestamp_ntz '{DAY}' AS timestamp",
            "'UPDATE' AS action",
            "'SUCCESS' AS status",
            "'' AS message",
        ),
    }
    store.apply_once("load", lambda: Changes(replace=initial_dfs))
    night(store, A=1.0, B=1.0)
    night(store, A=2.0)
    return store


@pytest.fixture
def store(revised, tmp_path, monkeypatch) -> Store:
    monkeypatch.setattr(parts, "_FOLDERS_TO_FOLD", 2)
    return revised.branch(str(tmp_path / "store"))


def test_branch_writes_override_inherited_revisions(store, revised):
    night(store, A=3.0)
    assert get_revised_values(store) == [("A", 3.0), ("B", 1.0)]
    assert get_revised_values(revised) == [("A", 2.0), ("B", 1.0)]


def test_maintain_compacts_small_revisions_without_rewriting_base(
    spark, store, revised
):
    store.maintain()
    store.maintain()
    assert store.version == 2 and store.last_change == 1
    for table in (SERIES_VALUES, UPDATE_LOG):
        base_path, compacted_path = store.paths(table)
        assert (
            base_path == revised.paths(table)[0]
            and spark.read.parquet(compacted_path).count() == 2
        )
        assert collect_sorted_tuples(store.read(table)) == collect_sorted_tuples(
            revised.read(table)
        )
        assert "Exchange" not in get_query_plan(store.read(table))


def test_compaction_bounds_folder_count_and_write_amplification(monkeypatch):
    monkeypatch.setattr(files, "size_of", lambda spark, size: size)
    folder_sizes, bytes_rewritten = [1_000_000], 0
    for _ in range(1000):
        folder_sizes.append(1)
        if num_to_compact := TableParts(
            None, SERIES_VALUES, folders=tuple(folder_sizes)
        ).worth_folding():
            folder_sizes[-num_to_compact:] = [sum(folder_sizes[-num_to_compact:])]
            bytes_rewritten += folder_sizes[-1]
        assert len(folder_sizes) <= 9
    assert folder_sizes[0] == 1_000_000 and bytes_rewritten < 10 * 1000
    assert TableParts(None, SERIES_VALUES, folders=(16, *[1] * 8)).worth_folding() == 9


def test_externally_written_table_is_bucketed_when_revisions_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    create_df(spark, SERIES_VALUES, [("A", DAY, 0.0), ("C", DAY, 0.0)]).write.parquet(
        SERIES_VALUES.path_in(store.location)
    )
    night(store.create(), A=1.0)
    store.maintain()
    assert store.version == 1
    monkeypatch.setattr(parts, "_BROADCAST_BYTES", 100)
    store.maintain()
    assert store.parts(SERIES_VALUES).revised().is_bucketed and get_revised_values(
        store
    ) == [("A", 1.0), ("C", 0.0)]


def test_written_since_tracks_changes_across_compactions_until_folders_expire(
    store, monkeypatch
):
    night(store, A=3.0, C=3.0)
    expired_path = store.paths(SERIES_VALUES)[-1]
    store.maintain()
    night(store, A=4.0)
    store.compact()
    assert collect_sorted_tuples(
        store.written_since(SERIES_VALUES, 1), "series_id", "value"
    ) == [("A", 4.0), ("C", 3.0)]
    assert collect_sorted_tuples(store.written_since(UPDATE_LOG, 1), "timestamp") == [
        (ago(days=8),),
        (ago(days=6),),
    ]
    assert store.written_since(SERIES_VALUES, store.last_change).isEmpty()

    original_has_entries = files.has_entries
    monkeypatch.setattr(
        files,
        "has_entries",
        lambda spark, path: path != expired_path and original_has_entries(spark, path),
    )
    assert store.written_since(SERIES_VALUES, 1).count() == 5003


def test_written_since_excludes_rows_removed_by_table_overwrite(spark, store):
    night(store, C=3.0)
    store.maintain(SERIES_VALUES)
    store.apply_once(
        "anew",
        lambda: Changes(
            replace={SERIES_VALUES: create_df(spark, SERIES_VALUES, [("D", DAY, 5.0)])}
        ),
    )
    assert collect_sorted_tuples(store.written_since(SERIES_VALUES, 1)) == [
        ("D", DAY, 5.0)
    ]


def test_replica_retains_synced_version_after_compaction(spark, store, tmp_path):
    replica = Store(spark, str(tmp_path / "replica")).create()
    sync_replica(store, replica, NOW)
    replica.compact()
    assert replica.version == 2 and replica.note == {store.location: 1}
    night(store, B=7.0)
    store.compact()
    assert collect_sorted_tuples(
        sync_replica(store, replica, NOW), "series_id", "values_revised"
    ) == [("A", 0), ("B", 1)]
    assert (
        get_revised_values(replica)
        == get_revised_values(store)
        == [("A", 2.0), ("B", 7.0)]
    )


def test_nightly_cycle_ends_with_compaction_and_is_idempotent(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "_BROADCAST_BYTES", 100)
    store = Store(spark, tiny_dir).branch(str(tmp_path / "store"))
    output_dir = tmp_path / "monitor"

    def run_cycle() -> tuple[list, int, set[Path]]:
        counts_df = monitor.nightly_cycle(
            store, Landing(spark, tiny_dir), str(output_dir), NOW, threshold=1
        )
        return (
            collect_sorted_tuples(counts_df),
            store.version,
            set(output_dir.rglob("*")),
        )

    assert run_cycle() == run_cycle()
    assert (
        store.last_change == store.version - 1 and len(store.paths(SERIES_VALUES)) == 1
    )
    assert not any(
        "Exchange" in get_query_plan(store.read(table)) for table in STORE_TABLES
    )
