"""Tests that store commits are atomic, applied exactly once and preserve existing data."""

from __future__ import annotations

import math
import random
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seriesmill.plans import ingest
from seriesmill.plans.inspection import check_integrity
from seriesmill.sources import files, scratch
from seriesmill.sources.schemas import (
    INCOMING_POINTS,
    INCOMING_SERIES,
    REJECTED_DELIVERIES,
    REJECTED_POINTS,
    SERIES_METADATA,
    SERIES_VALUES,
    STORE_TABLES,
)
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import Changes, VersionedTables
from tests.support.faults import InjectedFailure, stop_at_call
from tests.support.portal import stored_series
from tests.support.tables import (
    NOW,
    ago,
    create_arrow_table,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

JAN, FEB, MAR = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store_dir = write_tables(
        tmp_path / "store",
        series_metadata=[
            stored_series("A", notes="old note"),
            stored_series("B", notes="kept"),
        ],
        series_values=[("A", JAN, 1.0), ("A", FEB, 2.0), ("B", JAN, 3.0)],
        update_log=[(50, ago(days=9), "A", "UPDATE", "SUCCESS", "Stored 2 points")],
    )
    return Store(spark, store_dir)


@pytest.fixture
def deliveries(spark):
    rows = [
        (1, "A", ago(days=1), "late title"),
        (2, "A", ago(days=2), "early"),
        (3, "", NOW),
    ]
    return create_df(spark, INCOMING_SERIES, rows)


@pytest.fixture
def points(spark):
    rows = [
        (2, 1, "A", ago(days=2), "2020-02-01", 9.0),
        (1, 1, "A", ago(days=1), "2020-02-01", None),
        (1, 2, "A", ago(days=1), "2020-03-01", 4.0),
        (1, 66, "A", ago(days=1), "2020-03-01", 5.0),
        (1, 66, "A", ago(days=1), "2020-03-01", 5.0),
        (1, -1, "A", ago(days=1), "2020-3-1", 6.0),
        (1, 63, "A", ago(days=1), "2020-01-01", math.inf),
        (3, 1, "", NOW, "2020-01-01", 7.0),
    ]
    return create_df(spark, INCOMING_POINTS, rows)


def contents(store: Store) -> list[list[tuple]]:
    return [collect_sorted_tuples(store.read(table)) for table in STORE_TABLES]


def test_create_writes_empty_tables_with_expected_schemas(spark, tmp_path):
    Store(spark, str(tmp_path)).create()
    for table in STORE_TABLES:
        table_df = spark.read.parquet(table.path_in(str(tmp_path)))
        assert table_df.dtypes == list(table.types.items()) and table_df.isEmpty()


def test_create_is_noop_and_load_fails_on_populated_store(store):
    before = contents(store)
    with pytest.raises(ValueError, match="already holds rows"):
        store.create().load(store.metadata(), store.values(), store.log())
    assert contents(store) == before


def test_store_deliveries_replaces_upserts_quarantines_and_logs(
    store, deliveries, points
):
    outcomes_df = ingest.store_deliveries(store, deliveries, points, NOW)
    assert collect_sorted_tuples(outcomes_df) == [
        (1, "A", "stored", 3, 2, 3),
        (2, "A", "stored", 1, 0, 3),
        (3, "", "rejected", 0, 1, 0),
    ]
    assert collect_sorted_tuples(store.values()) == [
        ("A", JAN, 1.0),
        ("A", FEB, None),
        ("A", MAR, 5.0),
        ("B", JAN, 3.0),
    ]
    metadata_rows = collect_sorted_tuples(
        store.metadata(), "series_id", "title", "frequency", "notes", "last_checked"
    )
    assert metadata_rows == [
        ("A", "late title", None, None, "2024-01-30T12:00:00"),
        ("B", None, "Daily", "kept", "2024-01-01"),
    ]
    assert collect_sorted_tuples(store.read(REJECTED_POINTS), "reason") == [
        ("bad_date",),
        ("bad_value",),
        ("no_series_id",),
    ]
    assert collect_sorted_tuples(
        store.read(REJECTED_DELIVERIES), "delivery_id", "reason"
    ) == [(3, "no_series_id")]
    log_rows = collect_sorted_tuples(
        store.log().filter("id > 50"), "timestamp", "action", "status", "message"
    )
    assert log_rows == [
        (NOW, "UPDATE", "SUCCESS", "Stored 1 points"),
        (NOW, "UPDATE", "SUCCESS", "Stored 3 points"),
    ]


@pytest.mark.parametrize("is_bucketed", [False, True])
def test_revision_preserves_unchanged_rows(spark, store, is_bucketed):
    if is_bucketed:
        store.compact()
    changed = [("A", FEB, None), ("A", MAR, 5.0)]
    unchanged = [("A", JAN, 1.0), ("B", JAN, 3.0)]
    store.apply_once(
        "revise",
        lambda: Changes(
            {SERIES_VALUES: create_df(spark, SERIES_VALUES, [*changed, unchanged[0]])}
        ),
    )
    assert collect_sorted_tuples(store.values()) == [
        unchanged[0],
        *changed,
        unchanged[1],
    ]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(store.paths(SERIES_VALUES)[-1]), *SERIES_VALUES.columns
        )
        == changed
    )


def test_failed_write_leaves_data_unchanged_and_logs_error(store, deliveries, points):
    before = contents(store)
    error_message = (
        f"{'a long story, ' * 60}and then a disk made up for the test is full"
    )
    failing_df = deliveries.withColumn(
        "title", F.raise_error(F.lit(error_message)).cast("string")
    )
    with pytest.raises(Exception, match="is full"):
        ingest.store_deliveries(store, failing_df, points, NOW)
    assert contents(store)[:2] == before[:2]
    ((series_id, status, message),) = collect_sorted_tuples(
        store.log().filter("id > 50"), "series_id", "status", "message"
    )
    assert (series_id, status) == ("SYSTEM", "ERROR") and error_message in message


@pytest.mark.parametrize("committed", [False, True])
def test_restart_does_not_lose_or_duplicate_rows(
    store, deliveries, points, tmp_path, committed
):
    baseline_store = store.branch(str(tmp_path / "undisturbed"))
    expected = collect_sorted_tuples(
        ingest.store_deliveries(baseline_store, deliveries, points, NOW)
    )
    crash = stop_at_call(Store, "_publish", afterwards=committed)
    with crash, stop_at_call(Store, "_log_failure"), pytest.raises(InjectedFailure):
        ingest.store_deliveries(store, deliveries, points, NOW)
    reopened_store = Store(store.spark, store.location)
    assert (
        collect_sorted_tuples(
            ingest.store_deliveries(reopened_store, deliveries, points, NOW)
        )
        == expected
    )
    assert contents(reopened_store) == contents(baseline_store)


def test_distinct_inputs_with_same_run_time_are_each_stored_once(spark, store):
    for index, series_id in enumerate("ACA"):
        delivery_df = create_df(
            spark, INCOMING_SERIES, [(index % 2, series_id, NOW, "title")]
        )
        point_df = create_df(
            spark, INCOMING_POINTS, [(index % 2, 1, series_id, NOW, "2020-03-01", 8.0)]
        )
        assert collect_sorted_tuples(
            ingest.store_deliveries(store, delivery_df, point_df, NOW), "series_id"
        ) == [(series_id,)]
    assert collect_sorted_tuples(store.values().filter("value = 8"), "series_id") == [
        ("A",),
        ("C",),
    ]
    assert collect_sorted_tuples(store.log().filter("id > 50"), "series_id") == [
        ("A",),
        ("C",),
    ]


def test_append_preserves_existing_rows_and_is_idempotent(store, points):
    assert collect_sorted_tuples(
        ingest.append_new_values(store, points, ago(hours=1))
    ) == [("A", MAR, 5.0)]
    assert ingest.append_new_values(store, points, NOW).isEmpty()
    assert collect_sorted_tuples(store.values()) == [
        ("A", JAN, 1.0),
        ("A", FEB, 2.0),
        ("A", MAR, 5.0),
        ("B", JAN, 3.0),
    ]


def test_upsert_updates_changed_values_including_null_and_negative_zero(
    spark, tmp_path
):
    days = [date(2020, 1, day) for day in range(1, 8)]
    stored_values = [1.0, None, 0.0, 0.0, None, 2.0]
    incoming_values = [1.0, None, 0.0, -0.0, 0.0, None, 3.0]
    stored_rows = [("A", day, value) for day, value in zip(days, stored_values)]
    store = Store(spark, write_tables(tmp_path, series_values=stored_rows)).create()
    incoming_rows = [
        (1, day.day, "A", NOW, day.isoformat(), value)
        for day, value in zip(days, incoming_values)
    ]
    ingest.upsert_values(store, create_df(spark, INCOMING_POINTS, incoming_rows), NOW)
    assert repr([value for *_, value in collect_sorted_tuples(store.values())]) == repr(
        incoming_values
    )


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path / "with space, 'quotes' and 100%"))

    def upsert_and_get_delta(*rows) -> list[tuple]:
        parts_before = tables.parts(SERIES_VALUES)
        tables.apply_once(
            f"run {tables.version}",
            lambda: Changes({SERIES_VALUES: create_df(spark, SERIES_VALUES, rows)}),
        )
        return collect_sorted_tuples(
            tables.parts(SERIES_VALUES).since(parts_before).rows()
        )

    assert upsert_and_get_delta(("A", JAN, 1.0), ("A", FEB, None)) == [
        ("A", JAN, 1.0),
        ("A", FEB, None),
    ]
    assert upsert_and_get_delta(("A", JAN, 1.0), ("B", JAN, 2.0), ("B", FEB, 3.0)) == [
        ("B", JAN, 2.0),
        ("B", FEB, 3.0),
    ]
    assert upsert_and_get_delta(("A", FEB, None), ("B", JAN, 2.0)) == []
    assert upsert_and_get_delta(("A", JAN, 1.0), ("B", JAN, 4.0)) == [("B", JAN, 4.0)]
    assert [row[2] for row in collect_sorted_tuples(tables.read(SERIES_VALUES))] == [
        1.0,
        None,
        4.0,
        3.0,
    ]
    assert upsert_and_get_delta(("A", JAN, 9.0)) + upsert_and_get_delta(
        ("A", JAN, 1.0)
    ) == [("A", JAN, 9.0), ("A", JAN, 1.0)]


def test_writing_to_branch_does_not_modify_source_store(store, points, tmp_path):
    files_before = set((tmp_path / "store").rglob("*"))
    ingest.upsert_values(store.branch(str(tmp_path / "branch")), points, NOW)
    assert set((tmp_path / "store").rglob("*")) == files_before


def test_read_after_many_merges_returns_latest_rows_without_shuffle(
    spark, tmp_path, capsys
):
    rng = random.Random(8)
    tables = VersionedTables(spark, str(tmp_path))
    expected = {}
    for run in range(1, 12):
        rows = [
            (series_id, JAN, float(run)) for series_id in rng.sample("ABCDEFGHIJKL", 3)
        ]
        changes = Changes({SERIES_VALUES: create_df(spark, SERIES_VALUES, rows)})
        tables.apply_once(f"run {run}", lambda changes=changes: changes)
        expected |= {row[0]: row for row in rows}
    assert collect_sorted_tuples(tables.read(SERIES_VALUES)) == sorted(
        expected.values()
    )
    tables.read(SERIES_VALUES).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("FileScan") == 3


def test_compacting_and_copying_store_preserves_rows(
    store, deliveries, points, tmp_path
):
    ingest.store_deliveries(store, deliveries, points, NOW)
    before = contents(store)
    store.compact()
    copied_store = Store(
        store.spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    )
    assert contents(copied_store) == before
    assert all(len(copied_store.paths(table)) == 1 for table in STORE_TABLES)
    assert [path.split("/")[-2] for path in copied_store.unused_folders()] == [
        table.name for table in STORE_TABLES
    ]
    assert all("/copy/" in path for path in copied_store.values().inputFiles())


def test_concurrent_writer_fails_on_commit_conflict(store, points):
    def build_conflicting_changes() -> Changes:
        ingest.upsert_values(Store(store.spark, store.location), points, NOW)
        return Changes(replace={SERIES_VALUES: SERIES_VALUES.empty(store.spark)})

    with pytest.raises(FileExistsError):
        store.apply_once("slow", build_conflicting_changes)
    assert store.values().count() == 4


def test_valid_store_passes_integrity_check(store):
    assert collect_sorted_tuples(check_integrity(store)) == [([], True, 2, 3)]


def test_missing_revision_fails_integrity_check_and_raises_on_read(store, points):
    ingest.upsert_values(store, points, NOW)
    files.move(
        store.spark, store.paths(SERIES_VALUES)[-1], f"{store.location}/elsewhere"
    )
    assert collect_sorted_tuples(check_integrity(store)) == [
        (["missing table series_values"], False, 2, 0)
    ]
    with pytest.raises(FileNotFoundError):
        store.values()


def test_missing_tables_and_columns_are_reported_in_order(spark, tmp_path):
    metadata = create_arrow_table(SERIES_METADATA, [("A",)]).drop_columns(
        ["units", "notes"]
    )
    pq.write_table(
        metadata.rename_columns({"title": "Title"}),
        SERIES_METADATA.path_in(str(tmp_path)),
    )
    (tmp_path / "update_log.parquet").mkdir()
    column_issues = [
        "missing column series_metadata.title",
        "missing column series_metadata.units",
    ]
    expected_issues = [
        *column_issues,
        "missing table series_values",
        "missing table update_log",
    ]
    assert collect_sorted_tuples(check_integrity(Store(spark, str(tmp_path)))) == [
        (expected_issues, False, 1, 0)
    ]


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in scratch.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_run_cleans_up_only_its_own_scratch_tables(spark, store):
    existing_df = scratch.materialize(spark.range(3), "earlier")
    run_scratch_dfs = []

    def build_changes() -> Changes:
        run_scratch_dfs.append(scratch.materialize(existing_df, "own"))
        return Changes(receipt=run_scratch_dfs[0])

    assert store.apply_once("run", build_changes).count() == existing_df.count() == 3
    assert not any(
        files.exists(spark, path) for path in run_scratch_dfs[0].inputFiles()
    )
