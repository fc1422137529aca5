"""Tests that streaming jobs produce the same tables regardless of batching, late data, duplicates or restarts."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from seriesmill.queries import read_query_sql
from seriesmill.sources import parts
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import (
    REJECTED_PAYLOADS,
    SERIES_CATALOGUE,
    SERIES_METADATA,
)
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import VersionedTables
from seriesmill.streaming import fetches, log
from tests.support import plain_queries
from tests.support.faults import stop_at_call
from tests.support.portal import make_series_page
from tests.support.tables import (
    NOW,
    ago,
    assert_same_rows,
    read_tables,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def tables(rough_dir):
    return read_tables(rough_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def disturbed(spark, tables, tmp_path):
    """Return a runner that feeds out-of-order rows to a job in three batches.

    The runner injects a failure before the second commit and after the third, restarting the job each time.
    """
    landing = Landing(spark, str(tmp_path / "landing"))

    def run_with_failures(job, *table_names: str):
        for batch_index in range(3):
            write_tables(
                landing.folder,
                **{name: tables[name][batch_index::3] for name in table_names},
            )
            if batch_index:
                crash = stop_at_call(
                    VersionedTables, "_publish", afterwards=batch_index == 2
                )
                with crash, pytest.raises(StreamingQueryException):
                    job(landing)
            result = job(landing)
        return result

    return run_with_failures


def test_error_windows_match_reference_and_alert_exactly_once(
    spark, disturbed, tables, output
):
    windows_df = disturbed(
        lambda landing: log.watch_error_windows(landing, output, threshold=40),
        "update_log",
    )
    expected = run_sql(read_query_sql("stream_error_windows"), tables)
    assert_same_rows(
        windows_df,
        [{**window, "alert": window["error_count"] >= 40} for window in expected],
    )
    alerts = collect_sorted_tuples(
        VersionedTables(spark, output).read(log.WINDOW_ALERTS), "window_start"
    )
    assert alerts and alerts == collect_sorted_tuples(
        windows_df.filter("alert"), "window_start"
    )


def test_retry_counts_match_reference_and_use_rocksdb_state_store(
    disturbed, tables, output
):
    counts_df = disturbed(
        lambda landing: log.track_retry_counts(landing, output), "update_log"
    )
    assert_same_rows(counts_df, run_sql(read_query_sql("stream_retry_counts"), tables))
    state_file_suffixes = {
        path.suffix for path in Path(output).glob("checkpoints/*/state/*/*/*")
    }
    assert ".changelog" in state_file_suffixes and ".delta" not in state_file_suffixes


def test_output_table_is_compacted_when_micro_batches_exceed_folder_threshold(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(parts, "_FOLDERS_TO_FOLD", 2)
    pages = [
        (n, "A", ago(days=n), make_series_page(stamp=f"stamp {n}")) for n in range(3)
    ]
    landing = Landing(
        spark,
        write_tables(tmp_path / "landing", files=3, series_pages=pages),
        files_per_batch=1,
    )
    assert (
        fetches.queue_changed_series(
            landing, SERIES_METADATA.empty(spark), output
        ).count()
        == 3
    )
    assert len(VersionedTables(spark, output).paths(fetches.DOWNLOAD_QUEUE)) == 1


def test_series_health(disturbed, tables, output):
    health_df = disturbed(
        lambda landing: log.track_series_health(landing, output), "update_log"
    )
    assert_same_rows(health_df, run_sql(read_query_sql("stream_series_health"), tables))


def test_page_payload_pairs(disturbed, tables, output):
    pairs_df = disturbed(
        lambda landing: fetches.pair_pages(landing, output),
        "series_pages",
        "series_payloads",
    )
    assert_same_rows(
        pairs_df, run_sql(read_query_sql("stream_page_payload_pairs"), tables)
    )


def test_catalogue_discovery(spark, disturbed, tables, rough_dir, output):
    catalogue_df = Landing(spark, rough_dir).read(SERIES_CATALOGUE)
    additions_df = disturbed(
        lambda landing: fetches.discover_series(landing, catalogue_df, output),
        "category_pages",
    )
    assert_same_rows(additions_df, plain_queries.stream_catalogue_discovery(tables))


def test_change_detection(spark, disturbed, tables, rough_dir, output):
    metadata_df = Store(spark, rough_dir).metadata()
    queue_df = disturbed(
        lambda landing: fetches.queue_changed_series(landing, metadata_df, output),
        "series_pages",
    )
    assert_same_rows(queue_df, plain_queries.stream_change_detection(tables))


def test_late_payload_does_not_overwrite_newer_values(
    spark, disturbed, tables, rough_dir, output
):
    store = Store(spark, rough_dir).branch(output)
    disturbed(
        lambda landing: fetches.upsert_payloads(landing, store), "series_payloads"
    )
    assert_same_rows(store.values(), plain_queries.stream_payload_upsert(tables))
    assert_same_rows(
        store.read(REJECTED_PAYLOADS), plain_queries.payload_rejects(tables)
    )


@pytest.mark.parametrize("stream", ["payloads", "pairs", "health"])
def test_late_batch_merges_only_affected_series(
    spark, tmp_path, output, monkeypatch, stream
):
    landing = Landing(spark, str(tmp_path / "landing"))
    original_apply = VersionedTables._apply
    series_ids_per_batch = []
    job = {
        "payloads": lambda: fetches.upsert_payloads(
            landing, Store(spark, output).create()
        ),
        "pairs": lambda: fetches.pair_pages(landing, output),
        "health": lambda: log.track_series_health(landing, output),
    }[stream]

    def spy_on_apply(tables, run_id, work):
        changes = work()
        written_dfs = {**changes.merge, **changes.replace}.values()
        series_ids_per_batch.append(
            {
                series_id
                for df in written_dfs
                for (series_id,) in collect_sorted_tuples(df, "series_id")
            }
        )
        return original_apply(tables, run_id, lambda: changes)

    monkeypatch.setattr(VersionedTables, "_apply", spy_on_apply)
    for batch in ([(1, "A", NOW), (2, "B", NOW)], [(3, "A", ago(seconds=5))]):
        write_tables(
            landing.folder,
            series_pages=[(*fetch, "page") for fetch in batch],
            series_payloads=[
                (*fetch, f"DATE,V\n2020-01-0{fetch[0]},1") for fetch in batch
            ],
            update_log=[
                (fetch_id, fetched_at, series_id, "UPDATE", "ERROR")
                for fetch_id, series_id, fetched_at in batch
            ],
        )
        job()
    assert series_ids_per_batch == [{"A", "B"}, {"A"}]


def test_log_rows_are_appended_exactly_once_and_reads_prune_partitions(
    spark, tiny_dir, tmp_path, output, capsys
):
    rows = read_tables(tiny_dir)["update_log"][-150:]
    landing = Landing(spark, str(tmp_path / "landing"), files_per_batch=1)
    for batch_index in range(2):
        write_tables(landing.folder, files=2, update_log=rows[batch_index::2])
        failing_day_col = F.when(
            F.col("id") != rows[batch_index]["id"], log.log_day()
        ).otherwise(F.raise_error("made-up stop"))
        with patch.object(log, "log_day", return_value=failing_day_col), pytest.raises(
            StreamingQueryException
        ):
            log.append_log(landing, output)
        log.append_log(landing, output)
    appended_df = log.append_log(landing, output)
    assert_same_rows(Store(spark, output).log(), rows)
    assert any("/day=2024-01-29/" in path for path in appended_df.inputFiles())

    recent_log_df = Store(spark, output).recent_log(NOW, 1)
    assert_same_rows(
        recent_log_df, [row for row in rows if row["timestamp"] >= ago(days=1)]
    )
    recent_log_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2024-01-29", capsys.readouterr().out
    )
