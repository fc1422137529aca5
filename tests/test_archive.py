"""Tests for archiving landed fetches and for partition and file pruning when reading their content."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seriesmill.operators import fetch_choice
from seriesmill.operators.downloads import downloads
from seriesmill.plans import refresh
from seriesmill.plans.archive import file_fetches, compact_archive
from seriesmill.sources.archive import Archive
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import SERIES_PAGES, SERIES_PAYLOADS
from seriesmill.sources.store import Store
from tests.support import plain_queries
from tests.support.faults import InjectedFailure, stop_at_call
from tests.support.portal import make_series_page
from tests.support.tables import (
    NOW,
    ago,
    create_arrow_table,
    assert_same_rows,
    get_query_plan,
    read_tables,
    collect_sorted_tuples,
    write_tables,
)

LANDING_TABLES = (SERIES_PAGES, SERIES_PAYLOADS)


@pytest.fixture(scope="module")
def archive(spark, tiny_dir, tmp_path_factory) -> Archive:
    """Archive three interleaved, overlapping batches, injecting failures before the second commit and after the third."""
    folder = tmp_path_factory.mktemp("filed")
    tables = read_tables(tiny_dir)
    archive = Archive(spark, str(folder / "archive"))
    for batch_no in range(3):
        rows = {
            table.name: tables[table.name][batch_no::3] + tables[table.name][::7]
            for table in LANDING_TABLES
        }
        landing = Landing(
            spark, write_tables(folder / f"lot{batch_no}", files=2, **rows)
        )
        if batch_no:
            with stop_at_call(
                Archive, "_publish", afterwards=batch_no == 2
            ), pytest.raises(InjectedFailure):
                file_fetches(landing, archive)
        file_fetches(landing, archive)
    return archive


def test_archiving_is_idempotent_across_overlapping_batches_and_restarts(
    archive, tiny_dir
):
    assert_same_rows(
        archive.inventory(), plain_queries.landing_archive(read_tables(tiny_dir))
    )


def test_history_prunes_partitions_by_day(archive, tiny_dir):
    day = date(2024, 1, 29)
    pages = read_tables(tiny_dir)["series_pages"]
    history_df = archive.history(SERIES_PAGES, day)
    expected = {
        page["fetch_id"]: page for page in pages if page["fetched_at"].date() == day
    }
    assert_same_rows(history_df.select(SERIES_PAGES.columns), list(expected.values()))
    assert expected and re.search(
        r"PartitionFilters: .*day#\d+ = 2024-01-29", get_query_plan(history_df)
    )


def test_catch_up_and_daily_refresh_accept_archive_as_source(
    spark, archive, tiny_dir, tmp_path
):
    store = Store(spark, tiny_dir).branch(str(tmp_path))
    reference = plain_queries.ReferenceStore(read_tables(tiny_dir))
    catch_up_df = refresh.catch_up(store, archive, date(2024, 1, 25), date(2024, 1, 26))
    expected = [
        row
        for days in (5, 4)
        for row in reference.refresh(ago(days=days), until=ago(days=days))
    ]
    assert_same_rows(
        catch_up_df.drop("run_date"),
        [
            plain_queries.select_fields(row, *catch_up_df.columns[1:])
            for row in expected
        ],
    )
    refresh.daily_refresh(store, archive, NOW)
    reference.refresh()
    assert_same_rows(store.values(), reference.value_rows())


def write_fetches(folder: Path, *fetches: tuple) -> str:
    pages = [(*fetch, make_series_page(title=f"fetch {fetch[0]}")) for fetch in fetches]
    payloads = [(*fetch, "DATE,V\n2020-01-01,1") for fetch in fetches]
    return write_tables(folder, series_pages=pages, series_payloads=payloads)


def get_latest_titles(source: Landing | Archive) -> list[tuple]:
    return collect_sorted_tuples(
        downloads(refresh.read_landed_fetches(source)), "series_id", "title", "points"
    )


@pytest.mark.parametrize("broadcast_fetches", [0, 10])
def test_content_scan_skips_landing_files_with_only_superseded_fetches(
    spark, tmp_path, monkeypatch, broadcast_fetches
):
    monkeypatch.setattr(fetch_choice, "BROADCAST_FETCHES", broadcast_fetches)
    landing = Landing(
        spark,
        write_fetches(tmp_path, (1, "A", ago(days=9)), (3, "B", NOW), (3, "B", NOW)),
    )
    for table in LANDING_TABLES:
        (latest_file,) = Path(table.path_in(landing.folder)).iterdir()
        latest_file.rename(latest_file.with_name("an awkward 100%é name.parquet"))
        # Deliberate schema mismatch: this file's content column holds integers, so reading it would fail.
        superseded = create_arrow_table(table, [(2, "B", ago(days=5))]).set_column(
            3, table.columns[3], pa.array([7])
        )
        pq.write_table(
            superseded, f"{table.path_in(landing.folder)}/superseded.parquet"
        )
    assert get_latest_titles(landing) == [("A", "fetch 1", 1), ("B", "fetch 3", 1)]
    plan = get_query_plan(
        fetch_choice.get_latest_fetches(landing.fetches(SERIES_PAGES))
    )
    assert "GreaterThanOrEqual(fetched_at,2024-01-21T12:00)" in plan


def test_superseded_content_is_partitioned_separately_and_pruned_from_latest_reads(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path / "archive"))
    with pytest.raises(FileNotFoundError):
        get_latest_titles(archive)
    for batch in (
        [],
        [(1, "A", NOW), (2, "A", NOW), (3, "B", NOW)],
        [(4, "B", NOW), (5, "A", ago(hours=1))],
    ):
        file_fetches(
            Landing(spark, write_fetches(tmp_path / "landing", *batch)), archive
        )
    assert collect_sorted_tuples(archive.fetches(SERIES_PAGES), "fetch_id") == [
        (2,),
        (3,),
        (4,),
    ]
    inventory_before = collect_sorted_tuples(archive.inventory())
    compact_archive(archive)
    assert collect_sorted_tuples(archive.inventory()) == inventory_before
    assert collect_sorted_tuples(archive.fetches(SERIES_PAGES), "fetch_id") == [
        (2,),
        (4,),
    ]

    # Corrupt the superseded partitions so that any attempt to read them fails.
    for path in tmp_path.glob("archive/tables/*/*/is_superseded=1/*/*.parquet"):
        path.write_text("no Parquet")
    assert get_latest_titles(archive) == [("A", "fetch 2", 1), ("B", "fetch 4", 1)]
