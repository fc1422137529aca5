"""End-to-end CLI tests, from the initial load through refresh and monitoring."""

from __future__ import annotations

import pytest

from seriesmill.cli import main
from seriesmill.sources.store import Store
from tests.support import plain_queries
from tests.support.tables import assert_same_rows, read_tables


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    def run_command(command: str) -> int:
        return main(
            command.format(
                data=tiny_dir, list=f"{tiny_dir}/series_catalogue.parquet", tmp=tmp_path
            ).split()
        )

    return run_command


def test_initial_load_then_nightly_runs(spark, run, tiny_dir, tmp_path, capsys):
    common_args = "--store {tmp}/store --landing {data}"
    assert (
        run(
            f"initial-load {common_args} --output {{tmp}}/crawl --as-of 2024-01-20T12:00:00"
        )
        == 0
    )
    expected_rows = [
        row
        for row in plain_queries.initial_load(read_tables(tiny_dir))
        if row["status"] == "ok"
    ]
    store = Store(spark, str(tmp_path / "store"))
    assert store.metadata().count() == len(expected_rows) > 0

    assert run("crawl --landing {data} --output {tmp}/crawl") == 0
    assert run("merge-lists --lists {tmp}/crawl/catalogue --output {tmp}/merged") == 0
    assert (
        run(
            "extract-metadata --landing {data} --series-list {tmp}/merged/catalogue --output {tmp}/csv"
        )
        == 0
    )
    assert run(f"catch-up {common_args} --first 2024-01-28 --last 2024-01-28") == 0
    assert (
        run(f"daily-refresh {common_args} --limit 5 --as-of 2024-01-29T12:00:00") == 0
    )
    assert (
        run(
            f"nightly-cycle {common_args} --output {{tmp}}/monitor --as-of 2024-01-30T12:00:00"
        )
        == 0
    )
    assert run("maintain --store {tmp}/store") == 0
    assert (
        run("compact --store {tmp}/store") == run("statistics --store {tmp}/store") == 0
    )
    assert (
        store.log().filter("action = 'DAILY_UPDATE' AND status = 'SUCCESS'").count()
        == 3
    )
    assert "frequency_distribution" in capsys.readouterr().out


def test_refresh_from_archive_then_sync_replica(spark, run, tmp_path):
    assert run("create-store --store {tmp}/store --load-from {data}") == 0
    assert run("archive-fetches --landing {data} --archive {tmp}/archive") == 0
    assert run("daily-refresh --store {tmp}/store --landing {tmp}/archive") == 0
    assert run("sync --store {tmp}/store --replica {tmp}/replica") == 0
    assert run("audit-layouts --landing {data} --output {tmp}/audit") == 0
    assert_same_rows(
        *[Store(spark, str(tmp_path / name)).values() for name in ("replica", "store")]
    )
    defaulted_count = (
        spark.read.parquet(str(tmp_path / "audit" / "layouts"))
        .groupBy()
        .sum("default_frequency")
        .first()[0]
    )
    assert (
        spark.read.parquet(str(tmp_path / "audit" / "defaulted"))
        .filter("html IS NOT NULL")
        .count()
        == defaulted_count
        > 0
    )
