"""Tests for refresh planning and the output of the refresh, retry and monitoring jobs."""

from __future__ import annotations

from datetime import date

import pytest

from seriesmill.operators import downloads, fetch_choice, monitoring
from seriesmill.operators.refresh import build_refresh_plan
from seriesmill.plans import monitor, refresh
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import (
    REJECTED_PAYLOADS,
    SERIES_CATALOGUE,
    SERIES_METADATA,
    SERIES_PAGES,
    SERIES_VALUES,
    UPDATE_LOG,
)
from seriesmill.sources.store import Store
from tests.support.faults import InjectedFailure, cancel_at_call, stop_at_call
from tests.support.portal import (
    ACCESS_DENIED_HTML,
    make_category_fetches,
    make_category_page,
    make_series_page,
    stored_series,
)
from tests.support.tables import (
    NOW,
    ago,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

JAN, FEB = date(2020, 1, 1), date(2020, 2, 1)
SAMPLE_PAYLOAD = "DATE,V\n2020-02-01,1\n2020-02-01,2\n2020-01-01,oops"


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    pages = {
        "CHANGED": make_series_page(),
        "UNCHANGED": make_series_page(stamp="old stamp"),
        "RECENT": make_series_page(),
        "REFUSED": ACCESS_DENIED_HTML,
        "NOW_RARE": make_series_page("Annual"),
        "EMPTY": make_series_page(stamp=None),
    }
    payloads = {"CHANGED": SAMPLE_PAYLOAD, "RECENT": SAMPLE_PAYLOAD, "EMPTY": "DATE,V"}
    landing_dir = write_tables(
        tmp_path / "landing",
        series_pages=[
            (fetch_id, *entry[:1], ago(hours=30), entry[1])
            for fetch_id, entry in enumerate(pages.items())
        ],
        series_payloads=[
            (fetch_id, *entry[:1], ago(hours=3), entry[1])
            for fetch_id, entry in enumerate(payloads.items())
        ],
        category_pages=make_category_fetches(
            {"": make_category_page(series=("CHANGED", "NOW_RARE", "EMPTY", "UNKNOWN"))}
        ),
    )
    return Landing(spark, landing_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    metadata = [
        stored_series(series_id, notes="note")
        for series_id in ("CHANGED", "UNCHANGED", "REFUSED", "NOW_RARE")
    ]
    metadata += [
        stored_series("EMPTY", "Weekly", "never"),
        stored_series("RECENT", checked="2024-01-30"),
    ]
    log_rows = [
        (log_id, ago(hours=2), "SPENT", "RETRY", "ERROR", "No data obtained")
        for log_id in (1, 2, 3)
    ]
    log_rows += [
        (4, ago(hours=2), "RECENT", "UPDATE", "ERROR", "busy"),
        (5, ago(hours=1), "RECENT", "UPDATE", "SUCCESS"),
    ]
    tables = dict(
        series_metadata=[*metadata, stored_series("RARE", "Annual")],
        series_values=[("CHANGED", JAN, 7.0)],
    )
    return Store(spark, write_tables(tmp_path / "store", update_log=log_rows, **tables))


def get_new_log_entries(store: Store) -> list[tuple]:
    return collect_sorted_tuples(
        store.log().filter("id > 5"), "series_id", "action", "status", "message"
    )


def test_series_is_due_after_full_interval_for_its_frequency(spark):
    intervals = {
        "Daily": 1,
        "weekly": 1,
        "BIWEEKLY": 2,
        "Monthly": 2,
        "Quarterly": 7,
        "Annual": 1,
        None: 1,
    }
    metadata, expected = [], []
    for frequency, days in intervals.items():
        for reason, last_checked in {
            "page_unavailable": ago(days=days),
            "recent": ago(days=days, microseconds=-1),
        }.items():
            metadata.append(
                stored_series(
                    f"{frequency} {reason}", frequency, last_checked.isoformat()
                )
            )
            expected.append((f"{frequency} {reason}", days, reason))
    for invalid_timestamp in (
        "2024",
        "2024-02-30",
        *[
            f"2024-01-30{suffix}"
            for suffix in ("T24:00:00", "T03:00", "\n", "T03:00:00Z")
        ],
    ):
        metadata.append(stored_series(invalid_timestamp, checked=invalid_timestamp))
        expected.append((invalid_timestamp, 1, "bad_last_checked"))
    catalogue_df = create_df(
        spark, SERIES_CATALOGUE, [(1, "NEW"), (2, "NEW"), (3, ""), (4, "Daily recent")]
    )
    plan_df = build_refresh_plan(
        create_df(spark, SERIES_METADATA, metadata),
        catalogue_df,
        SERIES_PAGES.empty(spark),
        NOW,
    )
    assert collect_sorted_tuples(
        plan_df, "series_id", "interval_days", "reason"
    ) == sorted([*expected, ("NEW", 1, "new")])


def test_refresh_upserts_values_updates_last_checked_quarantines_and_logs(
    store, landing
):
    assert collect_sorted_tuples(
        refresh.daily_refresh(store, landing, NOW),
        "series_id",
        "reason",
        "outcome",
        "points",
    ) == [
        ("CHANGED", "changed", "updated", 2),
        ("EMPTY", "bad_last_checked", "failed", None),
        ("NOW_RARE", "changed", "skipped", None),
        ("RECENT", "recent", "skipped", None),
        ("REFUSED", "page_unavailable", "failed", None),
        ("UNCHANGED", "unchanged", "skipped", None),
    ]
    assert collect_sorted_tuples(store.values()) == [
        ("CHANGED", JAN, 7.0),
        ("CHANGED", FEB, 2.0),
    ]
    checked_df = store.metadata().filter("last_checked = '2024-01-30T12:00:00'")
    assert collect_sorted_tuples(checked_df, "series_id", "last_updated", "notes") == [
        ("CHANGED", "new stamp", None),
        ("UNCHANGED", "old stamp", "note"),
    ]
    rejects = collect_sorted_tuples(
        store.read(REJECTED_PAYLOADS), "series_id", "line_no", "reason"
    )
    assert rejects == [("CHANGED", 3, "bad_value"), ("EMPTY", 0, "no_data")]
    assert get_new_log_entries(store) == [
        ("CHANGED", "UPDATE", "SUCCESS", "Stored 2 points"),
        ("EMPTY", "UPDATE", "ERROR", "No data obtained"),
        ("REFUSED", "UPDATE", "ERROR", "No usable page landed"),
        ("SYSTEM", "DAILY_UPDATE", "SUCCESS", "updated=1 skipped=3 failed=2"),
    ]
    sorted_log_rows = collect_sorted_tuples(store.log(), "id", "series_id")
    assert len(dict(sorted_log_rows)) == 9 and sorted_log_rows[-1][1] == "SYSTEM"


def test_fetch_selection_excludes_content_columns_and_reads_only_required_series(
    store, landing, monkeypatch
):
    original_read_chosen = fetch_choice.read_chosen
    series_ids_per_call = []

    def spy_read_chosen(fetches, choices_df):
        materialized, content_df = original_read_chosen(fetches, choices_df)
        assert not {"html", "payload"} & {
            *choices_df.columns,
            *choices_df.select("choice.*").columns,
        }
        series_ids_per_call.append(
            {
                series_id
                for (series_id,) in collect_sorted_tuples(content_df, "series_id")
            }
        )
        return materialized, content_df

    for module in (fetch_choice, downloads):
        monkeypatch.setattr(module, "read_chosen", spy_read_chosen)
    refresh.daily_refresh(store, landing, NOW)
    assert series_ids_per_call == [
        {"CHANGED", "UNCHANGED", "REFUSED", "NOW_RARE", "EMPTY"},
        {"CHANGED", "EMPTY"},
    ]


def test_onboarding_adds_only_new_series_and_is_idempotent(spark, landing, tmp_path):
    tables = dict(
        series_metadata=[stored_series("RECENT")],
        series_values=[("CHANGED", JAN, 7.0)],
        update_log=[],
    )
    store = Store(spark, write_tables(tmp_path / "running", **tables))
    (tmp_path / "list.csv").write_text(
        "id\nCHANGED\nCHANGED\nRECENT\nNOW_RARE\nEMPTY\n"
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            refresh.onboard_new_series(store, landing, str(tmp_path / "list.csv"), NOW)
        ) == [
            ("CHANGED", "added", "Daily", 2, FEB),
            ("EMPTY", "failed", None, 0, None),
            ("NOW_RARE", "skipped", None, 0, None),
        ]
    assert collect_sorted_tuples(store.log(), "series_id", "status") == [
        ("CHANGED", "SUCCESS"),
        ("EMPTY", "ERROR"),
    ]
    assert collect_sorted_tuples(store.read(REJECTED_PAYLOADS), "series_id") == [
        ("CHANGED",),
        ("EMPTY",),
    ]


def test_refresh_with_limit_updates_and_counts_only_selected_series(store, landing):
    selected_df = refresh.daily_refresh(store, landing, NOW, limit=2)
    assert collect_sorted_tuples(selected_df, "rank", "series_id") == [
        (1, "CHANGED"),
        (2, "NOW_RARE"),
    ]
    assert [row[3] for row in get_new_log_entries(store)] == [
        "Stored 2 points",
        "updated=1 skipped=1 failed=0",
    ]
    assert store.metadata().filter("last_checked = '2024-01-30T12:00:00'").count() == 1


def test_refresh_without_candidates_logs_zero_counts(spark, landing, tmp_path):
    store = Store(spark, str(tmp_path / "new")).create()
    assert refresh.daily_refresh(store, landing, NOW, limit=0).isEmpty()
    assert collect_sorted_tuples(store.log(), "status", "message") == [
        ("SUCCESS", "updated=0 skipped=0 failed=0")
    ]


def test_failed_run_logs_system_error(spark, store, tmp_path):
    missing_landing = Landing(spark, str(tmp_path / "nowhere"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.daily_refresh(store, missing_landing, NOW)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.catch_up(store, missing_landing, date(2024, 1, 28), date(2024, 1, 30))
    assert [row[:3] for row in get_new_log_entries(store)] == [
        ("SYSTEM", "DAILY_UPDATE", "ERROR")
    ] * 2


def test_interrupted_catch_up_resumes_at_first_incomplete_day(store, landing):
    date_range = date(2024, 1, 28), date(2024, 1, 30)
    with stop_at_call(refresh, "_refresh", 3), pytest.raises(InjectedFailure):
        refresh.catch_up(store, landing, *date_range)
    outcomes_df = refresh.catch_up(store, landing, *date_range).filter(
        "series_id = 'CHANGED'"
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(outcomes_df, "run_date", "reason", "outcome")
    ] == [
        ("page_unavailable", "failed"),
        ("changed", "failed"),
        ("changed", "updated"),
    ]
    assert store.log().filter("series_id = 'SYSTEM'").count() == store.version == 3


def test_retry_logs_two_rows_per_success_and_reports_exhausted_series(store, landing):
    for _ in range(2):
        result = refresh.retry_failed(store, landing, NOW)
        assert collect_sorted_tuples(result.retried) == [("RECENT", "SUCCESS", 2)]
        assert collect_sorted_tuples(result.exhausted) == [("SPENT", 3)]
        assert collect_sorted_tuples(result.tally) == [(1, 1, 0, 1)]
        assert [row[:3] for row in get_new_log_entries(store)] == [
            ("RECENT", "RETRY", "SUCCESS"),
            ("RECENT", "UPDATE", "SUCCESS"),
        ]


def test_retry_respects_custom_limit_and_can_skip_recovered_series(store, landing):
    refresh.retry_failed(store, landing, NOW, retry_limit=4, only_unrecovered=True)
    assert get_new_log_entries(store) == [
        ("SPENT", "RETRY", "ERROR", "No data obtained")
    ]


def test_retry_with_new_parameters_reruns_without_rewriting_unchanged_values(
    store, landing
):
    refresh.retry_failed(store, landing, NOW)
    original_paths = store.paths(SERIES_VALUES)
    rerun_result = refresh.retry_failed(store, landing, NOW, days=30, retry_limit=99)
    assert collect_sorted_tuples(rerun_result.retried) == [
        ("RECENT", "SUCCESS", 2),
        ("SPENT", "ERROR", None),
    ]
    assert store.paths(SERIES_VALUES) == original_paths


def test_interrupted_initial_load_resumes_without_recrawling(spark, landing, tmp_path):
    store = Store(spark, str(tmp_path / "new"))
    crawl_dir = tmp_path / "crawl"
    with stop_at_call(Store, "create"), pytest.raises(InjectedFailure):
        refresh.initial_load(store, landing, str(crawl_dir), NOW)
    crawl_files = set(crawl_dir.rglob("*"))
    assert collect_sorted_tuples(
        refresh.initial_load(store, landing, str(crawl_dir), NOW)
    ) == [
        ("CHANGED", "ok", "Daily", 1, FEB, FEB),
        ("EMPTY", "no_data", None, 0, None, None),
        ("NOW_RARE", "infrequent", None, 0, None, None),
        ("UNKNOWN", "no_page", None, 0, None, None),
    ]
    assert set(crawl_dir.rglob("*")) == crawl_files
    log_rows = collect_sorted_tuples(store.log(), "series_id", "status")
    assert log_rows == [
        ("CHANGED", "SUCCESS"),
        ("EMPTY", "ERROR"),
        ("UNKNOWN", "ERROR"),
    ]


def test_interrupted_nightly_cycle_resumes_without_rerunning_completed_stages(
    store, landing, tmp_path
):
    output_dir = tmp_path / "monitor"
    with stop_at_call(monitor, "raise_alert"), pytest.raises(InjectedFailure):
        monitor.nightly_cycle(store, landing, str(output_dir), NOW, threshold=8)
    report_files = set(output_dir.glob("reports/**/*"))
    summary_df = monitor.nightly_cycle(
        store, landing, str(output_dir), NOW, threshold=8
    )
    assert collect_sorted_tuples(summary_df) == [
        (6, 1, 3, 2, 3, 1, 2, 7, 3, 13, 8, True)
    ]
    assert store.version == 2 and set(output_dir.glob("reports/**/*")) == report_files
    assert collect_sorted_tuples(
        store.spark.read.parquet(str(output_dir / "alerts")), "error_count"
    ) == [(8,)]


def test_nightly_cycle_cancelled_in_each_stage_matches_uninterrupted_run(
    spark, store, landing, tmp_path
):
    cancel_points = (
        (refresh, "_download_changes"),
        (refresh, "_download"),
        (monitor, "report_path"),
        (monitor, "materialize"),
    )
    for cancel_point in cancel_points:
        with cancel_at_call(spark, *cancel_point), pytest.raises(
            Exception, match="cancelled"
        ):
            monitor.nightly_cycle(
                store, landing, str(tmp_path / "monitor"), NOW, threshold=8
            )
    summary_df = monitor.nightly_cycle(
        store, landing, str(tmp_path / "monitor"), NOW, threshold=8
    )
    assert collect_sorted_tuples(summary_df) == [
        (6, 1, 3, 2, 3, 1, 2, 7, 3, 13, 8, True)
    ]


def test_monitor_writes_all_series_with_exhausted_retries(spark, landing, tmp_path):
    log_rows = [
        (log_id, NOW, f"S{log_id % 150}", "RETRY", "ERROR") for log_id in range(450)
    ]
    store = Store(spark, write_tables(tmp_path / "spent", update_log=log_rows)).create()
    monitor.run_monitoring(
        store, landing, str(tmp_path / "monitor"), NOW, stages=["retry"]
    )
    assert spark.read.parquet(str(tmp_path / "monitor" / "exhausted")).count() == 150


def test_monitor_runs_only_selected_stages(store, landing, tmp_path):
    result = monitor.run_monitoring(
        store, landing, str(tmp_path / "monitor"), NOW, stages=["check", "alert"]
    )
    assert result.issues == [] and result.retries is None and result.report is None
    assert collect_sorted_tuples(result.alert, "alert", "top_messages") == [(False, [])]
    assert store.version == 0 and not (tmp_path / "monitor").exists()


def test_write_report_overwrites_report_for_same_date(spark, store, tmp_path):
    for as_of in (ago(days=1), ago(hours=11), ago(hours=-11)):
        monitor.write_report(store, str(tmp_path), as_of)
    series_counts_df = spark.read.parquet(str(tmp_path / "reports")).filter(
        "item = 'series_count'"
    )
    assert collect_sorted_tuples(series_counts_df, "report_date", "value") == [
        (date(2024, 1, 29), 7.0),
        (date(2024, 1, 30), 7.0),
    ]


def test_monitor_reports_missing_table_without_writing_to_store(
    spark, landing, tmp_path
):
    log_rows = [(1, NOW, "A", "UPDATE", "ERROR")]
    store = Store(
        spark,
        write_tables(tmp_path / "damaged", series_metadata=[], update_log=log_rows),
    )
    result = monitor.run_monitoring(store, landing, str(tmp_path / "monitor"), NOW)
    issues = collect_sorted_tuples(result.report.filter("section = 'issues'"))
    assert issues == [("issues", 1, "missing table series_values", None, None)]
    assert store.version == 0


@pytest.mark.parametrize(
    ("errors", "level", "alert"),
    [(49, "success", 0), (50, "warning", 0), (199, "warning", 1), (200, "error", 1)],
)
def test_severity_level_and_alert_at_threshold_boundaries(
    spark, store, errors, level, alert
):
    log_df = create_df(
        spark,
        UPDATE_LOG,
        [
            (n, NOW, "A", "UPDATE", "ERROR" if n < errors else "SKIPPED")
            for n in range(1000)
        ],
    )
    report_df = monitoring.with_alert_line(
        monitoring.build_daily_report(
            store.metadata(), store.values(), log_df, [], NOW
        ),
        199,
    )
    levels = collect_sorted_tuples(
        report_df.filter("level IS NOT NULL"), "section", "level"
    )
    assert levels == [("alert", "error")] * alert + [("summary", level)]
