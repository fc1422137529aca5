"""Boundary-case tests for update log analysis."""

from __future__ import annotations

from datetime import datetime, timedelta

from seriesmill.operators import log_history
from seriesmill.sources.schemas import SERIES_PAGES, UPDATE_LOG
from tests.support.portal import ACCESS_DENIED_HTML
from tests.support.tables import NOW, ago, create_df, collect_sorted_tuples


def test_attributes_error_to_latest_fetch_within_24_hours(spark):
    pages = [
        (1, "JUST_IN", ago(hours=24), None),
        (2, "JUST_OUT", ago(hours=24, microseconds=1), "page"),
        (3, "LATER", ago(microseconds=-1), "page"),
        (4, "TIED", NOW, "page"),
        (5, "TIED", NOW, ACCESS_DENIED_HTML),
    ]
    log_rows = [
        (log_id, NOW, series_id, "UPDATE", "ERROR")
        for log_id, series_id, *_ in pages[:4]
    ]
    attributed_df = log_history.attribute_errors(
        create_df(spark, UPDATE_LOG, log_rows), create_df(spark, SERIES_PAGES, pages)
    )
    assert collect_sorted_tuples(
        attributed_df, "series_id", "fetch_id", "page_state"
    ) == [
        ("JUST_IN", 1, "failed"),
        ("JUST_OUT", None, "none"),
        ("LATER", None, "none"),
        ("TIED", 5, "blocked"),
    ]


def test_failure_episode_spans_other_statuses_and_dst_transition(spark):
    started_at = datetime(2023, 11, 5, 0, 30)
    recovered_at = started_at + timedelta(hours=3, microseconds=-1)
    log_rows = [
        (9, started_at, "A", "UPDATE", "ERROR"),
        (1, started_at + timedelta(hours=1), "A", "UPDATE", "SKIPPED"),
        (2, recovered_at, "A", "RETRY", "ERROR"),
        (3, recovered_at, "A", "RETRY", "SUCCESS"),
        (4, recovered_at, "A", "UPDATE", "ERROR"),
    ]
    assert collect_sorted_tuples(
        log_history.find_failure_episodes(create_df(spark, UPDATE_LOG, log_rows))
    ) == [
        ("A", 1, started_at, 2, 1, recovered_at, 3 * 3600 - 1),
        ("A", 2, recovered_at, 1, 0, None, None),
    ]


def test_retries_over_limit_share_one_attempt_number_and_numbering_resets_daily(spark):
    statuses = ["ERROR", "ERROR", "ERROR", "ERROR", "SUCCESS"]
    log_rows = [
        (log_id, NOW, "A", "RETRY", status) for log_id, status in enumerate(statuses)
    ]
    log_rows += [
        (7, ago(days=1), "A", "RETRY", "SUCCESS"),
        (8, NOW, "B", "RETRY", "SUCCESS"),
    ]
    attempts_df = log_history.compute_retry_effectiveness(
        create_df(spark, UPDATE_LOG, log_rows)
    ).drop("success_rate")
    assert collect_sorted_tuples(attempts_df) == [
        (1, 3, 2, 2),
        (2, 1, 0, 1),
        (3, 1, 0, 1),
        (4, 2, 1, 1),
    ]
