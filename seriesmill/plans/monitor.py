"""Monitoring jobs: the daily report, error alerting, the full monitoring run and the nightly cycle."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.log import ALERT_THRESHOLD, RETRY_LIMIT
from seriesmill.operators import monitoring
from seriesmill.operators.keyed import combine_aggregates
from seriesmill.operators.refresh import tally
from seriesmill.plans.inspection import integrity_issues, read_if_present
from seriesmill.plans.refresh import Retries, daily_refresh, retry_failed
from seriesmill.sources import files
from seriesmill.sources.landing import FetchSource
from seriesmill.sources.schemas import STORE_TABLES, UPDATE_LOG
from seriesmill.sources.scratch import materialize
from seriesmill.sources.store import Store

logger = logging.getLogger(__name__)

STAGES = ("check", "retry", "report", "alert")

_ORIGIN_FILE = "_origin"


def _origin(store: Store, as_of: datetime) -> str:
    return f"{store.location} at version {store.last_change} as of {as_of.isoformat()}"


def _is_current(store: Store, path: str, as_of: datetime) -> bool:
    """Return True if ``path`` was written for this ``as_of`` from the store's current state."""
    marker_path = f"{path}/{_ORIGIN_FILE}"
    return files.exists(store.spark, marker_path) and files.read_text(
        store.spark, marker_path
    ) == _origin(store, as_of)


def _publish(rows: DataFrame, path: str, origin: str) -> None:
    def write(staging_path: str) -> None:
        rows.write.parquet(staging_path)
        files.write_text(rows.sparkSession, f"{staging_path}/{_ORIGIN_FILE}", origin)

    files.write_atomically(rows.sparkSession, path, write, supersede=True)


def write_report(
    store: Store, output: str, as_of: datetime, issues: list[str] | None = None
) -> DataFrame:
    """Write the daily report to ``<output>/reports/report_date=<date>``, overwriting that partition if it exists.

    Runs the store integrity check unless ``issues`` is provided.
    """
    issues = integrity_issues(store) if issues is None else issues
    origin = _origin(store, as_of)
    table_dfs = [read_if_present(store, table) for table in STORE_TABLES]
    _publish(
        monitoring.build_daily_report(*table_dfs, issues, as_of).hint("rebalance"),
        report_path(output, as_of),
        origin,
    )
    return read_report(store, output, as_of)


def report_path(output: str, as_of: datetime) -> str:
    return f"{output}/reports/report_date={as_of.date()}"


def read_report(store: Store, output: str, as_of: datetime) -> DataFrame:
    return store.spark.read.schema(monitoring.REPORT_SCHEMA).parquet(
        report_path(output, as_of)
    )


def exhausted_path(output: str, as_of: datetime) -> str:
    return f"{output}/exhausted/report_date={as_of.date()}"


def alert_path(output: str, as_of: datetime) -> str:
    return f"{output}/alerts/raised_at={as_of:%Y%m%dT%H%M%S}"


def raise_alert(
    store: Store, output: str, as_of: datetime, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Write an alert under ``<output>/alerts`` if the last day's error count reaches the threshold.

    Always returns a single row of alert metrics. An alert that is already recorded is not rewritten.
    """
    origin = _origin(store, as_of)
    log_df = (
        store.recent_log(as_of, 1)
        if store.is_present(UPDATE_LOG)
        else UPDATE_LOG.empty(store.spark)
    )
    alert_df = materialize(
        monitoring.build_alert_record(log_df, as_of, threshold), "alert"
    )
    metrics = alert_df.select("alert", "error_count").first()
    if metrics.alert and not _is_current(store, alert_path(output, as_of), as_of):
        logger.warning(
            "Alert: %d errors in the last day reach the threshold of %d",
            metrics.error_count,
            threshold,
        )
        _publish(alert_df, alert_path(output, as_of), origin)
    return alert_df


@dataclass
class MonitoringResult:
    """The result of each monitoring stage, or None for a stage that was skipped."""

    issues: list[str] | None = None
    retries: Retries | None = None
    report: DataFrame | None = None
    alert: DataFrame | None = None


def run_monitoring(
    store: Store,
    landing: FetchSource,
    output: str,
    as_of: datetime,
    stages: Collection[str] = STAGES,
    retry_days: int = 1,
    retry_limit: int = RETRY_LIMIT,
    threshold: int = ALERT_THRESHOLD,
) -> MonitoringResult:
    """Run the selected stages in ``STAGES`` order, with each stage seeing the changes made by earlier ones.

    Series that have exhausted their retries are written to ``<output>/exhausted``. Rerunning with the same ``as_of``
    retries no series twice and reuses an up-to-date report. A store with integrity issues is reported on, not modified.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    result = MonitoringResult()
    if "check" in stages:
        result.issues = integrity_issues(store)
        for issue in result.issues:
            logger.error("Integrity: %s", issue)
    if "retry" in stages and not result.issues:
        result.retries = retry_failed(store, landing, as_of, retry_days, retry_limit)
        if not _is_current(store, exhausted_path(output, as_of), as_of):
            _publish(
                result.retries.exhausted,
                exhausted_path(output, as_of),
                _origin(store, as_of),
            )
    if "report" in stages:
        if not result.issues and _is_current(store, report_path(output, as_of), as_of):
            result.report = read_report(store, output, as_of)
        else:
            result.report = write_report(store, output, as_of, result.issues)
    if "alert" in stages:
        result.alert = raise_alert(store, output, as_of, threshold)
    return result


def nightly_cycle(
    store: Store,
    landing: FetchSource,
    output: str,
    as_of: datetime,
    limit: int | None = None,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Run the refresh, then monitoring so that new failures are retried immediately, then store maintenance.

    Returns a single row of run metrics. Rerunning with the same ``as_of`` skips completed stages.
    """
    outcomes_df = daily_refresh(store, landing, as_of, limit)
    result = run_monitoring(store, landing, output, as_of, threshold=threshold)
    if result.issues:
        raise RuntimeError(f"the store is unsound: {', '.join(result.issues)}")
    store.maintain()
    count_exprs = [
        F.max(F.when(F.col("item") == item, F.col("value"))).cast("long").alias(item)
        for item in ("series_count", "values_count")
    ]
    return combine_aggregates(
        tally(outcomes_df),
        result.retries.tally.drop("exhausted"),
        result.report.filter("section = 'summary'").agg(*count_exprs),
        store.log().agg(F.count("*").alias("log_count")),
        result.alert.selectExpr("error_count AS errors_1d", "alert"),
    )
