"""Store monitoring queries: statistics, integrity, recent errors, the daily report and alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import monitoring
from seriesmill.plans import inspection, monitor
from seriesmill.queries.standard import AS_OF_TIME, create_working_store
from seriesmill.sources.landing import Landing
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store


def store_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's row counts, series counts by frequency and last success time."""
    store = Store(spark, data_dir)
    return monitoring.compute_store_statistics(
        store.metadata(), store.values(), store.log()
    )


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the store has the required tables and columns, and report its series and observation counts."""
    return inspection.check_integrity(Store(spark, data_dir))


def log_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's log entries, ranked newest first."""
    return monitoring.get_recent_entries(
        Store(spark, data_dir).recent_log(AS_OF_TIME, 1), AS_OF_TIME
    )


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log metrics for the last day and week, with the most frequent errors and most affected series."""
    return monitoring.analyse_errors(
        Store(spark, data_dir).recent_log(AS_OF_TIME, 7), AS_OF_TIME
    )


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that failed in the last day, with their retry status: eligible, exhausted or recovered."""
    return monitoring.compute_retry_budgets(
        Store(spark, data_dir).recent_log(AS_OF_TIME, 1), AS_OF_TIME
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily report on the store and its log, with one row per line of each section."""
    return monitor.write_report(
        Store(spark, data_dir), new_scratch_path(spark, "monitor"), AS_OF_TIME
    )


def error_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the last day's error count reaches the alert threshold, and return metrics for triage."""
    return monitor.raise_alert(
        Store(spark, data_dir), new_scratch_path(spark, "monitor"), AS_OF_TIME
    )


def monitoring_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check store integrity, retry failed series and return the report, with a line for any alert."""
    store = create_working_store(spark, data_dir)
    output_dir = new_scratch_path(spark, "monitor")
    return monitoring.with_alert_line(
        monitor.run_monitoring(
            store, Landing(spark, data_dir), output_dir, AS_OF_TIME
        ).report
    )


def nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly cycle (refresh, integrity check, retries, report and alert) and return its metrics."""
    store = create_working_store(spark, data_dir)
    output_dir = new_scratch_path(spark, "monitor")
    return monitor.nightly_cycle(
        store, Landing(spark, data_dir), output_dir, AS_OF_TIME
    )
