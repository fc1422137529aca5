"""Queries that analyse errors, retries and update intervals across the full operation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import log_history
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import SERIES_PAGES
from seriesmill.sources.store import Store


def daily_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's key metrics for each day in the log, with the weekly trend, health status and alert flag."""
    return log_history.compute_daily_health(Store(spark, data_dir).log())


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages that differ only in ids, numbers, case or whitespace."""
    return log_history.summarise_error_patterns(Store(spark, data_dir).log())


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period of consecutive failures per series, with its time to recovery."""
    return log_history.find_failure_episodes(Store(spark, data_dir).log())


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry success rate by attempt number, to evaluate the retry limit."""
    return log_history.compute_retry_effectiveness(Store(spark, data_dir).log())


def run_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's run summary rows against the updates actually logged."""
    return log_history.reconcile_runs(Store(spark, data_dir).log())


def error_rates_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate by publisher and frequency, to find where failures come from."""
    store = Store(spark, data_dir)
    return log_history.compute_error_rates_by_source(store.log(), store.metadata())


def error_fetch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged error to the preceding page fetch, to distinguish access denials from other failures."""
    return log_history.attribute_errors(
        Store(spark, data_dir).log(), Landing(spark, data_dir).read(SERIES_PAGES)
    )


def approx_updated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of updated series for each day and its trailing week."""
    return log_history.estimate_updated_series(Store(spark, data_dir).log())


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that account for at least 1% of all errors, without counting every distinct message."""
    return log_history.estimate_frequent_errors(Store(spark, data_dir).log())


def approx_update_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the observed time between updates for each frequency, to tune the check intervals."""
    store = Store(spark, data_dir)
    return log_history.estimate_update_gaps(store.log(), store.metadata())
