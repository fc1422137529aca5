"""Queries for refresh planning and the jobs that keep the store up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.times import moment
from seriesmill.operators import refresh
from seriesmill.plans import refresh as jobs
from seriesmill.plans.replica import sync_replica
from seriesmill.queries.standard import (
    AS_OF_TIME,
    FIRST_DAY,
    LAST_DAY,
    OVERDUE_DAYS,
    RUN_LIMIT,
    create_working_store,
)
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import SERIES_CATALOGUE, SERIES_PAGES
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store


def _refreshed_store(spark: SparkSession, data_dir: str) -> Store:
    store = create_working_store(spark, data_dir)
    jobs.daily_refresh(store, Landing(spark, data_dir), AS_OF_TIME)
    return store


def refresh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently published series that haven't been checked for a week."""
    return refresh.find_overdue_series(
        Store(spark, data_dir).metadata(), AS_OF_TIME, OVERDUE_DAYS
    )


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each stored or listed series needs a download, and why."""
    landing = Landing(spark, data_dir)
    metadata_df = Store(spark, data_dir).metadata()
    return refresh.build_refresh_plan(
        metadata_df,
        landing.read(SERIES_CATALOGUE),
        landing.fetches(SERIES_PAGES),
        AS_OF_TIME,
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load into a new store and return each crawled series' status and observation statistics."""
    store = Store(spark, new_scratch_path(spark, "store"))
    return jobs.initial_load(
        store, Landing(spark, data_dir), new_scratch_path(spark, "crawl"), AS_OF_TIME
    )


def onboard_new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listed series missing from the store and return their outcomes and observation statistics."""
    store = create_working_store(spark, data_dir)
    landing = Landing(spark, data_dir)
    return jobs.onboard_new_series(
        store, landing, SERIES_CATALOGUE.path_in(data_dir), AS_OF_TIME
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh and return the reason and outcome for each frequently published series."""
    return jobs.daily_refresh(
        create_working_store(spark, data_dir), Landing(spark, data_dir), AS_OF_TIME
    ).drop("rank", "priority")


def daily_refresh_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's observations after the nightly refresh."""
    return _refreshed_store(spark, data_dir).values()


def daily_refresh_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's metadata after the nightly refresh."""
    return _refreshed_store(spark, data_dir).metadata()


def limited_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of a nightly refresh limited to the ``RUN_LIMIT`` highest-priority series."""
    return jobs.daily_refresh(
        create_working_store(spark, data_dir),
        Landing(spark, data_dir),
        AS_OF_TIME,
        RUN_LIMIT,
    )


def refresh_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week of nightly refreshes after an outage, each building on the last, and return the outcomes."""
    return jobs.catch_up(
        create_working_store(spark, data_dir),
        Landing(spark, data_dir),
        FIRST_DAY,
        LAST_DAY,
        AS_OF_TIME.time(),
    )


def retry_failed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each series that failed in the last day and has retries left, and return the outcomes."""
    return jobs.retry_failed(
        create_working_store(spark, data_dir), Landing(spark, data_dir), AS_OF_TIME
    ).retried


def refresh_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a nightly run's log entries: one per stored, failed or retried series, plus the run summary."""
    store = _refreshed_store(spark, data_dir)
    jobs.retry_failed(store, Landing(spark, data_dir), AS_OF_TIME)
    at_run_time = F.col("timestamp") == moment(AS_OF_TIME)
    existing_log_df = Store(spark, data_dir).log().filter(at_run_time)
    return (
        store.log()
        .filter(at_run_time)
        .join(existing_log_df, "id", "left_anti")
        .drop("id")
    )


def store_replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a replica after the nightly refresh and return each series' sync summary and resulting observation count."""
    return sync_replica(
        _refreshed_store(spark, data_dir),
        create_working_store(spark, data_dir),
        AS_OF_TIME,
    )
