"""Queries that run the streaming jobs over all landed data and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.queries.standard import create_working_store
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import SERIES_CATALOGUE
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store
from seriesmill.streaming import fetches, log


def stream_payload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and upsert every landed payload, and return the store's observations."""
    store = create_working_store(spark, data_dir)
    fetches.upsert_payloads(Landing(spark, data_dir), store)
    return store.values()


def stream_catalogue_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series added to the catalogue as category pages land, without waiting for a full crawl."""
    landing = Landing(spark, data_dir)
    return fetches.discover_series(
        landing, landing.read(SERIES_CATALOGUE), new_scratch_path(spark, "discovery")
    )


def stream_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download queue: each series and update timestamp found on a landed page but not in the store."""
    metadata = Store(spark, data_dir).metadata()
    return fetches.queue_changed_series(
        Landing(spark, data_dir), metadata, new_scratch_path(spark, "queue")
    )


def stream_page_payload_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landed series page to the payload that followed it, with nulls for unmatched pages."""
    return fetches.pair_pages(
        Landing(spark, data_dir), new_scratch_path(spark, "pairs")
    )


def stream_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all incoming rows to a log, and return the entry count and id range per day, action and status."""
    log_df = log.append_log(Landing(spark, data_dir), new_scratch_path(spark, "log"))
    return log_df.groupBy("day", "action", "status").agg(
        F.count("*").alias("entries"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error counts over 24-hour windows that slide hourly, checked against the alert threshold."""
    return log.watch_error_windows(
        Landing(spark, data_dir), new_scratch_path(spark, "windows")
    )


def stream_retry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily retry budget of each series."""
    return log.track_retry_counts(
        Landing(spark, data_dir), new_scratch_path(spark, "retry-counts")
    )


def stream_series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current health of each series: last outcome, last success and errors since that success."""
    return log.track_series_health(
        Landing(spark, data_dir), new_scratch_path(spark, "health")
    )
