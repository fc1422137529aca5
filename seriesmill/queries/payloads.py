"""Queries that parse and inspect the landed download payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import changes, payloads
from seriesmill.operators.downloads import downloads
from seriesmill.plans.refresh import read_landed_fetches
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import SERIES_PAYLOADS
from seriesmill.sources.scratch import new_scratch_path, written
from seriesmill.sources.store import Store


def _read_payload_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.deduplicate_fetches(Landing(spark, data_dir).read(SERIES_PAYLOADS))


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CSV text from each download, stripping any HTML wrapper added by a browser."""
    return payloads.with_csv_text(_read_payload_fetches(spark, data_dir)).select(
        "fetch_id", "series_id", "csv_text"
    )


def payload_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dated observations in each download. Missing values become null and invalid rows are dropped."""
    observations_df = payloads.filter_valid_lines(
        payloads.parse_lines(_read_payload_fetches(spark, data_dir))
    )
    return observations_df.select("fetch_id", "line_no", "series_id", "date", "value")


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the downloads and lines that fail to parse, and return them with their rejection reasons."""
    rejects_df = payloads.filter_rejected_lines(
        payloads.parse_lines(_read_payload_fetches(spark, data_dir))
    )
    return written(rejects_df, new_scratch_path(spark, "quarantine"))


def series_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each series' latest page and payload into one record of metadata and observations, ready to load."""
    return downloads(read_landed_fetches(Landing(spark, data_dir))).drop(
        "fetch_id", "rejects"
    )


def observation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the latest downloads against the store to find added dates, revised values and withdrawn dates."""
    payloads_df = Landing(spark, data_dir).fetches(SERIES_PAYLOADS)
    return changes.detect_value_changes(Store(spark, data_dir).values(), payloads_df)
