"""Data quality queries for the stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import quality
from seriesmill.queries.standard import AS_OF_TIME
from seriesmill.sources.store import Store


def store_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose rows are inconsistent across the store's three tables, and report each issue."""
    store = Store(spark, data_dir)
    return quality.find_inconsistencies(
        store.metadata(), store.values(), store.log(), AS_OF_TIME
    )


def series_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored series: date range, missing values, value range and latest value."""
    return quality.profile_series(Store(spark, data_dir).values())


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in stored series, where consecutive dates are further apart than the frequency allows."""
    store = Store(spark, data_dir)
    return quality.gaps(store.values(), store.metadata())


def frequency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' stored frequency with its observed date intervals, to detect incorrect Monthly defaults."""
    store = Store(spark, data_dir)
    return quality.audit_frequencies(store.values(), store.metadata())


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are still being refreshed but have had no new observation for about three periods."""
    store = Store(spark, data_dir)
    return quality.find_stale_series(store.values(), store.metadata(), AS_OF_TIME)


def duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series stored under multiple ids with identical observations, which need only one download."""
    return quality.duplicates(Store(spark, data_dir).values())


def observation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stored values that change far more than is typical for their series, such as unit or sign errors."""
    return quality.detect_outliers(Store(spark, data_dir).values())


def quarterly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series published at least quarterly to a common quarterly calendar for comparison."""
    store = Store(spark, data_dir)
    return quality.build_quarterly_panel(store.values(), store.metadata())
