"""Queries that create the store and ingest deliveries into it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import changes, deliveries
from seriesmill.plans import ingest
from seriesmill.plans.inspection import describe_store
from seriesmill.queries.standard import AS_OF_TIME, create_working_store
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import (
    INCOMING_POINTS,
    INCOMING_SERIES,
    SERIES_CATALOGUE,
)
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store


def _read_incoming_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read(INCOMING_POINTS)


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read(INCOMING_SERIES)


def store_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input rows into a new store and describe its columns and contents. Store creation is idempotent."""
    source_store = Store(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "store")).create()
    store.load(source_store.metadata(), source_store.values(), source_store.log())
    return describe_store(store.create())


def store_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivery's metadata, observations and log row to the store, and return the outcome per delivery."""
    store = create_working_store(spark, data_dir)
    return ingest.store_deliveries(
        store,
        _read_deliveries(spark, data_dir),
        _read_incoming_points(spark, data_dir),
        AS_OF_TIME,
    )


def upsert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming points by series and date, and return the store's observations."""
    store = create_working_store(spark, data_dir)
    ingest.upsert_values(store, _read_incoming_points(spark, data_dir), AS_OF_TIME)
    return store.values()


def upsert_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metadata row of each delivered series, and return the store's metadata."""
    store = create_working_store(spark, data_dir)
    ingest.upsert_metadata(store, _read_deliveries(spark, data_dir), AS_OF_TIME)
    return store.metadata()


def append_new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the incoming observations dated after their series' latest stored date."""
    return ingest.append_new_values(
        create_working_store(spark, data_dir),
        _read_incoming_points(spark, data_dir),
        AS_OF_TIME,
    )


def rejected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming points that fail validation, each with a rejection reason to report to the sender."""
    return deliveries.filter_invalid_points(
        deliveries.validate_points(_read_incoming_points(spark, data_dir))
    )


def latest_observation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored date of every known series: the high-water mark for incremental loads."""
    store = Store(spark, data_dir)
    return deliveries.get_latest_dates(
        store.values(),
        store.metadata(),
        Landing(spark, data_dir).read(SERIES_CATALOGUE),
    )


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each delivered observation with its validity interval."""
    return changes.build_value_history(_read_incoming_points(spark, data_dir))


def observations_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered observations as of one week ago, for reproducible point-in-time analysis."""
    return changes.get_values_as_of(
        _read_incoming_points(spark, data_dir), AS_OF_TIME - timedelta(days=7)
    )
