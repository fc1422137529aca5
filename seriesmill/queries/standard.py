"""Default parameters for the predefined queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from seriesmill.portal import ROOT_URL
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store

AS_OF_TIME = datetime(2024, 1, 30, 12)

# The seven-day window ending on the as-of date, used for outage backfills and update model predictions.
LAST_DAY = AS_OF_TIME.date()
FIRST_DAY = LAST_DAY - timedelta(days=6)

SUBCATEGORY_URL = f"{ROOT_URL}1"
SINGLE_SERIES_ID = "VELTONRATE"
OVERDUE_DAYS = 7
RUN_LIMIT = 100
RETRY_MODEL_SPLIT = datetime(2024, 1, 10)


def create_working_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a branch of the store in ``data_dir`` that a query can modify."""
    return Store(spark, data_dir).branch(new_scratch_path(spark, "store"))
