"""Constants, predicates and column expressions for the operation log."""

from __future__ import annotations

import string
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.functions.text import squeeze_spaces
from seriesmill.functions.times import moment

# The series id for run-level rows, the actions, and the two recognised statuses.
SYSTEM = "SYSTEM"
UPDATE = "UPDATE"
RETRY = "RETRY"
DAILY_UPDATE = "DAILY_UPDATE"
SUCCESS, ERROR = "SUCCESS", "ERROR"

# Maximum retries per series within the retry window, and the 24-hour error count that triggers an alert.
RETRY_LIMIT = 3
ALERT_THRESHOLD = 100

# Inclusive error rate thresholds for the warning and error severity levels.
WARNING_RATE = 0.05
ERROR_RATE = 0.2


def is_error() -> Column:
    return F.col("status") == ERROR


def is_success() -> Column:
    return F.col("status") == SUCCESS


def is_retry() -> Column:
    return F.col("action") == RETRY


def is_successful_update() -> Column:
    return (F.col("action") == UPDATE) & is_success()


def is_series_log() -> Column:
    """Return false for run-level rows and rows with a null series id."""
    return F.col("series_id").isNotNull() & (F.col("series_id") != SYSTEM)


def is_recent(as_of: datetime, days: float) -> Column:
    """Return true for rows logged since ``as_of`` minus ``days``. There is no upper bound, so later rows match too."""
    return F.col("timestamp") >= moment(as_of - timedelta(days=days))


def log_day() -> Column:
    return F.col("timestamp").cast("date")


def log_sort_key() -> Column:
    """Return the sort key for log rows: timestamp, with id as the tiebreaker."""
    return F.struct("timestamp", "id")


def message_pattern() -> Column:
    """Return the message's first line, masking the row's series id and numbers and normalising case and whitespace."""
    first_line = F.regexp_extract("message", r"\A[^\r\n]*", 0)
    without_id = F.replace(
        first_line, F.coalesce("series_id", F.lit("")), F.lit("<id>")
    )
    without_numbers = F.regexp_replace(without_id, r"\d+", "#")
    return squeeze_spaces(
        F.translate(without_numbers, string.ascii_uppercase, string.ascii_lowercase)
    )


def status_counts() -> list[Column]:
    """Return the aggregate expressions ``total_logs``, ``error_count`` and ``success_count``."""
    return [
        F.count("*").alias("total_logs"),
        F.count_if(is_error()).alias("error_count"),
        F.count_if(is_success()).alias("success_count"),
    ]


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def error_rate_severity(error_rate: Column) -> Column:
    return (
        F.when(error_rate < WARNING_RATE, "success")
        .when(error_rate < ERROR_RATE, "warning")
        .otherwise("error")
    )


def entry(
    series_id: Column, action: str, status: Column | str, message: Column | str
) -> list[Column]:
    """Build the columns of a new log row; the store adds the id and timestamp."""
    return [
        series_id.alias("series_id"),
        F.lit(action).alias("action"),
        F.lit(status).alias("status"),
        F.lit(message).alias("message"),
    ]
