"""Predict whether a retry will succeed, so that the retry budget is spent on likely successes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.frequency import frequency_class
from seriesmill.functions.log import (
    is_series_log,
    is_error,
    is_retry,
    is_success,
    message_pattern,
)
from seriesmill.functions.times import moment
from seriesmill.models.chances import Predictions, predict_probabilities
from seriesmill.operators.keyed import union_by_name
from seriesmill.operators.timeline import Timeline
from seriesmill.sources.scratch import materialize

# Prevent label leakage: a successful retry logs an UPDATE row just before its RETRY row.
_FEATURE_CUTOFF_INTERVAL = "INTERVAL 1 MINUTE"

# The series' last log event, the error that triggered the retries, prior retry count and success rate, and frequency.
FEATURE_GROUPS = (
    ("last_event",),
    ("last_cause",),
    ("experience", "record"),
    ("declared",),
)


def build_retry_examples(log_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Build one example per retry, with a ``succeeded`` label and ``FEATURE_GROUPS`` columns as of a minute earlier."""
    series_log_df = log_df.filter(is_series_log())
    history_df = series_log_df.select(
        "series_id",
        "id",
        F.col("timestamp").alias("at"),
        F.lit(False).alias("is_example"),
        F.concat_ws(" ", "action", "status").alias("event"),
        F.when(is_error() & ~is_retry(), message_pattern()).alias("cause"),
        is_retry().cast("int").alias("retry"),
        (is_retry() & is_success()).cast("int").alias("good_retry"),
    )
    examples_df = series_log_df.filter(is_retry()).select(
        "series_id",
        "id",
        F.expr(f"timestamp - {_FEATURE_CUTOFF_INTERVAL} AS at"),
        F.lit(True).alias("is_example"),
        "timestamp",
        is_success().alias("succeeded"),
    )
    timeline = Timeline.of(
        union_by_name(history_df, examples_df),
        ["series_id"],
        ["at", "is_example", "id"],
    ).looking_back(
        last={"last_event": F.col("event"), "last_cause": F.col("cause")},
        sums={"retries": F.col("retry"), "good_retries": F.col("good_retry")},
    )
    frequencies_df = metadata_df.select(
        "series_id", frequency_class(F.col("frequency")).alias("declared")
    )
    return (
        timeline.rows.filter("is_example")
        .join(frequencies_df, "series_id", "left")
        .selectExpr(
            "id",
            "series_id",
            "timestamp",
            "succeeded",
            "last_event",
            "last_cause",
            "least(floor(log2(retries + 1)), 4) AS experience",
            "floor(5 * (good_retries + 1) / (retries + 2)) AS record",
            "declared",
        )
    )


def predict_retry_success(
    log_df: DataFrame, metadata_df: DataFrame, split_time: datetime
) -> Predictions:
    """Train on retries before ``split_time`` and predict the success ``probability`` of the remaining retries."""
    examples_df = materialize(build_retry_examples(log_df, metadata_df), "retries")
    is_train = F.col("timestamp") < moment(split_time)
    test_df = examples_df.filter(~is_train).drop("timestamp")
    return predict_probabilities(
        examples_df.filter(is_train), test_df, "succeeded", FEATURE_GROUPS
    )
