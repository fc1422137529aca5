"""Analytics over the full operation log: daily health, error patterns, outages, retries and update intervals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.frequency import frequency_class
from seriesmill.functions.log import (
    ALERT_THRESHOLD,
    DAILY_UPDATE,
    RETRY_LIMIT,
    SYSTEM,
    is_series_log,
    is_error,
    is_retry,
    is_successful_update,
    is_success,
    log_day,
    message_pattern,
    rate,
    status_counts,
    error_rate_severity,
)
from seriesmill.functions.text import null_if_empty
from seriesmill.functions.times import seconds_between
from seriesmill.operators.fetch_choice import FETCH_ORDER
from seriesmill.operators.keyed import union_by_name
from seriesmill.operators.refresh import OUTCOMES
from seriesmill.operators.screening import fetch_state
from seriesmill.operators.timeline import Timeline, asof_join, runs
from seriesmill.sources.scratch import materialize

LOG_ORDER = ("timestamp", "id")

_SKETCHES_PER_MERGE = 1_000
_RUN_SUMMARY_PATTERN = r"\Aupdated=(\d{1,9}) skipped=(\d{1,9}) failed=(\d{1,9})\z"


def _aggregate_rolling_week(
    daily: DataFrame, daily_columns: Sequence[str], *weekly_aggs: Column
) -> DataFrame:
    """Return each ``day`` with its ``daily_columns`` and ``weekly_aggs`` over the 7-day window ending on that day."""
    is_current_day = F.col("later") == 0
    daily_values = [
        F.max(F.when(is_current_day, F.col(name))).alias(name) for name in daily_columns
    ]
    return (
        daily.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "later").alias("day"))
        .agg(F.bool_or(is_current_day).alias("occurs"), *daily_values, *weekly_aggs)
        .filter("occurs")
        .drop("occurs")
    )


def compute_daily_health(log: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Compute the report's key metrics for each day in the log, including the rolling 7-day error rate."""
    per_series = log.groupBy(log_day().alias("day"), "series_id").agg(*status_counts())
    count_columns = ["total_logs", "error_count", "success_count"]
    daily = per_series.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.count_if(is_series_log() & (F.col("success_count") > 0)).alias(
            "updated_series"
        ),
    )
    weekly_rate = rate(F.sum("error_count"), F.sum("total_logs")).alias("error_rate_7d")
    error_rate = rate("error_count", "total_logs")
    return _aggregate_rolling_week(
        daily, [*count_columns, "updated_series"], weekly_rate
    ).select(
        "day",
        *count_columns,
        error_rate.alias("error_rate"),
        "error_rate_7d",
        "updated_series",
        error_rate_severity(error_rate).alias("level"),
        (F.col("error_count") >= threshold).alias("alert"),
    )


def count_errors_with_pattern(log: DataFrame) -> DataFrame:
    """Count ``errors`` per message and series, with first and last timestamps and the message's ``pattern``.

    Aggregating first means a repeated message is normalised once per series instead of once per row.
    """
    return (
        log.filter(is_error())
        .groupBy("message", "series_id")
        .agg(
            F.count("*").alias("errors"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("pattern", message_pattern())
    )


def summarise_error_patterns(log: DataFrame) -> DataFrame:
    """Return the error count, distinct message and series counts, and time range for each error message pattern."""
    return (
        count_errors_with_pattern(log.filter("message IS NOT NULL"))
        .groupBy("pattern")
        .agg(
            F.sum("errors").alias("errors"),
            F.count_distinct("message").alias("messages"),
            F.count_distinct("series_id").alias("series"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_failure_episodes(log: DataFrame) -> DataFrame:
    """Group each series' consecutive errors into episodes, using the next success, if any, as the recovery time."""
    outcomes = log.filter((is_error() | is_success()) & is_series_log()).select(
        "series_id", *LOG_ORDER, is_error().alias("failed"), is_retry().alias("retry")
    )
    count_conditions = {"errors": F.lit(True), "failed_retries": F.col("retry")}
    duration = F.floor(seconds_between(F.col("valid_from"), F.col("valid_to"))).cast(
        "long"
    )
    return (
        runs(
            Timeline.of(outcomes, ["series_id"], LOG_ORDER),
            ["failed"],
            count_conditions,
        )
        .filter("failed")
        .select(
            "series_id",
            # Error runs and success runs alternate.
            F.expr("int((run_no + 1) DIV 2) AS episode_no"),
            F.col("valid_from").alias("started_at"),
            *count_conditions,
            F.col("valid_to").alias("recovered_at"),
            duration.alias("seconds_to_recover"),
        )
    )


def compute_retry_effectiveness(
    log: DataFrame, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Compute the retry success rate by attempt number, with attempts numbered per series and day.

    Only retries within ``retry_limit`` are ranked, which Spark does map-side. Later attempts share one overflow
    bucket, computed by subtracting the ranked retries from the totals.
    """
    retries = log.filter(is_retry() & is_series_log()).select(
        "series_id",
        *LOG_ORDER,
        log_day().alias("day"),
        is_success().cast("int").alias("succeeded"),
    )
    attempt = F.row_number().over(
        Window.partitionBy("series_id", "day").orderBy(*LOG_ORDER)
    )
    within_limit = retries.withColumn("attempt", attempt).filter(
        F.col("attempt") <= retry_limit
    )
    overflow = retry_limit + 1
    signed_retries = union_by_name(
        retries.selectExpr(
            "series_id", "succeeded", f"{overflow} AS attempt", "1 AS sign"
        ),
        within_limit.selectExpr(
            "series_id",
            "succeeded",
            f"stack(2, attempt, 1, {overflow}, -1) AS (attempt, sign)",
        ),
    )
    per_series = signed_retries.groupBy("attempt", "series_id").agg(
        F.sum("sign").alias("retries"), F.expr("sum(sign * succeeded) AS successes")
    )
    return (
        per_series.filter("retries > 0")
        .groupBy("attempt")
        .agg(
            F.sum("retries").alias("retries"),
            F.sum("successes").alias("successes"),
            F.count("*").alias("series"),
        )
        .withColumn("success_rate", rate("successes", "retries"))
    )


def reconcile_runs(log: DataFrame) -> DataFrame:
    """Reconcile each day's run summary counts against the updates actually logged, excluding retries."""
    is_run = (F.col("series_id") == SYSTEM) & (F.col("action") == DAILY_UPDATE)
    is_finished_run = is_run & is_success()
    is_parseable = F.coalesce(
        F.col("message").rlike(_RUN_SUMMARY_PATTERN), F.lit(False)
    )

    def sum_reported(group: int) -> Column:
        reported_count = F.regexp_extract(
            "message", _RUN_SUMMARY_PATTERN, group
        ).try_cast("long")
        return F.zeroifnull(F.sum(F.when(is_finished_run, reported_count)))

    return (
        log.groupBy(log_day().alias("day"))
        .agg(
            F.count_if(is_finished_run).alias("runs"),
            F.count_if(is_run & is_error()).alias("failed_runs"),
            F.count_if(is_finished_run & ~is_parseable).alias("unreadable"),
            *[
                sum_reported(group).alias(f"reported_{outcome}")
                for group, outcome in enumerate(OUTCOMES, 1)
            ],
            (
                F.count_if(is_successful_update())
                - F.count_if(is_retry() & is_success())
            ).alias("logged_updated"),
        )
        .withColumn("agrees", F.col("reported_updated") == F.col("logged_updated"))
    )


def compute_error_rates_by_source(log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the error rate per data source and frequency class. The log is aggregated by series before the join."""
    source = F.coalesce(null_if_empty(F.col("data_source")), F.lit("unknown"))
    return (
        log.filter(is_series_log())
        .groupBy("series_id")
        .agg(*status_counts())
        .join(metadata, "series_id", "left")
        .groupBy(
            source.alias("data_source"),
            frequency_class(F.col("frequency")).alias("frequency_class"),
        )
        .agg(
            F.sum("total_logs").alias("total_logs"),
            F.sum("error_count").alias("error_count"),
            F.count("*").alias("series"),
            F.count_if(F.col("error_count") > 0).alias("failing_series"),
        )
        .withColumn("error_rate", rate("error_count", "total_logs"))
    )


def attribute_errors(
    log: DataFrame, pages: DataFrame, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """As-of join each series error to the preceding fetch of its page. ``page_state`` is ``none`` if unmatched."""
    errors = log.filter(is_error() & is_series_log()).select(
        "id", "series_id", "timestamp"
    )
    fetches = materialize(
        pages.select(
            "series_id", *FETCH_ORDER, fetch_state().alias("state")
        ).distinct(),
        "fetches",
    )
    return asof_join(
        errors, fetches, ["series_id"], LOG_ORDER, FETCH_ORDER, tolerance
    ).select(
        *errors.columns,
        "match.fetch_id",
        F.coalesce("match.state", F.lit("none")).alias("page_state"),
    )


def estimate_updated_series(log: DataFrame) -> DataFrame:
    """Count successes per day and estimate the distinct series updated that day and over a rolling 7-day window.

    The weekly estimate merges daily HyperLogLog sketches with 2^14 buckets (0.8% standard error).
    """
    daily = (
        log.filter(is_success() & is_series_log())
        .groupBy(log_day().alias("day"))
        .agg(
            F.count("*").alias("successes"),
            F.hll_sketch_agg("series_id", 14).alias("sketch"),
        )
        .withColumn("series_1d", F.hll_sketch_estimate("sketch"))
    )
    weekly_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "series_7d"
    )
    return _aggregate_rolling_week(daily, ["successes", "series_1d"], weekly_estimate)


def estimate_frequent_errors(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Find frequent error messages (heavy hitters) using bounded-size sketches.

    The result includes every message that accounts for at least ``share`` of the errors, and none below ``share / 2``.
    A frequent-items sketch with n counters has an error of at most 3.5/n of its row count. With n = 40/share this is
    well under ``share / 4``, so a threshold of ``0.75 * share`` meets both guarantees.

    Per-task sketches are merged in groups so that no single task merges them all. The groups' estimates and error
    bounds are both additive.
    """
    num_counters = math.ceil(40 / share)
    sketches = (
        log.filter(is_error() & F.col("message").isNotNull())
        .groupBy(F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"))
        .agg(
            F.expr(f"approx_top_k(message, {num_counters}, {num_counters}) AS top"),
            F.count("*").alias("errors"),
        )
    )
    sketches = materialize(sketches.select("top", "errors"), "sketches")
    return (
        sketches.select(F.inline("top").alias("message", "estimate"))
        .groupBy("message")
        .agg(F.sum("estimate").alias("estimated_count"))
        .withColumn("total_errors", sketches.agg(F.sum("errors")).scalar())
        .filter(F.col("estimated_count") >= 0.75 * share * F.col("total_errors"))
    )


def estimate_update_gaps(log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 hours between a series' consecutive updates, per frequency class."""
    updates = log.filter(
        is_successful_update() & F.col("series_id").isNotNull()
    ).select("series_id", *LOG_ORDER)
    lagged = (
        Timeline.of(updates, ["series_id"], LOG_ORDER)
        .looking_back(last={"previous": F.col("timestamp")})
        .rows
    )
    microseconds = (
        seconds_between(F.col("previous"), F.col("timestamp")) * 1_000_000
    ).cast("long")
    hours = microseconds / 3_600_000_000
    frequency_classes = metadata.select(
        "series_id", frequency_class(F.col("frequency")).alias("frequency_class")
    )
    percents = (50, 90, 99)
    return (
        lagged.filter("previous IS NOT NULL")
        .join(frequency_classes, "series_id")
        .groupBy("frequency_class")
        .agg(
            F.count("*").alias("gaps"),
            F.percentile_approx(hours, [p / 100 for p in percents], 1000).alias(
                "hours"
            ),
        )
        .select(
            "frequency_class",
            "gaps",
            *[F.col("hours")[i].alias(f"p{p}_hours") for i, p in enumerate(percents)],
        )
    )
