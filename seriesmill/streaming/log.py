"""Streaming jobs for incoming log files.

Log rows can arrive days late and must not be dropped, so these streams use no watermark. They limit state size by
aggregating hourly instead of by sliding window, tracking only failing series, or keeping state in tables instead of
Spark's state store.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.log import (
    ALERT_THRESHOLD,
    ERROR,
    RETRY_LIMIT,
    SUCCESS,
    is_series_log,
    is_error,
    is_retry,
    is_success,
    log_day,
    log_sort_key,
)
from seriesmill.operators.keyed import union_by_name
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import UPDATE_LOG, Table
from seriesmill.sources.scratch import materialize
from seriesmill.sources.versioned import Changes, VersionedTables
from seriesmill.streaming.runner import (
    commit_batches,
    run_available_now,
    union_with_existing_rows,
    with_rocksdb_state,
    with_state_partitions,
)

WINDOW_HOURS = 24

_HOURLY_STATE_PARTITIONS = 4
_WINDOW_TYPES = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "total_logs": "bigint",
    "error_count": "bigint",
}
_POSITION_TYPE = "struct<timestamp: timestamp_ntz, id: bigint>"

ERROR_WINDOWS = Table("error_windows", {**_WINDOW_TYPES, "alert": "boolean"})
WINDOW_ALERTS = Table("window_alerts", _WINDOW_TYPES)
RETRY_COUNTS = Table(
    "retry_counts",
    {
        "series_id": "string",
        "day": "date",
        "errors": "bigint",
        "retries": "bigint",
        "state": "string",
    },
    key=("series_id", "day"),
)
SERIES_HEALTH = Table(
    "series_health",
    {
        "series_id": "string",
        "last_row": _POSITION_TYPE,
        "last_success_row": _POSITION_TYPE,
        "errors_since": "bigint",
    },
    key=("series_id",),
)
# Errors that had no later success at the time they were ingested.
OPEN_ERRORS = Table("open_errors", {"series_id": "string", "position": _POSITION_TYPE})


def append_log(landing: Landing, output: str) -> DataFrame:
    """Append incoming rows to the ``update_log`` table in ``output``, partitioned by ``day``, and return the table.

    Spark's file sink tracks the files of committed batches, so a restart produces no duplicates. A ``Store`` at
    ``output`` reads this table as its log, so all log analyses can run on it.
    """
    rows = landing.stream(UPDATE_LOG).withColumn("day", log_day())
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", UPDATE_LOG.path_in(output))
    )
    run_available_now(writer, f"{output}/checkpoints/log")
    return landing.spark.read.schema(rows.schema).parquet(UPDATE_LOG.path_in(output))


def watch_error_windows(
    landing: Landing, output: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Maintain log and error counts for 24-hour windows that slide hourly, and record each alerting window once.

    The stream aggregates by hour, so each row is processed once instead of 24 times and state grows 8,760 rows a year.
    """
    tables = VersionedTables(landing.spark, output)
    hourly_counts = (
        replace(
            landing,
            spark=with_state_partitions(landing.spark, _HOURLY_STATE_PARTITIONS),
        )
        .stream(UPDATE_LOG)
        .groupBy(F.window("timestamp", "1 hour"))
        .agg(
            F.count("*").alias("total_logs"),
            F.count_if(is_error()).alias("error_count"),
        )
    )

    def build_changes(batch: DataFrame) -> Changes:
        hour_offset = F.explode(F.sequence(F.lit(0), F.lit(WINDOW_HOURS - 1)))
        windows = (
            batch.withColumn("back", hour_offset)
            .groupBy(
                (F.col("window.start") - F.make_dt_interval(hours="back")).alias(
                    "window_start"
                )
            )
            .agg(
                F.sum("total_logs").alias("total_logs"),
                F.sum("error_count").alias("error_count"),
            )
            .withColumn(
                "window_end",
                F.col("window_start") + F.make_dt_interval(hours=F.lit(WINDOW_HOURS)),
            )
            .withColumn("alert", F.col("error_count") >= threshold)
        )
        windows = materialize(windows, "windows")
        new_alerts = windows.filter("alert").join(
            tables.read(WINDOW_ALERTS), "window_start", "left_anti"
        )
        return Changes(
            merge={WINDOW_ALERTS: new_alerts}, replace={ERROR_WINDOWS: windows}
        )

    commit_batches(hourly_counts, tables, ERROR_WINDOWS.name, build_changes, "complete")
    return tables.read(ERROR_WINDOWS)


def track_retry_counts(
    landing: Landing, output: str, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Track daily error and retry counts per series, with a retry status of ``clear``, ``eligible`` or ``exhausted``.

    Streaming state has one row per failing series and day and is never evicted, so it is stored off-heap in RocksDB.
    """
    tables = VersionedTables(landing.spark, output)
    has_retries_left = F.col("retries") < retry_limit
    retry_status = (
        F.when(F.col("errors") == 0, "clear")
        .when(has_retries_left, "eligible")
        .otherwise("exhausted")
    )
    counts = (
        replace(landing, spark=with_rocksdb_state(landing.spark))
        .stream(UPDATE_LOG)
        .filter(is_series_log() & (is_error() | is_retry()))
        .groupBy("series_id", log_day().alias("day"))
        .agg(
            F.count_if(is_error()).alias("errors"),
            F.count_if(is_retry()).alias("retries"),
        )
        .withColumn("state", retry_status)
    )

    def build_changes(batch: DataFrame) -> Changes:
        # Materialize the batch, since reading it twice would load and commit its state again.
        return Changes({RETRY_COUNTS: materialize(batch, "counts")})

    commit_batches(counts, tables, RETRY_COUNTS.name, build_changes, "update")
    return tables.read(RETRY_COUNTS)


def track_series_health(landing: Landing, output: str) -> DataFrame:
    """Track each series' latest status, last success and error count since that success, in event-time order.

    A late success can fall between errors that were already counted, so the errors after each series' last success
    must be retained. They are stored as table rows rather than a list in per-key state, as one series may have
    millions. Each batch only looks up the rows of its own series.
    """
    tables = VersionedTables(landing.spark, output)
    outcomes = landing.stream(UPDATE_LOG).filter(
        is_series_log() & (is_error() | is_success())
    )
    outcomes = outcomes.select("series_id", "status", log_sort_key().alias("position"))

    def build_changes(batch: DataFrame) -> Changes:
        position = F.col("position")
        is_open = "last_success_row IS NULL OR position > last_success_row"
        batch_positions = batch.groupBy("series_id").agg(
            F.max(position).alias("last_row"),
            F.max(F.when(is_success(), position)).alias("last_success_row"),
        )
        positions = union_with_existing_rows(
            batch_positions, tables, SERIES_HEALTH
        ).groupBy("series_id")
        positions = materialize(
            positions.agg(
                *[F.max(name).alias(name) for name in batch_positions.columns[1:]]
            ),
            "marks",
        )
        new_errors = materialize(
            batch.filter(is_error()).join(positions, "series_id").filter(is_open),
            "errors",
        )
        open_errors = union_by_name(
            new_errors,
            tables.read(OPEN_ERRORS).join(positions, "series_id").filter(is_open),
        )
        error_counts = open_errors.groupBy("series_id").agg(
            F.count("*").alias("errors_since")
        )
        health = materialize(
            positions.join(error_counts, "series_id", "left").fillna(0, "errors_since"),
            "health",
        )
        return Changes({SERIES_HEALTH: health, OPEN_ERRORS: new_errors})

    commit_batches(outcomes, tables, SERIES_HEALTH.name, build_changes)
    return tables.read(SERIES_HEALTH).select(
        "series_id",
        F.when(F.col("errors_since") == 0, SUCCESS)
        .otherwise(ERROR)
        .alias("last_status"),
        F.col("last_row.timestamp").alias("last_seen"),
        F.col("last_success_row.timestamp").alias("last_success"),
        "errors_since",
    )
