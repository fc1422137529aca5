"""Monitoring metrics: store statistics, recent errors, retry budgets, the daily report and alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.log import (
    ALERT_THRESHOLD,
    RETRY_LIMIT,
    is_series_log,
    is_error,
    is_recent,
    is_retry,
    is_success,
    log_sort_key,
    rate,
    status_counts,
    error_rate_severity,
)
from seriesmill.functions.text import null_if_empty
from seriesmill.functions.times import truncate_to_seconds
from seriesmill.operators.keyed import top_k_by_count, combine_aggregates, union_by_name
from seriesmill.operators.ordering import with_row_number

# Columns that each store table must have to pass the integrity check.
REQUIRED_COLUMNS = {
    "series_metadata": (
        "series_id",
        "title",
        "frequency",
        "units",
        "seasonal_adjustment",
        "last_updated",
        "last_checked",
    ),
    "series_values": ("series_id", "date", "value"),
    "update_log": ("id", "timestamp", "series_id", "action", "status", "message"),
}

REPORT_LIST_LENGTH = 10
ALERT_LIST_LENGTH = 5
REPORT_SCHEMA = "section string, rank int, item string, value double, level string"


def find_integrity_issues(
    columns_by_table: Mapping[str, Sequence[str] | None],
) -> list[str]:
    """List missing tables and required columns, given each table's columns (None if the table does not exist)."""
    issues = []
    for table, required in REQUIRED_COLUMNS.items():
        columns = columns_by_table.get(table)
        if columns is None:
            issues.append(f"missing table {table}")
        else:
            issues += [
                f"missing column {table}.{name}"
                for name in required
                if name not in columns
            ]
    return issues


def _count_store_rows(metadata: DataFrame, values: DataFrame) -> list[DataFrame]:
    return [
        metadata.agg(F.count("*").alias("series_count")),
        values.agg(F.count("*").alias("values_count")),
    ]


def build_integrity_record(
    issues: list[str], metadata: DataFrame, values: DataFrame
) -> DataFrame:
    """Build one row with the ``find_integrity_issues`` result, ``tables_ok``, and the series and observation counts."""
    return combine_aggregates(*_count_store_rows(metadata, values)).select(
        F.lit(issues).cast("array<string>").alias("issues"),
        F.lit(not issues).alias("tables_ok"),
        "*",
    )


def frequency_distribution(metadata: DataFrame) -> DataFrame:
    """Return one row listing each raw frequency value with its label and series count, most common first.

    The array has one entry per distinct spelling, and a portal only has a few dozen.
    """
    entries = _collect_sorted(F.struct("frequency", "label", "count"), F.col("order"))
    return _count_by_frequency(metadata).agg(entries.alias("frequency_distribution"))


def _count_by_frequency(metadata: DataFrame) -> DataFrame:
    label = F.coalesce(null_if_empty(F.col("frequency")), F.lit("unknown"))
    sort_key = F.struct(-F.col("count"), F.col("frequency").isNull(), "frequency")
    return (
        metadata.groupBy("frequency")
        .count()
        .withColumns({"label": label, "order": sort_key})
    )


def _collect_sorted(entry: Column, sort_key: Column) -> Column:
    """Aggregate entries into an array ordered by ``sort_key``, skipping null keys. Intended for small lists."""
    keyed_entry = F.when(
        sort_key.isNotNull(), F.struct(sort_key.alias("order"), entry.alias("entry"))
    )
    return F.sort_array(F.collect_list(keyed_entry))["entry"]


def compute_store_statistics(
    metadata: DataFrame, values: DataFrame, log: DataFrame
) -> DataFrame:
    """Return one row with the store's row counts, latest success timestamp and frequency distribution."""
    last_update = log.filter(is_success()).agg(
        truncate_to_seconds(F.max("timestamp")).alias("last_update")
    )
    return combine_aggregates(
        *_count_store_rows(metadata, values),
        last_update,
        frequency_distribution(metadata),
    )


def get_recent_entries(log: DataFrame, as_of: datetime, days: int = 1) -> DataFrame:
    """Return the log entries from the last ``days`` days, with a ``rank`` that starts at the newest."""
    ranked = with_row_number(
        log.filter(is_recent(as_of, days)), [F.desc("timestamp"), F.desc("id")], "rank"
    )
    return ranked.select("rank", *log.columns)


def analyse_errors(
    log: DataFrame,
    as_of: datetime,
    windows: Sequence[int] = (1, 7),
    top_k: int = REPORT_LIST_LENGTH,
) -> DataFrame:
    """Compute totals, the error rate, and the top error messages and series for each lookback window of ``days``.

    Run-level entries are included, so SYSTEM can appear among the affected series.
    """
    row_windows = F.array(*[F.when(is_recent(as_of, days), days) for days in windows])
    df = (
        log.filter(is_recent(as_of, max(windows)))
        .withColumn("days", F.explode(row_windows))
        .filter("days IS NOT NULL")
    )
    dimensions = {"messages": F.col("message"), "series": F.col("series_id")}
    partial_results = union_by_name(
        log.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(windows))).alias("days")
        ),
        df.groupBy("days").agg(*status_counts()),
        top_k_by_count(df.filter(is_error()), dimensions, top_k, per=["days"]),
    )

    def collect_top_items(dimension: str, item_alias: str, count_alias: str) -> Column:
        entry = F.struct(
            F.col("item").alias(item_alias), F.col("count").alias(count_alias)
        )
        return _collect_sorted(entry, F.when(F.col("list") == dimension, F.col("rank")))

    return partial_results.groupBy("days").agg(
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("total_logs", "error_count", "success_count")
        ],
        rate(F.sum("error_count"), F.sum("total_logs")).alias("error_rate"),
        collect_top_items("messages", "message", "count").alias("most_common_errors"),
        collect_top_items("series", "series_id", "error_count").alias(
            "affected_series"
        ),
    )


def build_alert_record(
    log: DataFrame, as_of: datetime, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Build one row flagging whether the last day's error count reaches ``threshold``, with the top errors if so."""
    should_alert = F.col("error_count") >= threshold
    list_length = F.when(should_alert, ALERT_LIST_LENGTH).otherwise(0)
    return analyse_errors(log, as_of, [1], ALERT_LIST_LENGTH).select(
        should_alert.alias("alert"),
        "total_logs",
        "error_count",
        "success_count",
        "error_rate",
        F.slice("most_common_errors", 1, list_length).alias("top_messages"),
        F.slice("affected_series", 1, list_length).alias("top_series"),
    )


def compute_retry_budgets(
    log: DataFrame, as_of: datetime, days: int = 1, retry_limit: int = RETRY_LIMIT
) -> DataFrame:
    """Flag whether each series with a recent error is ``eligible`` for a retry and whether it has ``recovered``."""
    last_error, last_success = (
        F.max(F.when(status, log_sort_key())) for status in (is_error(), is_success())
    )
    return (
        log.filter(is_recent(as_of, days) & is_series_log())
        .groupBy("series_id")
        .agg(
            F.count_if(is_error()).alias("errors"),
            F.count_if(is_retry()).alias("retries"),
            (F.count_if(is_retry()) < retry_limit).alias("eligible"),
            F.coalesce(last_success > last_error, F.lit(False)).alias("recovered"),
        )
        .filter("errors > 0")
    )


def _build_report_summary(
    metadata: DataFrame, values: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    recent_updates = log.filter(is_recent(as_of, 1) & is_success() & is_series_log())
    window_aggs = []
    for days in (1, 7):
        in_window = is_recent(as_of, days)
        error_count = F.count_if(in_window & is_error())
        window_aggs += [
            F.count_if(in_window & is_success()).alias(f"success_{days}d"),
            error_count.alias(f"errors_{days}d"),
            rate(error_count, F.count_if(in_window)).alias(f"rate_{days}d"),
        ]
    metrics = combine_aggregates(
        *_count_store_rows(metadata, values),
        recent_updates.agg(F.count_distinct("series_id").alias("updated_series")),
        log.filter(is_recent(as_of, 7)).agg(*window_aggs),
    )
    stack_args = ", ".join(
        f"{rank}, '{name}', double({name})"
        for rank, name in enumerate(metrics.columns, 1)
    )
    level = F.when(F.col("item") == "rate_1d", error_rate_severity(F.col("value")))
    return metrics.selectExpr(
        f"stack({len(metrics.columns)}, {stack_args}) AS (rank, item, value)"
    ).select(F.lit("summary").alias("section"), "*", level.alias("level"))


def build_daily_report(
    metadata: DataFrame,
    values: DataFrame,
    log: DataFrame,
    issues: list[str],
    as_of: datetime,
) -> DataFrame:
    """Build the daily report as ``REPORT_SCHEMA`` rows. Empty sections are omitted."""
    is_recent_error = is_error() & is_recent(as_of, 1)
    is_update = is_success() & is_series_log()
    error_dimensions = {
        "top_errors": F.col("message"),
        "top_failing": F.col("series_id"),
    }
    # Use two scans so that the large one, over all successes, can prune the message column.
    top_lists = top_k_by_count(
        log.filter(is_recent_error), error_dimensions, REPORT_LIST_LENGTH
    ).union(
        top_k_by_count(
            log.filter(is_update),
            {"top_updated": F.col("series_id")},
            REPORT_LIST_LENGTH,
        )
    )
    frequencies = with_row_number(_count_by_frequency(metadata), ["order"], "rank")
    sections = [
        _build_report_summary(metadata, values, log, as_of),
        top_lists.selectExpr("list AS section", "rank", "item", "count AS value"),
        frequencies.selectExpr(
            "'frequencies' AS section",
            "int(rank) AS rank",
            "label AS item",
            "count AS value",
        ),
    ]
    if issues:
        issue_rows = log.sparkSession.range(1, numPartitions=1).select(
            F.posexplode(F.lit(issues))
        )
        sections.append(
            issue_rows.selectExpr(
                "'issues' AS section", "pos + 1 AS rank", "col AS item"
            )
        )
    return union_by_name(*sections)


def with_alert_line(report: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Append an ``alert`` row to the report if the last day's error count reaches ``threshold``."""
    breach = report.filter("section = 'summary' AND item = 'errors_1d'").filter(
        F.col("value") >= threshold
    )
    return report.union(breach.selectExpr("'alert'", "1", "item", "value", "'error'"))
