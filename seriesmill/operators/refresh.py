"""Determine which series need a download and compute the refresh outcome for each."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.frequency import (
    CHECK_INTERVAL_DAYS,
    REFRESH_PRIORITY,
    lookup_by_frequency,
    is_frequent,
)
from seriesmill.functions.text import has_text
from seriesmill.functions.times import moment, parse_strict_timestamp
from seriesmill.operators.catalogue import get_listed_ids
from seriesmill.operators.deliveries import to_stored_metadata
from seriesmill.operators.downloads import Fetches
from seriesmill.operators.ordering import top_n_rows
from seriesmill.sources.schemas import (
    DESCRIPTION_FIELDS,
    SERIES_METADATA,
    SERIES_PAYLOADS,
)

OUTCOMES = ("updated", "skipped", "failed")


def find_overdue_series(
    metadata: DataFrame, as_of: datetime, min_days: int | None = None
) -> DataFrame:
    """Return frequently published series, excluding any with a valid ``last_checked`` within ``min_days``, if given."""
    last_checked = parse_strict_timestamp(F.col("last_checked"))
    frequent_df = metadata.filter(is_frequent(F.col("frequency")))
    if min_days is not None:
        frequent_df = frequent_df.filter(
            last_checked.isNull()
            | (last_checked < moment(as_of - timedelta(days=min_days)))
        )
    days_since_check = F.extract(F.lit("DAY"), moment(as_of) - last_checked)
    return frequent_df.select(
        "series_id",
        "frequency",
        "last_checked",
        days_since_check.alias("days_since_check"),
    )


def candidates(metadata: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the refresh candidates, each with its ``priority`` and ``stored`` metadata row.

    With a limit, return the top series numbered by ``rank``: most frequently published first, then least recently
    checked. Without one, return all frequently published series, unsorted.
    """
    priority = lookup_by_frequency(F.col("frequency"), REFRESH_PRIORITY)
    frequent_df = metadata.filter(is_frequent(F.col("frequency"))).select(
        "series_id",
        priority.alias("priority"),
        F.struct(*SERIES_METADATA.columns).alias("stored"),
    )
    if not limit or limit < 0:
        return frequent_df.withColumn("rank", F.lit(None).cast("int"))
    order_by = [
        "priority",
        parse_strict_timestamp(F.col("stored.last_checked")).asc_nulls_first(),
        "series_id",
    ]
    return top_n_rows(frequent_df, order_by, limit, "rank").withColumn(
        "rank", F.col("rank").cast("int")
    )


def needs_update() -> Column:
    return ~F.col("reason").isin("recent", "unchanged")


def _with_refresh_reason(
    series: DataFrame, as_of: datetime, fetches: Fetches, fields: Sequence[str] = ()
) -> DataFrame:
    """Add ``interval_days``, the ``reason`` to download or skip and, unless that is ``recent``, the page ``fields``.

    Input rows must have a ``stored`` metadata struct, null for a new series. Update timestamps are compared as strings,
    so any difference counts as a change. If they can't be compared, the series needs a download.
    """
    last_checked = F.col("_checked")
    stored_updated = F.col("stored.last_updated")
    page_updated = F.col("stamp")
    is_recent = F.coalesce(
        last_checked > moment(as_of) - F.make_dt_interval(F.col("interval_days")),
        F.lit(False),
    )
    reason = (
        F.when(F.col("stored.series_id").isNull(), "new")
        .when(last_checked.isNull(), "bad_last_checked")
        .when(is_recent, "recent")
        .when(F.expr("has_page IS NOT TRUE"), "page_unavailable")
        .when(page_updated.isNull() | ~has_text(stored_updated), "undetermined")
        .when(page_updated != stored_updated, "changed")
        .otherwise("unchanged")
    )
    schedule_df = series.withColumns(
        {
            "interval_days": lookup_by_frequency(
                F.col("stored.frequency"), CHECK_INTERVAL_DAYS, default=1
            ),
            "_checked": parse_strict_timestamp(F.col("stored.last_checked")),
        }
    )
    return (
        fetches.with_page(schedule_df, ~is_recent, [*fields, "stamp"])
        .withColumn("reason", reason)
        .drop("_checked")
    )


def build_refresh_plan(
    metadata: DataFrame, series_list: DataFrame, pages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return whether each stored or listed series needs a download, with the reason."""
    stored = F.struct("series_id", "frequency", "last_updated", "last_checked")
    series = metadata.select("series_id", stored.alias("stored"))
    series = series.unionByName(
        get_listed_ids(series_list).distinct().join(metadata, "series_id", "left_anti"),
        True,
    )
    plan_df = _with_refresh_reason(
        series, as_of, Fetches(pages, SERIES_PAYLOADS.empty(pages.sparkSession))
    )
    return plan_df.select(
        "series_id", "interval_days", "reason", needs_update().alias("needs_update")
    )


def build_refresh_records(
    metadata: DataFrame, fetches: Fetches, as_of: datetime, limit: int | None = None
) -> DataFrame:
    """Build a refresh record for each series returned by ``candidates``.

    Each record has a ``reason``, an ``outcome`` and the columns of a download record. Pages are read only for series
    due for a check, and payloads only for those that need an update.
    """
    candidates_df = candidates(metadata, limit)
    status = F.col("status")
    plan_df = _with_refresh_reason(candidates_df, as_of, fetches, DESCRIPTION_FIELDS)
    downloads_df = fetches.with_download(plan_df, needs_update())
    outcome = (
        F.when(status == "ok", "updated")
        .when(status.isin("no_page", "no_data"), "failed")
        .otherwise("skipped")
    )
    return downloads_df.select(
        *candidates_df.columns,
        "reason",
        outcome.alias("outcome"),
        "status",
        *DESCRIPTION_FIELDS,
        "points",
        "data",
        "fetch_id",
        "rejects",
    )


def get_downloaded_metadata(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return replacement metadata rows for series whose download status is ``ok``."""
    return to_stored_metadata(records.filter("status = 'ok'"), as_of)


def mark_unchanged_as_checked(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return the stored rows of unchanged series with ``last_checked`` set to ``as_of``.

    Series skipped as recent keep their timestamp: updating it nightly would stop intervals over a day from elapsing.
    """
    unchanged_df = records.filter("reason = 'unchanged'").select("stored.*")
    return unchanged_df.withColumn("last_checked", F.lit(as_of.isoformat()))


def tally(outcomes: DataFrame) -> DataFrame:
    """Return one row with the ``total`` number of refresh candidates and a count per outcome."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return outcomes.agg(F.count("*").alias("total"), *counts)
