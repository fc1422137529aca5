"""Combine each series' latest page and payload into a download record, ready for the store.

A record has a ``status``: ``no_page``, ``infrequent``, ``no_data`` or ``ok``. An ``ok`` record has its page's labels,
the observations in line order (``data``) and their count (``points``). ``rejects`` holds the unparseable parts of the
payload identified by ``fetch_id``. There is no fallback to older fetches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.frequency import is_frequent
from seriesmill.functions.times import moment
from seriesmill.operators.fetch_choice import (
    FETCH_ORDER,
    latest_fetch_agg,
    get_latest_fetches,
    read_chosen,
)
from seriesmill.operators.keyed import latest_per_key, union_by_name
from seriesmill.operators.pages import parse_latest_pages, with_labels
from seriesmill.operators.payloads import with_observations
from seriesmill.operators.screening import is_usable, with_markup
from seriesmill.session import run_concurrently
from seriesmill.sources.schemas import DESCRIPTION_FIELDS, REJECTED_PAYLOADS
from seriesmill.sources.scratch import materialize

_PAGE_FIELDS = (*DESCRIPTION_FIELDS, "stamp")
_PAYLOAD_FIELDS = ("data", "rejects")


@dataclass(frozen=True)
class Fetches:
    """Landed series pages and payloads. Only the required fetches are shuffled and parsed."""

    pages: DataFrame
    payloads: DataFrame

    def until(self, as_of: datetime) -> Self:
        """Return the pages and payloads fetched at or before ``as_of``."""
        had_landed = F.col("fetched_at") <= moment(as_of)
        return type(self)(
            self.pages.filter(had_landed), self.payloads.filter(had_landed)
        )

    def with_page(
        self, rows: DataFrame, condition: Column, fields: Sequence[str] = _PAGE_FIELDS
    ) -> DataFrame:
        """Add the latest page's ``fields`` to matching rows (one per series), setting ``has_page`` if it is usable."""
        pages = self._labels(rows.filter(condition), fields).withColumn(
            "has_page", F.lit(True)
        )
        # Force a sort-merge join: compressed text can look small enough to broadcast when it is far too large.
        return rows.join(pages.hint("merge"), "series_id", "left")

    def with_download(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Build download records from ``with_page`` output; ``status`` is null unless ``condition`` holds."""
        status = F.col("status")
        missing_page_case = F.when(F.expr("has_page IS NOT TRUE"), "no_page")
        page_status = missing_page_case.when(
            ~is_frequent(F.col("frequency")), "infrequent"
        ).otherwise("ok")
        # Select the payloads in the same job that reads the pages.
        payload_choices = (
            self.payloads.groupBy("series_id")
            .agg(latest_fetch_agg(self.payloads))
            .hint("merge")
        )
        classified = rows.withColumn("status", F.when(condition, page_status)).join(
            payload_choices, "series_id", "left"
        )
        choice_if_ok = F.when(status == "ok", F.col("choice"))
        records, payloads = read_chosen(
            self.payloads, classified.withColumn("choice", choice_if_ok)
        )
        parsed = self._observations(payloads).select(
            "series_id", "fetch_id", *_PAYLOAD_FIELDS
        )
        return records.join(parsed.hint("merge"), "series_id", "left").withColumns(
            {
                "status": F.when(
                    (status == "ok") & F.col("data").isNull(), "no_data"
                ).otherwise(status),
                "points": F.array_size("data").cast("long"),
            }
        )

    def parsed_for(self, run_times: Sequence[datetime]) -> ParsedFetches:
        """Parse the latest fetches as of each run time once, up front, so that those runs don't reread raw text."""
        first_run_index = F.size(
            F.filter(
                F.array(*map(moment, run_times)),
                lambda run_time: run_time < F.col("fetched_at"),
            )
        )
        landed = self.until(max(run_times))

        def get_latest_per_run(fetches: DataFrame) -> DataFrame:
            return get_latest_fetches(
                fetches.withColumn("first_run", first_run_index), per=["first_run"]
            )

        def parse_pages() -> DataFrame:
            screened = get_latest_per_run(landed.pages).withColumn(
                "html", F.when(is_usable(), F.col("html"))
            )
            parsed = with_labels(with_markup(screened)).withColumn(
                "is_usable", F.col("html").isNotNull()
            )
            return materialize(
                parsed.select("series_id", *FETCH_ORDER, "is_usable", *_PAGE_FIELDS),
                "pages",
            )

        def parse_payloads() -> DataFrame:
            parsed = with_observations(get_latest_per_run(landed.payloads))
            return materialize(
                parsed.select("series_id", *FETCH_ORDER, *_PAYLOAD_FIELDS), "payloads"
            )

        return ParsedFetches(
            *run_concurrently(self.pages.sparkSession, parse_pages, parse_payloads)
        )

    def _labels(self, series: DataFrame, fields: Sequence[str]) -> DataFrame:
        return parse_latest_pages(self.pages, series, with_labels, *fields)

    def _observations(self, payloads: DataFrame) -> DataFrame:
        return with_observations(payloads)


class ParsedFetches(Fetches):
    """Fetches whose pages and payloads are already parsed."""

    def _labels(self, series: DataFrame, fields: Sequence[str]) -> DataFrame:
        latest_pages = latest_per_key(
            self.pages.join(series, "series_id", "left_semi"),
            ["series_id"],
            FETCH_ORDER,
        )
        return latest_pages.filter("is_usable").select("series_id", *fields)

    def _observations(self, payloads: DataFrame) -> DataFrame:
        return payloads


def downloads(fetches: Fetches, series: DataFrame | None = None) -> DataFrame:
    """Build a download record for each row of ``series``, defaulting to all fetched series."""
    if series is None:
        series = union_by_name(
            fetches.pages.select("series_id"), fetches.payloads.select("series_id")
        ).distinct()
    records = fetches.with_download(
        fetches.with_page(series, F.lit(True), DESCRIPTION_FIELDS), F.lit(True)
    )
    description_columns = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in DESCRIPTION_FIELDS
    ]
    return records.select(
        "series_id",
        "status",
        *description_columns,
        "points",
        "data",
        "fetch_id",
        "rejects",
    )


def extract_downloaded_values(records: DataFrame) -> DataFrame:
    """Explode download records into one observation per series and date, keeping the last line for duplicate dates."""
    points = records.select("series_id", F.posexplode("data").alias("at", "point"))
    return points.groupBy("series_id", "point.date").agg(
        F.max_by("point.value", "at").alias("value")
    )


def extract_download_rejects(records: DataFrame) -> DataFrame:
    return records.select("fetch_id", "series_id", F.inline("rejects")).select(
        REJECTED_PAYLOADS.columns
    )
