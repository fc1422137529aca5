"""Streaming jobs for incoming pages and downloads.

Results depend on event time (the fetch time) rather than arrival order, so they are unaffected by late files,
duplicate rows, batch boundaries and restarts. The required state is kept in tables, because Spark's state store would
grow unbounded without a watermark.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.text import has_text
from seriesmill.functions.times import moment
from seriesmill.operators import payloads
from seriesmill.operators.catalogue import get_listed_ids
from seriesmill.operators.fetch_choice import FETCH_ORDER
from seriesmill.operators.keyed import earliest_per_key, latest_per_key, union_by_name
from seriesmill.operators.links import LINK_ORDER, series_links
from seriesmill.operators.pages import with_labels
from seriesmill.operators.screening import is_usable, extract_usable_markup
from seriesmill.operators.timeline import asof_join
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import (
    CATALOGUE_FIELDS,
    CATEGORY_PAGES,
    REJECTED_PAYLOADS,
    SERIES_PAGES,
    SERIES_PAYLOADS,
    SERIES_VALUES,
    Table,
)
from seriesmill.sources.scratch import materialize
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import Changes, VersionedTables
from seriesmill.streaming.runner import (
    commit_batches,
    read_rows_for_series,
    repartition_batch,
    union_with_existing_rows,
)

# Maximum delay between a page fetch and its matching download.
PAIRING_WINDOW = timedelta(minutes=5)

_FETCH_TYPES = {
    "series_id": "string",
    "fetched_at": "timestamp_ntz",
    "fetch_id": "bigint",
}
_LINK_TYPES = {"fetch_id": "bigint", "link_no": "int"}

CATALOGUE_ADDITIONS = Table(
    "catalogue_additions",
    {
        **dict.fromkeys(CATALOGUE_FIELDS, "string"),
        "discovered_at": "timestamp_ntz",
        **_LINK_TYPES,
    },
    key=("series_id",),
)
DOWNLOAD_QUEUE = Table(
    "download_queue",
    {
        "series_id": "string",
        "stamp": "string",
        "reason": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    },
    key=("series_id", "stamp"),
)
APPLIED_DATES = Table(
    "applied_dates",
    {**_FETCH_TYPES, "date": "date"},
    key=SERIES_VALUES.key,
    layout=("series_id",),
    bucket_by=SERIES_VALUES.bucket_by,
)
PAGE_PAIRS = Table(
    "page_pairs",
    {
        "page_fetch_id": "bigint",
        "series_id": "string",
        "page_at": "timestamp_ntz",
        "payload_fetch_id": "bigint",
        "payload_at": "timestamp_ntz",
    },
    key=("page_fetch_id",),
    layout=("page_at",),
)
PAYLOAD_TIMES = Table("payload_times", _FETCH_TYPES, layout=("fetched_at",))


def discover_series(landing: Landing, series_list: DataFrame, output: str) -> DataFrame:
    """Track series linked from incoming category pages but missing from ``series_list``, with their earliest link."""
    tables = VersionedTables(landing.spark, output)
    listed_ids = get_listed_ids(series_list).distinct()

    def get_earliest_links(links: DataFrame) -> DataFrame:
        return earliest_per_key(links, ["series_id"], ["discovered_at", *LINK_ORDER])

    def build_changes(batch: DataFrame) -> Changes:
        links = series_links(repartition_batch(batch)).filter("series_id != ''")
        links = links.withColumnsRenamed(
            {"page_url": "source_category", "fetched_at": "discovered_at"}
        )
        unlisted = get_earliest_links(links).join(listed_ids, "series_id", "left_anti")
        return Changes(
            {
                CATALOGUE_ADDITIONS: get_earliest_links(
                    union_with_existing_rows(unlisted, tables, CATALOGUE_ADDITIONS)
                )
            }
        )

    commit_batches(
        landing.stream(CATEGORY_PAGES), tables, CATALOGUE_ADDITIONS.name, build_changes
    )
    return tables.read(CATALOGUE_ADDITIONS).drop(*LINK_ORDER)


def queue_changed_series(
    landing: Landing, metadata: DataFrame, output: str
) -> DataFrame:
    """Queue a download for each (series, update stamp) pair that appears on a page but not in ``metadata``."""
    tables = VersionedTables(landing.spark, output)
    stored_series = metadata.selectExpr(
        "series_id", "last_updated", "true AS is_stored"
    )
    reason = (
        F.when(F.col("is_stored").isNull(), "new")
        .when(~has_text(F.col("last_updated")), "undetermined")
        .when(F.col("stamp") != F.col("last_updated"), "changed")
    )

    def build_changes(batch: DataFrame) -> Changes:
        stamped_pages = with_labels(
            extract_usable_markup(repartition_batch(batch))
        ).filter("stamp IS NOT NULL")
        stamps = stamped_pages.groupBy(*DOWNLOAD_QUEUE.key).agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        updates = (
            stamps.join(stored_series, "series_id", "left")
            .withColumn("reason", reason)
            .filter("reason IS NOT NULL")
        )
        grouped = union_with_existing_rows(
            DOWNLOAD_QUEUE.conform(updates), tables, DOWNLOAD_QUEUE
        ).groupBy(*DOWNLOAD_QUEUE.key)
        time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
            "last_seen"
        )
        return Changes(
            {DOWNLOAD_QUEUE: grouped.agg(F.min("reason").alias("reason"), *time_bounds)}
        )

    commit_batches(
        landing.stream(SERIES_PAGES), tables, DOWNLOAD_QUEUE.name, build_changes
    )
    return tables.read(DOWNLOAD_QUEUE)


def upsert_payloads(landing: Landing, store: Store) -> None:
    """Parse incoming downloads, upsert their observations into the store, and quarantine unparseable input.

    The store tracks the latest fetch for each series and date, so a late download never overwrites values from a newer
    fetch but still inserts missing dates. Each batch only looks up the dates of its own series.
    """

    def build_changes(batch: DataFrame) -> Changes:
        lines = materialize(payloads.parse_lines(repartition_batch(batch)), "lines")
        candidates = union_by_name(
            payloads.filter_valid_lines(lines),
            read_rows_for_series(lines, store, APPLIED_DATES),
        )
        upserts = latest_per_key(
            candidates, SERIES_VALUES.key, [*FETCH_ORDER, "line_no"]
        ).filter("line_no IS NOT NULL")
        upserts = materialize(upserts, "winners")
        rejected = payloads.filter_rejected_lines(lines).distinct()
        return Changes(
            {
                SERIES_VALUES: upserts,
                APPLIED_DATES: upserts,
                REJECTED_PAYLOADS: rejected,
            }
        )

    commit_batches(landing.stream(SERIES_PAYLOADS), store, "payloads", build_changes)


def pair_pages(
    landing: Landing, output: str, tolerance: timedelta = PAIRING_WINDOW
) -> DataFrame:
    """Match each usable series page to the first download within ``tolerance`` after it, with nulls if there is none.

    A stream-stream join would need a watermark, which drops late rows, and would produce every candidate pair for a
    frequently fetched series. Instead, each batch is as-of joined with stored fetches for its series and time range.
    """
    tables = VersionedTables(landing.spark, output)
    columns = list(_FETCH_TYPES)
    pages = (
        landing.stream(SERIES_PAGES)
        .filter(is_usable())
        .select(*columns, F.lit(True).alias("is_page"))
    )
    downloads = landing.stream(SERIES_PAYLOADS).select(
        *columns, F.lit(False).alias("is_page")
    )

    def build_changes(batch: DataFrame) -> Changes:
        fetches = materialize(batch.distinct(), "fetches")
        min_time, max_time = fetches.agg(
            F.min("fetched_at"), F.max("fetched_at")
        ).first()
        if min_time is None:
            return Changes()
        new_pages = fetches.filter("is_page").select(columns)
        new_downloads = fetches.filter("NOT is_page").select(columns)
        start = moment(min_time - tolerance)
        end = moment(max_time + tolerance)
        old_pages = read_rows_for_series(fetches, tables, PAGE_PAIRS).filter(
            F.col("page_at").between(start, moment(max_time))
        )
        old_downloads = read_rows_for_series(fetches, tables, PAYLOAD_TIMES).filter(
            F.col("fetched_at").between(start, end)
        )
        candidate_pages = new_pages.union(
            old_pages.select("series_id", "page_at", "page_fetch_id")
        ).distinct()
        matched = asof_join(
            candidate_pages,
            new_downloads.union(old_downloads),
            ["series_id"],
            FETCH_ORDER,
            FETCH_ORDER,
            tolerance,
            forward=True,
        )
        pairs = matched.select(
            "fetch_id", "series_id", "fetched_at", "match.fetch_id", "match.fetched_at"
        )
        return Changes(
            {PAGE_PAIRS: pairs.toDF(*PAGE_PAIRS.columns), PAYLOAD_TIMES: new_downloads}
        )

    commit_batches(pages.union(downloads), tables, PAGE_PAIRS.name, build_changes)
    return tables.read(PAGE_PAIRS)
