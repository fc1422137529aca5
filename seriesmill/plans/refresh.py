"""Jobs that update the store from landed pages and payloads: the initial load, the nightly refresh and retries.

Each run parses its fetches once into a table of download records, derives all of its writes from that table and
commits them atomically. Runs are idempotent, keyed by ``as_of``, landing directory and parameters: a rerun returns the
same result and changes nothing. All jobs except the initial load also accept an archive instead of a landing directory.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.log import (
    DAILY_UPDATE,
    ERROR,
    RETRY_LIMIT,
    SUCCESS,
    is_error,
    is_success,
)
from seriesmill.operators import log_entries, refresh
from seriesmill.operators.catalogue import get_listed_ids
from seriesmill.operators.downloads import (
    Fetches,
    extract_download_rejects,
    extract_downloaded_values,
    downloads,
)
from seriesmill.operators.keyed import union_by_name
from seriesmill.operators.monitoring import compute_retry_budgets
from seriesmill.plans.catalogue import catalogue_path, crawl_catalogue
from seriesmill.plans.inspection import integrity_issues
from seriesmill.portal import ROOT_URL
from seriesmill.sources.csv_files import read_listed_series, read_series_list
from seriesmill.sources.landing import FetchSource, Landing
from seriesmill.sources.schemas import (
    REJECTED_PAYLOADS,
    SERIES_METADATA,
    SERIES_PAGES,
    SERIES_PAYLOADS,
    SERIES_VALUES,
    UPDATE_LOG,
    Table,
)
from seriesmill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import Changes

logger = logging.getLogger(__name__)

_REFRESH = "refresh"
_NO_LIMIT = 0
_EXHAUSTED = "EXHAUSTED"


def _download_changes(
    records_df: DataFrame, as_of: datetime, *extra_metadata_dfs: DataFrame
) -> dict[Table, DataFrame]:
    """Build the rows to upsert per table. Rejects are few per input file, so they are rebalanced to avoid small files."""
    return {
        SERIES_METADATA: union_by_name(
            refresh.get_downloaded_metadata(records_df, as_of), *extra_metadata_dfs
        ),
        SERIES_VALUES: extract_downloaded_values(records_df),
        REJECTED_PAYLOADS: extract_download_rejects(records_df).hint("rebalance"),
    }


def read_landed_fetches(landing: FetchSource, since: datetime | None = None) -> Fetches:
    return Fetches(
        landing.fetches(SERIES_PAGES, since), landing.fetches(SERIES_PAYLOADS, since)
    )


def _download(landing: FetchSource, series: DataFrame) -> DataFrame:
    return materialize(downloads(read_landed_fetches(landing), series), "downloads")


def initial_load(
    store: Store,
    landing: Landing,
    crawl_folder: str,
    as_of: datetime,
    start_url: str = ROOT_URL,
) -> DataFrame:
    """Crawl the catalogue, create the store, load every successfully downloaded series, and check integrity.

    Returns each catalogued series with its download status and stored observation statistics. A restart resumes
    from the crawl checkpoint and does not repeat a committed load.
    """
    crawl_catalogue(landing, crawl_folder, start_url)
    store.create()

    def build_changes() -> Changes:
        series_ids_df = get_listed_ids(
            read_listed_series(store.spark, catalogue_path(crawl_folder))
        )
        records_df = _download(landing, series_ids_df.distinct())
        log_df = store.new_log_rows(
            as_of, log_entries.build_download_entries(records_df)
        )
        upserts = {**_download_changes(records_df, as_of), UPDATE_LOG: log_df}
        # An empty store has no rows to compare against, so overwrite instead of upserting.
        data_tables = SERIES_METADATA, SERIES_VALUES
        overwrites = (
            {table: upserts.pop(table) for table in data_tables}
            if store.is_empty(*data_tables)
            else {}
        )
        return Changes(
            upserts, overwrites, receipt=records_df.select("series_id", "status")
        )

    statuses_df = store.run_once(
        build_changes, "initial-load", as_of, landing.address, start_url
    )
    if issues := integrity_issues(store):
        raise RuntimeError(f"the new store is unsound: {', '.join(issues)}")
    return _with_observation_stats(
        statuses_df.join(
            store.metadata().select("series_id", "frequency"), "series_id", "left"
        ),
        store,
    )


def _with_observation_stats(series: DataFrame, store: Store) -> DataFrame:
    """Add the stored observation count and the first and last observation dates for each series."""
    values_df = store.values().join(series, "series_id", "left_semi")
    stats_df = values_df.groupBy("series_id").agg(
        F.count("*").alias("values_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return series.join(stats_df, "series_id", "left").fillna(0, "values_count")


def onboard_new_series(
    store: Store, landing: FetchSource, series_list: str, as_of: datetime
) -> DataFrame:
    """Download and load the listed series missing from the store, so that the nightly refresh includes them.

    ``series_list`` is the path of a CSV list or a ``series_catalogue`` table. Returns each new series with its stored
    observation statistics and outcome: ``added``, ``skipped`` (published too infrequently) or ``failed``.
    """
    series_ids_df = get_listed_ids(
        read_series_list(store.spark, series_list)
    ).distinct()
    series_ids_df, fingerprint = materialize_with_metrics(
        series_ids_df, "listed", F.bit_xor(F.xxhash64("series_id"))
    )

    def build_changes() -> Changes:
        records_df = _download(
            landing, series_ids_df.join(store.metadata(), "series_id", "left_anti")
        )
        log_df = store.new_log_rows(
            as_of, log_entries.build_download_entries(records_df)
        )
        outcome_expr = "CASE status WHEN 'ok' THEN 'added' WHEN 'infrequent' THEN 'skipped' ELSE 'failed' END AS outcome"
        upserts = {**_download_changes(records_df, as_of), UPDATE_LOG: log_df}
        return Changes(
            upserts, receipt=records_df.selectExpr("series_id", outcome_expr)
        )

    outcomes_df = store.run_once(
        build_changes, "onboarding", as_of, landing.address, *fingerprint
    )
    enriched_df = outcomes_df.join(
        store.metadata().select("series_id", "frequency"), "series_id", "left"
    )
    return _with_observation_stats(enriched_df, store).drop("first_date")


def daily_refresh(
    store: Store, landing: FetchSource, as_of: datetime, limit: int | None = None
) -> DataFrame:
    """Check the frequently published series, upsert those that changed, and log each outcome and a run summary.

    ``limit`` restricts the run to the highest-priority series; zero or None means no limit. Returns each candidate's
    ``rank`` under the limit, ``priority``, ``reason``, ``outcome`` and stored ``points``. Failures are logged as ERROR.
    """
    with store.logging_failure(DAILY_UPDATE, as_of):
        fetches = read_landed_fetches(landing)
    return _refresh(store, landing, fetches, as_of, limit or _NO_LIMIT)


def _refresh(
    store: Store, landing: FetchSource, fetches: Fetches, as_of: datetime, limit: int
) -> DataFrame:
    def build_changes() -> Changes:
        records_df = materialize(
            refresh.build_refresh_records(store.metadata(), fetches, as_of, limit),
            "refresh",
        )
        upserts = _download_changes(
            records_df, as_of, refresh.mark_unchanged_as_checked(records_df, as_of)
        )
        entry_dfs = log_entries.build_download_entries(
            records_df
        ), log_entries.build_run_summary_entry(records_df)
        upserts[UPDATE_LOG] = store.new_log_rows(as_of, *entry_dfs)
        return Changes(
            upserts,
            receipt=records_df.select(
                "rank", "series_id", "priority", "reason", "outcome", "points"
            ),
        )

    with store.logging_failure(DAILY_UPDATE, as_of):
        return store.run_once(build_changes, _REFRESH, as_of, landing.address, limit)


def catch_up(
    store: Store,
    landing: FetchSource,
    first: date,
    last: date,
    run_time: time = time(12),
) -> DataFrame:
    """Backfill the daily refreshes from ``first`` to ``last`` inclusive, each using only data fetched by its run time.

    Committed days are not rerun, so an interrupted backfill resumes at the first pending day.
    """
    if last < first:
        raise ValueError(f"the last date {last} lies before the first, {first}")
    run_times = [
        datetime.combine(first + timedelta(days=offset), run_time)
        for offset in range((last - first).days + 1)
    ]
    pending_times = [
        as_of
        for as_of in run_times
        if not store.has_run(_REFRESH, as_of, landing.address, _NO_LIMIT)
    ]
    outcome_dfs = []
    with temporary_tables(store.spark):
        with store.logging_failure(DAILY_UPDATE, min(pending_times or run_times)):
            fetches = read_landed_fetches(landing, min(pending_times or run_times))
            if len(pending_times) > 1:
                fetches = fetches.parsed_for(pending_times)
        for as_of in run_times:
            refreshed_df = _refresh(
                store, landing, fetches.until(as_of), as_of, _NO_LIMIT
            )
            outcome_dfs.append(
                refreshed_df.selectExpr(
                    f"DATE '{as_of.date()}' AS run_date", "* EXCEPT (rank, priority)"
                )
            )
            logger.info("The refresh of %s is in the store", as_of.date())
    return union_by_name(*outcome_dfs)


@dataclass(frozen=True)
class Retries:
    """Retry results for recently failed series, including those that have exhausted their retries."""

    series: DataFrame

    @property
    def retried(self) -> DataFrame:
        """Each retried series with its ``status``, SUCCESS or ERROR, and the ``points`` stored."""
        return self.series.filter(F.col("status") != _EXHAUSTED).select(
            "series_id", "status", "points"
        )

    @property
    def exhausted(self) -> DataFrame:
        return self.series.filter(F.col("status") == _EXHAUSTED).select(
            "series_id", "retries"
        )

    @property
    def tally(self) -> DataFrame:
        """A single row of retry outcome counts, counting each series once."""
        return self.series.agg(
            F.count_if(F.col("status") != _EXHAUSTED).alias("retried"),
            F.count_if(is_success()).alias("retry_success"),
            F.count_if(is_error()).alias("retry_failed"),
            F.count_if(F.col("status") == _EXHAUSTED).alias("exhausted"),
        )


def retry_failed(
    store: Store,
    landing: FetchSource,
    as_of: datetime,
    days: int = 1,
    retry_limit: int = RETRY_LIMIT,
    only_unrecovered: bool = False,
) -> Retries:
    """Retry downloads for series with an error and fewer than ``retry_limit`` retries in the last ``days`` days.

    Skips the schedule check and change detection. A later success excludes a series only with ``only_unrecovered``.
    """

    def build_changes() -> Changes:
        budgets_df = compute_retry_budgets(
            store.recent_log(as_of, days), as_of, days, retry_limit
        )
        budgets_df = materialize(
            budgets_df.filter("NOT recovered") if only_unrecovered else budgets_df,
            "budgets",
        )
        records_df = _download(
            landing, budgets_df.filter("eligible").select("series_id")
        )
        succeeded = F.col("status") == "ok"
        log_df = store.new_log_rows(
            as_of,
            log_entries.stored(records_df.filter(succeeded)),
            log_entries.build_retry_entries(records_df),
        )
        outcomes_df = union_by_name(
            records_df.select(
                "series_id",
                F.when(succeeded, SUCCESS).otherwise(ERROR).alias("status"),
                "points",
            ),
            budgets_df.filter("NOT eligible").select(
                "series_id", F.lit(_EXHAUSTED).alias("status"), "retries"
            ),
        )
        return Changes(
            {**_download_changes(records_df, as_of), UPDATE_LOG: log_df},
            receipt=outcomes_df,
        )

    retries = Retries(
        store.run_once(
            build_changes,
            "retry",
            as_of,
            landing.address,
            days,
            retry_limit,
            only_unrecovered,
        )
    )
    logger.info("Retries at %s: %s", as_of, retries.tally.first().asDict())
    return retries
