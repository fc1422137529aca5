"""The command line: ``python -m seriesmill <job> ...``, or the same under ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from seriesmill.functions.log import ALERT_THRESHOLD, RETRY_LIMIT
from seriesmill.operators.monitoring import compute_store_statistics
from seriesmill.operators.refresh import tally
from seriesmill.plans import (
    catalogue,
    extract,
    ingest,
    inspection,
    layouts,
    monitor,
    refresh,
)
from seriesmill.plans.archive import file_fetches, compact_archive
from seriesmill.plans.replica import sync_replica
from seriesmill.portal import ROOT_URL
from seriesmill.queries import all_queries
from seriesmill.session import build_session
from seriesmill.sources.archive import Archive
from seriesmill.sources.csv_files import read_list_files, read_series_list
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import INCOMING_POINTS, INCOMING_SERIES
from seriesmill.sources.scratch import written
from seriesmill.sources.store import Store
from seriesmill.streaming import fetches as fetch_streams
from seriesmill.streaming import log as log_streams

logger = logging.getLogger(__name__)

# The console gets only a preview of what a job has written.
_SHOWN_ROWS = 100

# Every option, under the name of the job parameter that it fills.
_OPTIONS = {
    "landing": dict(
        required=True,
        help="folder with the landed tables; jobs that refresh also take an archive",
    ),
    "store": dict(required=True, help="the store's folder"),
    "replica": dict(required=True, help="the folder of the store's second copy"),
    "archive": dict(required=True, help="the archive's folder"),
    "output": dict(required=True, help="folder for the job's output and progress"),
    "series_list": dict(
        required=True, help="a CSV list of series, or a series_catalogue.parquet table"
    ),
    "lists": dict(required=True, help="folder with CSV lists of series"),
    "saved": dict(
        required=True,
        help="folder with <series id>.html pages and <series id>.csv downloads",
    ),
    "series_id": dict(required=True, help="the series' exact id"),
    "first": dict(
        required=True, type=date.fromisoformat, help="the first day to replay"
    ),
    "last": dict(required=True, type=date.fromisoformat, help="the last day to replay"),
    "name": dict(required=True, help="the query's name"),
    "data_dir": dict(
        required=True, help="folder with the landed tables and the store's tables"
    ),
    "as_of": dict(
        type=datetime.fromisoformat,
        help="the run's time, now by default; repeat it to resume the run",
    ),
    "load_from": dict(help="folder with the three tables to fill an empty store from"),
    "start_url": dict(
        default=ROOT_URL, help="the category to start at; the root by default"
    ),
    "skip": dict(type=int, default=0, help="lines of the list to pass over"),
    "limit": dict(
        type=int, default=0, help="how many lines or series to take; 0 takes all"
    ),
    "batch_size": dict(
        type=int, default=0, help="write resumable batches of this many lines"
    ),
    "all_frequencies": dict(
        action="store_true", help="keep series that are published less than quarterly"
    ),
    "stages": dict(
        nargs="+",
        choices=monitor.STAGES,
        default=monitor.STAGES,
        help="the stages to run; all by default",
    ),
    "retry_days": dict(
        type=int, default=1, help="days of the log in which errors and retries count"
    ),
    "retry_limit": dict(
        type=int, default=RETRY_LIMIT, help="retries that a series gets in that time"
    ),
    "threshold": dict(
        type=int, default=ALERT_THRESHOLD, help="errors in 24 hours that raise an alert"
    ),
}

_JOBS: dict[str, tuple[Callable[..., bool | None], tuple[str, ...]]] = {}


def _register_job(*options: str):
    """Offer a function as the command of its name. It gets the session and its options; False means failure."""

    def register(run: Callable[..., bool | None]):
        _JOBS[run.__name__.replace("_", "-")] = run, options
        return run

    return register


def _show(rows: DataFrame) -> None:
    rows.show(_SHOWN_ROWS, truncate=False)


@_register_job("landing", "saved")
def land_files(spark: SparkSession, landing: Landing, saved: str) -> None:
    """Add saved series pages and downloads to the landed tables."""
    landing.add_files(saved)


@_register_job("landing", "archive")
def archive_fetches(spark: SparkSession, **job) -> None:
    """File newly landed series pages and payloads in an archive, by day."""
    file_fetches(**job)


@_register_job("archive")
def refile_archive(spark: SparkSession, archive: Archive) -> None:
    """Rewrite an archive with its superseded texts apart, and list the folders that it no longer uses."""
    compact_archive(archive)
    print(*archive.unused_folders(), sep="\n")


@_register_job("landing", "output")
def audit_layouts(spark: SparkSession, **job) -> None:
    """Group the series pages by layout, and save those whose frequency can't be found."""
    _show(
        layouts.audit_layouts(**job).orderBy(
            "default_frequency", "no_stamp", ascending=False
        )
    )


@_register_job("landing", "output", "start_url")
def crawl(spark: SparkSession, landing: Landing, output: str, start_url: str) -> None:
    """Walk the landed category pages and write the catalogue of series."""
    _show(catalogue.crawl_catalogue(landing, output, start_url).totals)


@_register_job("lists", "output")
def merge_lists(spark: SparkSession, lists: str, output: str) -> None:
    """Merge crawl snapshots and hand-made lists into one catalogue."""
    logger.info(
        "The catalogue has %d series",
        catalogue.merge_lists(read_list_files(spark, lists), output).count(),
    )


@_register_job(
    "landing", "series_list", "output", "all_frequencies", "skip", "limit", "batch_size"
)
def extract_metadata(
    spark: SparkSession, all_frequencies: bool, batch_size: int, **job
) -> bool:
    """Write the metadata of the listed series as CSV."""
    if batch_size:
        return not extract.extract_in_batches(
            frequent_only=not all_frequencies, batch_size=batch_size, **job
        ).isEmpty()
    return extract.extract_metadata(frequent_only=not all_frequencies, **job).succeeded


@_register_job("landing", "series_id", "output")
def extract_series(spark: SparkSession, **job) -> bool:
    """Write one series' metadata as CSV."""
    return extract.extract_series(**job).succeeded


@_register_job("store", "load_from")
def create_store(spark: SparkSession, store: Store, load_from: str | None) -> None:
    """Create the store's tables if they are absent."""
    store.create()
    if load_from:
        source = Store(spark, load_from)
        store.load(source.metadata(), source.values(), source.log())
    _show(inspection.describe_store(store))


@_register_job("store")
def statistics(spark: SparkSession, store: Store) -> None:
    """Show how much the store holds."""
    compute_store_statistics(store.metadata(), store.values(), store.log()).show(
        truncate=False, vertical=True
    )


@_register_job("store")
def compact(spark: SparkSession, store: Store) -> None:
    """Fold the store's revisions into its tables and its log into days, and list the folders no longer used."""
    store.compact()
    print(*store.unused_folders(), sep="\n")


@_register_job("store")
def maintain(spark: SparkSession, store: Store) -> None:
    """Fold only those of the store's folders that are worth it, and list the folders no longer used."""
    store.maintain()
    print(*store.unused_folders(), sep="\n")


@_register_job("store", "replica", "as_of")
def sync(spark: SparkSession, store: Store, replica: Store, as_of: datetime) -> None:
    """Send a new or existing second copy of the store the rows that it lacks."""
    _show(
        sync_replica(store, replica.create(), as_of)
        .groupBy()
        .sum("values_added", "values_revised", "log_rows")
    )


@_register_job("store", "landing", "output", "as_of", "start_url")
def initial_load(spark: SparkSession, output: str, **job) -> None:
    """Crawl the catalogue and fill a new store with its series."""
    _show(refresh.initial_load(crawl_folder=output, **job).groupBy("status").count())


@_register_job("store", "landing", "series_list", "as_of")
def onboard_series(spark: SparkSession, **job) -> None:
    """Bring the listed series that the store lacks into it."""
    _show(refresh.onboard_new_series(**job).groupBy("outcome").count())


@_register_job("store", "landing", "as_of")
def store_deliveries(
    spark: SparkSession, store: Store, landing: Landing, as_of: datetime
) -> None:
    """Put parsed downloads into the store."""
    outcomes = ingest.store_deliveries(
        store, landing.read(INCOMING_SERIES), landing.read(INCOMING_POINTS), as_of
    )
    _show(outcomes.groupBy("outcome").count())


@_register_job("store", "landing", "as_of", "limit")
def daily_refresh(spark: SparkSession, **job) -> None:
    """Store the frequently published series that have changed."""
    _show(tally(refresh.daily_refresh(**job)))


@_register_job("store", "landing", "first", "last")
def catch_up(spark: SparkSession, **job) -> None:
    """Replay the refreshes of missed days."""
    _show(
        refresh.catch_up(**job)
        .groupBy("run_date", "outcome")
        .count()
        .orderBy("run_date", "outcome")
    )


@_register_job(
    "store",
    "landing",
    "output",
    "as_of",
    "stages",
    "retry_days",
    "retry_limit",
    "threshold",
)
def monitor_store(spark: SparkSession, **job) -> bool:
    """Check the store, retry failed series, write the report and raise any alert."""
    done = monitor.run_monitoring(**job)
    if done.retries:
        _show(done.retries.tally)
        logger.info(
            "The exhausted series are in %s",
            monitor.exhausted_path(job["output"], job["as_of"]),
        )
    if done.report is not None:
        _show(done.report.orderBy("section", "rank"))
    return not done.issues


@_register_job("store", "landing", "output", "as_of", "limit", "threshold")
def nightly_cycle(spark: SparkSession, **job) -> None:
    """Refresh the store, then monitor and maintain it."""
    _show(monitor.nightly_cycle(**job))


@_register_job("landing", "store")
def stream_payloads(spark: SparkSession, **job) -> None:
    """Upsert newly landed downloads into the store."""
    fetch_streams.upsert_payloads(**job)


@_register_job("landing", "series_list", "output")
def stream_discovery(
    spark: SparkSession, landing: Landing, series_list: str, output: str
) -> None:
    """Note the unlisted series on newly landed category pages."""
    fetch_streams.discover_series(landing, read_series_list(spark, series_list), output)


@_register_job("landing", "store", "output")
def stream_pages(
    spark: SparkSession, landing: Landing, store: Store, output: str
) -> None:
    """Queue downloads for the changed series among newly landed pages, and pair pages with their downloads."""
    fetch_streams.queue_changed_series(landing, store.metadata(), output)
    fetch_streams.pair_pages(landing, output)


@_register_job("landing", "output", "retry_limit", "threshold")
def stream_log(
    spark: SparkSession, landing: Landing, output: str, retry_limit: int, threshold: int
) -> None:
    """Append newly landed log files, and update the error windows, retry budgets and series health."""
    log_streams.append_log(landing, output)
    log_streams.watch_error_windows(landing, output, threshold)
    log_streams.track_retry_counts(landing, output, retry_limit)
    log_streams.track_series_health(landing, output)


@_register_job("name", "data_dir", "output")
def query(spark: SparkSession, name: str, data_dir: str, output: str) -> bool:
    """Run a ready-made query and write its rows as Parquet."""
    known = all_queries()
    if name not in known:
        logger.error(
            "There is no query %s; choose from %s", name, ", ".join(sorted(known))
        )
        return False
    _show(written(known[name](spark, data_dir), output))
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seriesmill", epilog="@FILE reads arguments from a file, one per line."
    )
    parser.fromfile_prefix_chars = "@"
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (run, options) in _JOBS.items():
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for option in options:
            command.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job; the exit code is 1 if it reports failure."""
    options = vars(_build_parser().parse_args(arguments))
    run, _ = _JOBS[options.pop("job")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seriesmill").setLevel(logging.INFO)
    spark = build_session()
    for name, opened in (
        ("landing", Landing),
        ("store", Store),
        ("replica", Store),
        ("archive", Archive),
    ):
        if name in options:
            options[name] = opened(spark, options[name])
    if run in (onboard_series, daily_refresh, catch_up, monitor_store, nightly_cycle):
        archive = Archive(spark, options["landing"].folder)
        options["landing"] = archive if archive.exists() else options["landing"]
    if "as_of" in options:
        options["as_of"] = options["as_of"] or datetime.now().replace(microsecond=0)
        logger.info("Running as of %s", options["as_of"].isoformat())
    return 1 if run(spark, **options) is False else 0
