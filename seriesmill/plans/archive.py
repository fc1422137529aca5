"""Archive landed series pages and payloads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.operators.fetch_choice import (
    FETCH_ORDER,
    latest_fetch_agg,
    read_chosen,
    with_superseded_at,
)
from seriesmill.operators.keyed import union_by_name
from seriesmill.session import run_concurrently
from seriesmill.sources.archive import FETCH_INDEX, FETCH_KINDS, ARCHIVE_TABLES, Archive
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import Table
from seriesmill.sources.scratch import materialize_with_metrics
from seriesmill.sources.versioned import Changes


def file_fetches(landing: Landing, archive: Archive) -> None:
    """Copy unarchived landed fetches, unchanged, to a new or existing archive and record which fetches they supersede.

    Failed, blocked and empty fetches are included. Changes are computed on narrow columns, so only new bodies are read.
    The job is one atomic commit. The result is the same regardless of batching, order, reruns or crashes.
    """

    def build_changes() -> Changes:
        changes_by_kind = run_concurrently(
            archive.spark,
            *[
                partial(_build_archive_changes, landing, archive, landed)
                for landed in FETCH_KINDS
            ],
        )
        entries, bodies = zip(*changes_by_kind)
        return Changes(
            {
                FETCH_INDEX: union_by_name(*entries),
                **dict(zip(ARCHIVE_TABLES.values(), bodies)),
            }
        )

    archive.apply_once(f"filing-{archive.version}", build_changes)


def compact_archive(archive: Archive) -> None:
    """Rewrite the archive as one batch, separating bodies superseded since they were archived from the latest ones."""

    def build_changes() -> Changes:
        bodies = {
            ARCHIVE_TABLES[landed]: _to_archive_schema(archive.history(landed))
            for landed in FETCH_KINDS
        }
        return Changes(replace={FETCH_INDEX: archive.read(FETCH_INDEX), **bodies})

    archive.apply_once(f"refiling-{archive.version}", build_changes)


def _build_archive_changes(
    landing: Landing, archive: Archive, landed: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the index entries to upsert and the response bodies to add for one landing table."""
    fetches = landing.fetches(landed)
    index = archive.index(landed)
    deduplicated_df = fetches.groupBy("series_id", *FETCH_ORDER).agg(
        latest_fetch_agg(fetches)
    )
    min_fetched_at = F.min("fetched_at").cast("string")
    new_fetches, (first_fetched_at,) = materialize_with_metrics(
        deduplicated_df.join(index, "fetch_id", "left_anti"), "unfiled", min_fetched_at
    )
    # Entries superseded before the earliest new fetch are unaffected.
    may_change = F.col("superseded_at").isNull() | (
        F.col("superseded_at") >= F.lit(first_fetched_at).cast("timestamp_ntz")
    )
    affected_entries = index.filter(may_change).join(
        new_fetches.select("series_id").distinct(), "series_id", "left_semi"
    )
    entries = with_superseded_at(
        union_by_name(new_fetches, affected_entries.select("series_id", *FETCH_ORDER))
    )
    entries, bodies = read_chosen(fetches, entries, ["superseded_at"])
    return FETCH_INDEX.conform(
        entries.withColumn("kind", F.lit(FETCH_KINDS[landed]))
    ), _to_archive_schema(bodies)


def _to_archive_schema(bodies: DataFrame) -> DataFrame:
    return bodies.withColumnRenamed("superseded_at", "superseded_by")
