"""An archive of landed series pages and payloads, partitioned by day, that tracks when each fetch was superseded.

A landing folder is append-only, and nearly all of its content is stale. The archive stores each fetch once, with
superseded and current fetches in separate partitions. A refresh scans only the current ones, a replay skips fetches
superseded before its start time, and each day can be read independently.

Content is written once. A narrow index table holds the exact ``superseded_at``, which a late-arriving fetch may change.
Each content row records the time known when it was archived. That is an upper bound, so it is safe for data skipping.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.times import moment
from seriesmill.operators.keyed import union_by_name
from seriesmill.sources.landing import select_with_partition_columns
from seriesmill.sources.schemas import SERIES_PAGES, SERIES_PAYLOADS, Table
from seriesmill.sources.versioned import VersionedTables

FETCH_KINDS = {SERIES_PAGES: "page", SERIES_PAYLOADS: "payload"}

FETCH_INDEX = Table(
    "fetch_index",
    {
        "fetch_id": "bigint",
        "kind": "string",
        "series_id": "string",
        "fetched_at": "timestamp_ntz",
        "superseded_at": "timestamp_ntz",
    },
    key=("fetch_id", "kind"),
    layout=("superseded_at",),
)
ARCHIVE_TABLES = {
    landing_table: Table(
        f"archived_{kind}s",
        {**landing_table.types, "superseded_by": "timestamp_ntz"},
        layout=("superseded_by", "series_id"),
        partitions={
            "is_superseded": "if(superseded_by IS NULL, 0, 1)",
            "day": "to_date(fetched_at)",
        },
    )
    for landing_table, kind in FETCH_KINDS.items()
}


class Archive(VersionedTables):
    """A fetch source that the refresh, replay and retry jobs accept in place of a landing folder."""

    @property
    def address(self) -> str:
        return self.location

    def exists(self) -> bool:
        return bool(self.paths(FETCH_INDEX))

    def index(self, landing_table: Table) -> DataFrame:
        return self.read(FETCH_INDEX).filter(
            F.col("kind") == FETCH_KINDS[landing_table]
        )

    def fetches(self, landing_table: Table, since: datetime | None = None) -> DataFrame:
        """Return a superset of the fetches that are current or, given ``since``, were current at or after that time."""
        if not self.exists():
            raise FileNotFoundError(f"there is no archive in {self.location}")
        predicate = F.col("is_superseded") == 0
        if since is not None:
            predicate = F.col("superseded_by").isNull() | (
                F.col("superseded_by") > moment(since)
            )
        return select_with_partition_columns(
            self._texts(landing_table).filter(predicate), landing_table
        )

    def history(self, landing_table: Table, day: date | None = None) -> DataFrame:
        """Return the raw fetches with their ``kind``, ``day`` and ``superseded_at``, optionally filtered to one day."""
        content_df = self._texts(landing_table).select(*landing_table.columns, "day")
        index_df = self.index(landing_table)
        if day is not None:
            content_df = content_df.filter(F.col("day") == day)
            index_df = index_df.filter(F.to_date("fetched_at") == day)
        return content_df.join(
            index_df.select("fetch_id", "kind", "superseded_at"), "fetch_id", "left"
        )

    def inventory(self) -> DataFrame:
        """Return every fetch with the size and SHA-256 of its archived content, for reconciliation with landed data."""

        def compute_checksums(landing_table: Table) -> DataFrame:
            content_column = landing_table.columns[-1]
            metrics = (
                f"bigint(octet_length({content_column})) AS bytes",
                f"sha2({content_column}, 256) AS checksum",
            )
            return self._texts(landing_table).selectExpr(
                "fetch_id", f"'{FETCH_KINDS[landing_table]}' AS kind", "day", *metrics
            )

        fetches_df = union_by_name(*map(compute_checksums, FETCH_KINDS)).join(
            self.read(FETCH_INDEX), list(FETCH_INDEX.key)
        )
        time_columns = "fetched_at", "day", "superseded_at"
        return fetches_df.select(
            "kind", "fetch_id", "series_id", *time_columns, "bytes", "checksum"
        )

    def _texts(self, landing_table: Table) -> DataFrame:
        # Any scan before the last covers the archive's empty initial version, which has no partition folders.
        df = self.parts(ARCHIVE_TABLES[landing_table]).scans()[-1]
        partitions = ARCHIVE_TABLES[landing_table].partitions
        return df.withColumns(
            {
                name: F.expr(expr)
                for name, expr in partitions.items()
                if name not in df.columns
            }
        )
