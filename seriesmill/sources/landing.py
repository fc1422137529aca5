"""Batch and streaming readers for the landed Parquet tables, always using their declared schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from seriesmill.sources import files
from seriesmill.sources.schemas import SERIES_PAGES, SERIES_PAYLOADS, Table

# Columns that locate a fetch: its day partition, and its file name hashed to a fixed number of shards (``shelf``).
PARTITION_COLUMNS = ("day", "shelf")
_NUM_SHARDS = 1 << 16
# Column that distinguishes duplicate rows of the same fetch.
COPY_COLUMN = "copy"


class FetchSource(Protocol):
    """A source of series pages and payloads: a landing folder or an archive."""

    @property
    def address(self) -> str: ...

    def fetches(self, landing_table: Table, since: datetime | None = None) -> DataFrame:
        """Return at least the fetches current now or at any time from ``since`` on, via ``select_with_partition_columns``."""


def select_with_partition_columns(scan: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from a file scan, plus ``COPY_COLUMN`` and the available ``PARTITION_COLUMNS``."""
    return scan.selectExpr(
        *table.columns,
        *["day"] * (("day", "date") in scan.dtypes),
        f"pmod(xxhash64(_metadata.file_name), {_NUM_SHARDS}) AS shelf",
        f"xxhash64(_metadata.file_path, _metadata.row_index) AS {COPY_COLUMN}",
    )


@dataclass(frozen=True)
class Landing:
    """A landing folder for fetched pages, payloads and log files, each kind in its own ``<table>.parquet``.

    ``files_per_batch`` limits the files per micro-batch; by default a batch processes all available files.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    @property
    def address(self) -> str:
        return files.qualify_path(self.spark, self.folder)

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(table.path_in(self.folder))

    def fetches(self, landing_table: Table, since: datetime | None = None) -> DataFrame:
        """Return all fetches via ``select_with_partition_columns``; a landing folder doesn't track which are superseded."""
        return select_with_partition_columns(self.read(landing_table), landing_table)

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(table.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream rejects a single-file path but accepts a glob pattern, which matches either a file or a folder.
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder)
        return reader.parquet(f"{escaped_folder}/{{{table.file_name}}}")

    def add_files(self, source_folder: str) -> None:
        """Ingest a folder of saved pages (``<series id>.html``) and payloads (``<series id>.csv``).

        A file's modification time is its fetch time. The fetch id is a hash of its path and that time, so ingesting it
        again only adds a duplicate row, which doesn't affect results.
        """
        for table, suffix in ((SERIES_PAGES, ".html"), (SERIES_PAYLOADS, ".csv")):
            content_df = self.spark.read.text(
                source_folder, wholetext=True, pathGlobFilter=f"*{suffix}"
            )
            fetches_df = content_df.selectExpr(
                "xxhash64(_metadata.file_path, _metadata.file_modification_time)",
                f"url_decode(replace(left(_metadata.file_name, len(_metadata.file_name) - {len(suffix)}), '+', '%2B'))",
                "CAST(_metadata.file_modification_time AS timestamp_ntz)",
                "value",
            )
            fetches_df.toDF(*table.columns).hint("rebalance").write.mode(
                "append"
            ).parquet(table.path_in(self.folder))
