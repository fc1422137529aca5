"""A single version of a table: its initial folder, plus one folder for each later run that changed it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.operators.keyed import union_by_name
from seriesmill.sources import files
from seriesmill.sources.bucketed import (
    MergeOnReadTable,
    compute_bucket_count,
    get_latest_revisions,
    read_buckets,
    write_buckets,
)
from seriesmill.sources.schemas import Table

# Up to this many folders, the read overhead is too small to justify compaction.
_FOLDERS_TO_FOLD = 8
# Spark's default broadcast join threshold. With larger revisions, every read would shuffle an unbucketed base.
_BROADCAST_BYTES = 10 << 20


@dataclass(frozen=True)
class TableParts:
    """The paths of a table version. ``plain`` is a base file or folder from any writer, partitioned or not, that is always
    read as a whole. ``folders`` come after it. In a keyed table they have ``buckets``, and later rows replace earlier ones.
    """

    spark: SparkSession
    table: Table
    plain: str | None = None
    folders: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def paths(self) -> list[str]:
        return [self.plain, *self.folders] if self.plain else list(self.folders)

    def rows(self) -> DataFrame:
        if self.table.key:
            return self.revised().rows()
        return union_by_name(
            *[scan.select(self.table.columns) for scan in self.scans()]
        )

    def scans(self) -> list[DataFrame]:
        """Return the scans of an append-only table, oldest first, including any partition columns."""
        scans = [self._plain_rows()] if self.plain or not self.folders else []
        for base_path, folders in groupby(
            self.folders, lambda folder: folder.rpartition("/")[0]
        ):
            scans.append(
                self.spark.read.schema(self.table.ddl)
                .option("basePath", base_path)
                .parquet(*folders)
            )
        return scans

    def revised(self) -> MergeOnReadTable:
        """Return a merge-on-read view of a keyed table's base and revisions."""
        base_paths = self.paths[:1]
        revision_paths = self.paths[1:]
        is_bucketed = bool(base_paths) and not self.plain
        base_df = (
            self._bucketed_rows(base_paths)
            if is_bucketed
            else self._plain_rows().select(self.table.columns)
        )
        return MergeOnReadTable(
            self.table,
            base_df,
            is_bucketed,
            self._bucketed_rows(revision_paths) if revision_paths else None,
        )

    def extends(self, previous: TableParts) -> bool:
        return (
            self.plain == previous.plain
            and self.folders[: len(previous.folders)] == previous.folders
        )

    def since(self, previous: TableParts) -> TableParts:
        """Return the parts added since a previous version, or all parts if the table has been rewritten."""
        if not self.extends(previous):
            return self
        return replace(self, plain=None, folders=self.folders[len(previous.folders) :])

    def worth_folding(self) -> int:
        """Return how many trailing paths to compact, starting at the oldest that is at most twice the size of all later ones.

        The remaining sizes decrease geometrically, so both the folder count and the number of times a row is rewritten
        grow logarithmically.
        """
        has_too_many_paths = len(self.paths) > _FOLDERS_TO_FOLD
        has_unbucketed_base = bool(self.plain and self.buckets)
        sizes = (
            [files.size_of(self.spark, path) for path in self.paths]
            if has_too_many_paths or has_unbucketed_base
            else []
        )
        if has_unbucketed_base and sum(sizes[1:]) > _BROADCAST_BYTES:
            return len(sizes)
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= 2 * sum(sizes[i + 1 :])
        )
        return len(sizes) - next(start_indices, len(sizes)) if has_too_many_paths else 0

    def folded(self, count: int, folder: str) -> TableParts:
        """Compact the last ``count`` paths into one new folder. A full compaction recomputes the bucket count."""
        if count >= len(self.paths):
            return TableParts(self.spark, self.table).with_rows(self.rows(), folder)
        trailing_parts = replace(self, plain=None, folders=self.folders[-count:])
        compacted = replace(trailing_parts, folders=()).with_rows(
            trailing_parts.rows(), folder
        )
        return replace(self, folders=self.folders[:-count] + compacted.folders)

    def with_rows(self, rows: DataFrame, folder: str) -> TableParts:
        """Write the new or changed ``rows`` to a new folder, and return the resulting table version."""
        table = self.table
        rows = self.table.conform(rows)
        buckets = self.buckets
        if table.key:
            buckets = buckets or compute_bucket_count(
                self.spark, 0 if self.paths else rows.count()
            )
            write_buckets(
                self.revised().differing(rows).drop("is_new") if self.paths else rows,
                table,
                folder,
                buckets,
            )
        else:
            rows = rows.withColumns(
                {name: F.expr(expr) for name, expr in table.partitions.items()}
            )
            rows = (
                rows.hint("rebalance", *table.partitions) if table.partitions else rows
            )
            sort_columns = [
                F.expr(column) for column in (*table.partitions, *table.layout)
            ]
            (
                rows.sortWithinPartitions(sort_columns) if sort_columns else rows
            ).write.partitionBy(*table.partitions).parquet(folder)
        if files.has_entries(self.spark, folder):
            return replace(self, folders=(*self.folders, folder), buckets=buckets)
        if self.paths:
            return self
        # An empty bucketed or partitioned write produces no data files, so write an empty file to preserve the schema.
        table.empty(self.spark).write.parquet(folder, "append")
        return replace(self, plain=folder)

    def _plain_rows(self) -> DataFrame:
        if not self.plain:
            return self.table.empty(self.spark)
        return self.spark.read.schema(self.table.ddl).parquet(self.plain)

    def _bucketed_rows(self, folders: list[str]) -> DataFrame:
        df = read_buckets(self.spark, self.table, folders, self.buckets)
        return get_latest_revisions(df, self.table) if folders[1:] else df.drop("part")
