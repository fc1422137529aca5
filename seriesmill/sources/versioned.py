"""Versioned tables with immutable data files and atomic multi-table commits, applied exactly once per run.

Spark has no multi-table transactions, so each run writes to new folders and then publishes a small commit file that
lists the folders of every table::

    <location>/<table>.parquet                  a table before its first commit
    <location>/tables/<table>/part=<attempt>    the rows inserted or updated by one run attempt
    <location>/runs/<run id>/<attempt>          the attempt's result (receipt)
    <location>/commits/<version>.json           the folders that make up each table

An attempt that fails before committing is never referenced, so readers keep seeing the previous version. Only one
writer is supported at a time; a concurrent writer fails on commit instead of overwriting the first.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmill.operators.keyed import union_by_name
from seriesmill.session import run_concurrently
from seriesmill.sources import files
from seriesmill.sources.bucketed import get_latest_revisions
from seriesmill.sources.parts import TableParts
from seriesmill.sources.schemas import Table
from seriesmill.sources.scratch import temporary_tables


@dataclass
class Changes:
    """The changes to commit for one run.

    ``merge`` upserts into keyed tables and appends to unkeyed ones. Upserted rows must be unique by key and are read
    twice. ``replace`` replaces a table's contents. ``receipt`` is the run's result, which is also returned on a rerun,
    and ``note`` is small JSON metadata for the next run. ``fold`` is the number of most recent folders to compact per
    table, and must not be combined with other changes.
    """

    merge: dict[Table, DataFrame] = field(default_factory=dict)
    replace: dict[Table, DataFrame] = field(default_factory=dict)
    receipt: DataFrame | None = None
    note: dict = field(default_factory=dict)
    fold: dict[Table, int] = field(default_factory=dict)


class VersionedTables:
    """Versioned tables under one location. Tables not in ``required`` read as empty until they are first written."""

    required: tuple[Table, ...] = ()

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self._known_version = len(files.list_names(spark, f"{self.location}/commits"))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        version = self._known_version
        while files.exists(self.spark, self._commit_path(version + 1)):
            version += 1
        self._known_version = version
        return version

    @property
    def last_change(self) -> int:
        """The latest version, ignoring compactions because they don't change any rows."""
        return next(
            version
            for version in range(self.version, -1, -1)
            if "folded" not in self._commit(version)
        )

    @property
    def note(self) -> dict:
        return self._commit(self.last_change).get("note", {})

    def parts(self, table: Table, version: int | None = None) -> TableParts:
        """Return a snapshot of the table at ``version``, which defaults to the current version."""
        manifest = self._commit(self.version if version is None else version)[
            "tables"
        ].get(table.name)
        if manifest is None:
            path = table.path_in(self.location)
            return TableParts(
                self.spark,
                table,
                (
                    path
                    if table in self.required or files.exists(self.spark, path)
                    else None
                ),
            )
        # Paths under this location are stored as relative so it can be moved; shared paths are fully qualified.
        base_path, *folders = [
            path and (path if ":/" in path else f"{self.location}/{path}")
            for path in manifest["paths"]
        ]
        return TableParts(
            self.spark, table, base_path, tuple(folders), manifest["buckets"]
        )

    def paths(self, table: Table) -> list[str]:
        return self.parts(table).paths

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later commits don't affect the result."""
        return self.parts(table).rows()

    def written_since(
        self, table: Table, base_version: int, version: int | None = None
    ) -> DataFrame:
        """Return the rows inserted or updated after ``base_version``, as of ``version`` (the current one by default).

        Rows are read from the folders they were originally written to, even after compaction. If one of those folders
        has expired or the table's contents were replaced, the full table is returned.
        """
        version = self.version if version is None else version
        compactions = [
            v
            for v in range(base_version + 1, version + 1)
            if table.name in self._commit(v).get("folded", ())
        ]
        version_ranges = zip([base_version, *compactions], [*compactions, version + 1])
        snapshot_pairs = [
            (self.parts(table, start), self.parts(table, end - 1))
            for start, end in version_ranges
        ]
        deltas = [
            last.since(first) for first, last in snapshot_pairs if last.extends(first)
        ]
        is_expired = not all(
            files.has_entries(self.spark, path)
            for parts in deltas
            for path in parts.paths
        )
        if is_expired or len(deltas) < len(snapshot_pairs):
            return self.parts(table, version).rows()
        rows = union_by_name(
            *[
                parts.rows().withColumn("part", F.lit(index))
                for index, parts in enumerate(deltas)
            ]
        )
        return (
            get_latest_revisions(rows, table)
            if table.key and compactions
            else rows.drop("part")
        )

    def has_applied(self, run_id: str) -> bool:
        return self._commit_of(run_id) is not None

    def apply_once(
        self, run_id: str, build_changes: Callable[[], Changes]
    ) -> DataFrame | None:
        """Atomically commit ``build_changes()`` unless ``run_id`` is already committed. Return its receipt, if any."""
        with temporary_tables(self.spark):
            commit = self._commit_of(run_id) or self._apply(run_id, build_changes)
        if "receipt" not in commit:
            return None
        reader = self.spark.read.schema(StructType.fromJson(commit["receipt"]))
        return reader.parquet(f"{self._run_folder(run_id)}/{commit['attempt']}/receipt")

    def compact(self, *tables: Table) -> None:
        """Compact each table (the required ones by default) into a single folder in the library's storage layout."""
        self._fold(
            tables,
            lambda parts: len(parts.paths) if parts.plain or parts.folders[1:] else 0,
        )

    def maintain(self, *tables: Table) -> None:
        """Compact only where worthwhile: usually nothing, sometimes recent small folders, rarely a whole table."""
        self._fold(tables, TableParts.worth_folding)

    def branch(self, location: str) -> Self:
        """Create an independently writable shallow clone of the required tables. Data files are shared, not copied."""
        clone = type(self)(self.spark, location)
        clone._publish(
            1,
            {
                "tables": {
                    table.name: clone._named(self.parts(table))
                    for table in self.required
                }
            },
        )
        return clone

    def unused_folders(self) -> list[str]:
        """List table folders left by failed attempts and old versions. Older readers and branches may still use them."""
        manifests = self._commit(self.version)["tables"].values()
        active_paths = {
            f"{self.location}/{path}"
            for manifest in manifests
            for path in manifest["paths"]
        }
        return [
            path
            for path in files.glob_paths(self.spark, f"{self.location}/tables/*/*")
            if path not in active_paths
        ]

    def _fold(
        self, tables: tuple[Table, ...], count_folders: Callable[[TableParts], int]
    ) -> None:
        if counts := {
            table: count
            for table in tables or self.required
            if (count := count_folders(self.parts(table)))
        }:
            self.apply_once(f"compact-{self.version}", lambda: Changes(fold=counts))

    def _apply(self, run_id: str, build_changes: Callable[[], Changes]) -> dict:
        version = self.version + 1
        attempt = f"{version:010d}-{files.generate_unique_name()}"
        changes = build_changes()
        commit = {
            "attempt": attempt,
            "tables": self._commit(version - 1)["tables"],
            "note": changes.note,
        }
        files.make_folder(
            self.spark, attempt_folder := f"{self._run_folder(run_id)}/{attempt}"
        )

        def write_table(
            table: Table,
            operation: Callable[..., TableParts],
            argument: DataFrame | int,
        ) -> None:
            updated_parts = operation(
                argument, f"{self.location}/tables/{table.name}/part={attempt}"
            )
            commit["tables"][table.name] = self._named(updated_parts)

        steps = [
            (table, TableParts(self.spark, table).with_rows, rows)
            for table, rows in changes.replace.items()
        ]
        steps += [
            (table, self.parts(table, version - 1).with_rows, rows)
            for table, rows in changes.merge.items()
        ]
        steps += [
            (table, self.parts(table, version - 1).folded, count)
            for table, count in changes.fold.items()
        ]
        writes = [partial(write_table, *step) for step in steps]
        if changes.fold:
            commit["folded"] = [table.name for table in changes.fold]
        if changes.receipt is not None:
            writes.append(
                partial(changes.receipt.write.parquet, f"{attempt_folder}/receipt")
            )
            commit["receipt"] = changes.receipt.schema.jsonValue()
        run_concurrently(self.spark, *writes)
        self._publish(version, commit)
        return commit

    def _named(self, parts: TableParts) -> dict:
        paths = [
            path and path.removeprefix(f"{self.location}/")
            for path in (parts.plain, *parts.folders)
        ]
        return {"paths": paths, "buckets": parts.buckets}

    def _commit_of(self, run_id: str) -> dict | None:
        for attempt in files.list_names(self.spark, self._run_folder(run_id)):
            version = int(attempt.partition("-")[0])
            if (
                version <= self.version
                and (commit := self._commit(version)).get("attempt") == attempt
            ):
                return commit
        return None

    def _commit(self, version: int) -> dict:
        return (
            json.loads(files.read_text(self.spark, self._commit_path(version)))
            if version
            else {"tables": {}}
        )

    def _publish(self, version: int, commit: dict) -> None:
        files.write_text(
            self.spark, self._commit_path(version), json.dumps(commit, indent=1)
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:010d}.json"

    def _run_folder(self, run_id: str) -> str:
        return f"{self.location}/runs/{files.file_name(run_id)}"
