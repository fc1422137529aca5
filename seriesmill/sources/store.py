"""Storage for series metadata, observations and the operation log, with quarantine tables for rejected input."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.log import ERROR, SYSTEM, entry, is_recent
from seriesmill.functions.times import moment
from seriesmill.operators.keyed import union_by_name
from seriesmill.sources import files
from seriesmill.sources.schemas import (
    SERIES_METADATA,
    SERIES_VALUES,
    STORE_TABLES,
    UPDATE_LOG,
    Table,
)
from seriesmill.sources.versioned import Changes, VersionedTables

logger = logging.getLogger(__name__)

# Substrings of Spark and Java error messages that indicate an externally cancelled job.
_CANCELLATION_MARKERS = (
    "[SPARK_JOB_CANCELLED]",
    "SparkContext was shut down",
    "java.lang.InterruptedException",
)


class Store(VersionedTables):
    """Any folder with ``series_metadata.parquet``, ``series_values.parquet`` and ``update_log.parquet`` is a store."""

    required = STORE_TABLES

    def metadata(self) -> DataFrame:
        return self.read(SERIES_METADATA)

    def values(self) -> DataFrame:
        return self.read(SERIES_VALUES)

    def log(self) -> DataFrame:
        return self.read(UPDATE_LOG)

    def recent_log(self, as_of: datetime, days: float) -> DataFrame:
        """Return log rows from ``days`` before ``as_of`` onward, pruning older ``day`` partitions."""
        is_recent_day = F.col("day") >= (as_of - timedelta(days=days)).date()
        scans = self.parts(UPDATE_LOG).scans()
        pruned_scans = [
            df.filter(is_recent_day) if ("day", "date") in df.dtypes else df
            for df in scans
        ]
        return union_by_name(
            *[df.select(UPDATE_LOG.columns) for df in pruned_scans]
        ).filter(is_recent(as_of, days))

    def is_present(self, table: Table) -> bool:
        """Return whether all of the table's paths exist and are non-empty."""
        return all(files.has_entries(self.spark, path) for path in self.paths(table))

    def columns_present(self, table: Table) -> list[str] | None:
        """Return the columns stored in the table's oldest files, or None if the table is missing."""
        return (
            self.spark.read.parquet(self.paths(table)[0]).columns
            if self.is_present(table)
            else None
        )

    def is_empty(self, *tables: Table) -> bool:
        return reduce(
            DataFrame.union, (self.read(table).select("series_id") for table in tables)
        ).isEmpty()

    def create(self) -> Store:
        """Create each missing table as an empty table with its schema. Existing tables are left unchanged."""
        for table in STORE_TABLES:
            path = table.path_in(self.location)
            if self.paths(table) == [path] and not files.exists(self.spark, path):
                files.write_atomically(
                    self.spark, path, table.empty(self.spark).write.parquet
                )
        return self

    def load(self, metadata: DataFrame, values: DataFrame, log: DataFrame) -> None:
        """Run a one-time initial load of external data, such as a database export, into an empty store."""

        def build_changes() -> Changes:
            if not self.is_empty(*STORE_TABLES):
                raise ValueError(f"the store in {self.location} already holds rows")
            return Changes(
                replace={
                    SERIES_METADATA: metadata,
                    SERIES_VALUES: values,
                    UPDATE_LOG: log,
                }
            )

        self.apply_once("load", build_changes)

    def new_log_rows(self, as_of: datetime, *entries: DataFrame) -> DataFrame:
        """Build log rows timestamped ``as_of``, with ids above the current maximum that increase in argument order.

        Ids have gaps: each task numbers its own rows, which avoids a sort and keeps ids unique across task retries.
        """
        new_id = F.monotonically_increasing_id() + (self._last_log_id() + 1)
        return reduce(DataFrame.unionByName, entries).withColumns(
            {"id": new_id, "timestamp": moment(as_of)}
        )

    def has_run(self, job: str, as_of: datetime, *inputs: object) -> bool:
        return self.has_applied(_build_run_id(job, as_of, *inputs))

    def run_once(
        self,
        build_changes: Callable[[], Changes],
        job: str,
        as_of: datetime,
        *inputs: object,
    ) -> DataFrame | None:
        """Commit a job run idempotently. ``inputs`` identify its parameters and data, and are part of the run id."""
        if self.has_run(job, as_of, *inputs):
            logger.warning(
                "This run of %s at %s is in the store already and isn't repeated",
                job,
                as_of,
            )
        return self.apply_once(_build_run_id(job, as_of, *inputs), build_changes)

    @contextmanager
    def logging_failure(self, action: str, as_of: datetime) -> Iterator[None]:
        """Log an exception raised in this context as a SYSTEM, ERROR row for ``action``, then re-raise it.

        Cancellations aren't failures and aren't logged, so they can't affect the result of a restart.
        """
        try:
            yield
        except Exception as error:
            try:
                self._log_failure(action, as_of, _get_root_cause(error))
            except Exception:
                logger.exception(
                    "The failure of the run at %s could not be written to the store's log",
                    as_of,
                )
            raise

    def _log_failure(self, action: str, as_of: datetime, message: str) -> None:
        if not any(marker in message for marker in _CANCELLATION_MARKERS):
            error_entry = self.spark.range(1, numPartitions=1).select(
                *entry(F.lit(SYSTEM), action, ERROR, message)
            )
            changes = Changes(merge={UPDATE_LOG: self.new_log_rows(as_of, error_entry)})
            self.apply_once(
                _build_run_id("failure", as_of, files.generate_unique_name()),
                lambda: changes,
            )

    def _last_log_id(self) -> int:
        """Return the highest log id, or 0. Ids increase with each commit, so only the latest folder is scanned."""
        parts = self.parts(UPDATE_LOG)
        latest_part = (
            replace(parts, plain=None, folders=parts.folders[-1:])
            if parts.folders
            else parts
        )
        return latest_part.rows().agg(F.max("id")).first()[0] or 0


def _build_run_id(job: str, as_of: datetime, *inputs: object) -> str:
    return f"{job}-{as_of.isoformat().replace(':', '')}-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}"


def _get_root_cause(error: Exception) -> str:
    """Return the full message of the root cause, without a stack trace."""
    if not isinstance(error, Py4JJavaError):
        return f"{type(error).__name__}: {error}"
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString()
