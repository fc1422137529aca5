"""Merge-on-read storage for keyed tables: a large bucketed base, and small revisions with the same bucketing.

An upsert writes only the changed rows, as a revision. A key maps to the same bucket in the base and in every revision,
so Spark compares and merges them bucket by bucket without a shuffle. A filter on the bucket column prunes the scan to
one bucket. Spark gets bucketing metadata only from its catalog, so the folders are registered as partitions of an
external table on every read; the catalog need not persist across sessions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.operators.keyed import latest_per_key
from seriesmill.sources import files
from seriesmill.sources.schemas import Table

ROWS_PER_BUCKET = 8_000_000
# Spark's own limit.
MAX_BUCKETS = 100_000
# Up to this many series are pushed down as an IN filter, which lets the scan prune buckets and row groups.
NAMED_SERIES = 1_000

# Spark's existence check and table creation are not atomic.
_catalog_lock = Lock()


def compute_bucket_count(spark: SparkSession, rows: int = 0) -> int:
    return min(
        max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_BUCKET)),
        MAX_BUCKETS,
    )


def write_buckets(rows: DataFrame, table: Table, folder: str, buckets: int) -> None:
    """Write a new folder with one file per non-empty bucket, sorted by the table's layout."""
    # Buckets can only be sorted by columns, so layout expressions are stored as extra columns that readers ignore.
    layout = enumerate(table.layout or table.key)
    sort_columns = {
        expr if expr in table.types else f"layout_{i}": F.expr(expr)
        for i, expr in layout
    }
    table_name = f"seriesmill_new_{files.generate_unique_name()}"
    bucketed_df = rows.repartition(buckets, *table.bucket_columns)
    writer = (
        bucketed_df.withColumns(sort_columns)
        .write.bucketBy(buckets, *table.bucket_columns)
        .sortBy(*sort_columns)
    )
    writer.saveAsTable(table_name, "parquet", path=folder)
    # The table is external, so dropping it removes only the catalog entry.
    rows.sparkSession.sql(f"DROP TABLE {table_name}")


def read_buckets(
    spark: SparkSession, table: Table, folders: Sequence[str], buckets: int
) -> DataFrame:
    """Read the ``part=<part>`` folders written by ``write_buckets``.

    The ``part`` column holds the position of a row's folder in ``folders``. Folder names can't be used for ordering,
    because a branch restarts its run numbering.
    """
    if missing_folders := [
        folder for folder in folders if not files.has_entries(spark, folder)
    ]:
        raise FileNotFoundError(missing_folders[0])
    root = folders[-1].rpartition("/")[0]
    parts = {folder.rpartition("=")[2]: folder for folder in folders}
    table_name = f"seriesmill_{table.name}_{hashlib.sha256(f'{root} {buckets}'.encode()).hexdigest()[:16]}"
    partition_specs = [
        f"PARTITION (part = '{part}') LOCATION {_quote_sql_string(folder)}"
        for part, folder in parts.items()
    ]
    with _catalog_lock:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}, part string) USING parquet PARTITIONED BY (part)"
            f" CLUSTERED BY ({', '.join(table.bucket_columns)}) INTO {buckets} BUCKETS LOCATION {_quote_sql_string(root)}"
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    part_position = F.array_position(F.lit(list(parts)), F.col("part"))
    return (
        spark.table(table_name)
        .filter(F.col("part").isin(*parts))
        .withColumn("part", part_position)
    )


def get_latest_revisions(revisions: DataFrame, table: Table) -> DataFrame:
    """Deduplicate revisions by key, keeping the row from the latest part."""
    return latest_per_key(revisions, table.key, ["part"]).select(table.columns)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table's ``base`` rows and the ``revisions`` that update or add to them, one per key.

    A base created by another writer isn't bucketed. Spark then broadcasts the revised keys as long as there are few.
    """

    table: Table
    base: DataFrame
    is_bucketed: bool
    revisions: DataFrame | None = None

    def rows(self) -> DataFrame:
        if self.revisions is None:
            return self.base
        self._allow_bucket_joins(self.base.sparkSession)
        key = list(self.table.key)
        revised_keys = self.revisions.select(key)
        unchanged_df = self.base.join(
            revised_keys.hint("shuffle_hash") if self.is_bucketed else revised_keys,
            key,
            "left_anti",
        )
        return self.revisions.unionByName(unchanged_df)

    def differing(self, rows: DataFrame, signed_zeros: bool = True) -> DataFrame:
        """Return the new or changed ``rows``, flagging new keys with ``is_new``. The input is read twice.

        The comparison is null-safe and NaN equals NaN. Positive and negative zero differ only with ``signed_zeros``.
        """
        self._allow_bucket_joins(rows.sparkSession)
        key = list(self.table.key)
        values = _build_comparison_struct(self.table, signed_zeros)
        pruned = self._narrowed_to(rows)
        join_sides = {"_revised": pruned.revisions, "_stored": pruned.base}
        join_sides = {
            name: df.select(*key, values.alias(name))
            for name, df in join_sides.items()
            if df is not None
        }
        for df in join_sides.values():
            # Force a sort-merge join: compression makes histories look broadcastable even when they are far too large.
            rows = rows.join(df.hint("merge"), key, "left")
        current_values = F.coalesce(*join_sides)
        return rows.filter(~values.eqNullSafe(current_values)).select(
            *self.table.columns, current_values.isNull().alias("is_new")
        )

    def _narrowed_to(self, rows: DataFrame) -> MergeOnReadTable:
        """Prune stored rows that can't match a key in ``rows``, where possible without shuffling buckets."""
        leading_column = self.table.key[0]
        keys_df = rows.select(leading_column).distinct()
        if not self.is_bucketed:
            return replace(
                self, base=self.base.join(keys_df, leading_column, "left_semi")
            )
        key_values = [value for (value,) in keys_df.limit(NAMED_SERIES + 1).collect()]
        if len(key_values) > NAMED_SERIES:
            return self
        key_filter = F.col(leading_column).isin(key_values)
        revisions = (
            None if self.revisions is None else self.revisions.filter(key_filter)
        )
        return replace(self, base=self.base.filter(key_filter), revisions=revisions)

    def _allow_bucket_joins(self, spark: SparkSession) -> None:
        """Avoid Spark's default shuffle when bucket columns cover only part of the join key. Results are unaffected."""
        if self.is_bucketed and self.table.bucket_columns != self.table.key:
            spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def _build_comparison_struct(table: Table, signed_zeros: bool) -> Column:
    value_exprs = [f"`{name}`" for name in table.columns if name not in table.key]
    sign_exprs = [
        f"if(`{name}` = 0, string(`{name}`), NULL)"
        for name, dtype in table.types.items()
        if dtype == "double"
    ]
    return F.expr(
        f"struct({', '.join(value_exprs + sign_exprs if signed_zeros else value_exprs)})"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
