"""DataFrame helpers shared by the corpus operators: document keys and intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmill.sources.scratch import new_scratch_path, temporary_tables, written

_WORKSPACE_SETTINGS = {
    # Every step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Per session and config key: the original value, followed by the overrides of the active workspaces.
_active_conf_overrides: WeakKeyDictionary[SparkSession, dict[str, list[list[str]]]] = (
    WeakKeyDictionary()
)
_settings_lock = Lock()


def quoted_col(name: str) -> Column:
    """Return the column with this literal name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def build_output_schema(rows: DataFrame, name: str, fields_ddl: str) -> StructType:
    """Build a nullable schema from the column ``name`` of ``rows``, followed by the fields in ``fields_ddl``."""
    return StructType([rows.schema[name], *StructType.fromDDL(fields_ddl)]).toNullable()


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build the ``document`` join key, a struct of the ``id`` and a content hash.

    Structs with null fields compare equal in joins, so results join back to their rows even with null or duplicate ids.
    """
    content_hash = F.xxhash64(
        *[
            part
            for name in content_columns
            for part in (text_or_empty(name), quoted_col(name).isNull())
        ]
    )
    return F.struct(
        quoted_col(id_column).alias("id"), content_hash.alias("content")
    ).alias("document")


def with_key(rows: DataFrame, key: Column) -> DataFrame:
    """Select the key and nest the input columns in a ``row`` struct, to avoid name collisions with internal columns."""
    return rows.select(key, F.struct("*").alias("row"))


def select_kept_rows(
    rows: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Return one full row per kept key. ``decisions_df`` has the ``document`` key and ``kept`` flag of each input row.

    Only dropped or duplicated keys are joined, from a materialized table whose size Spark knows. If it is small, no
    text is shuffled; otherwise nothing depends on the join's partitioning, so Spark can split skewed partitions.
    """
    key_stats_df = decisions_df.groupBy("document").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("count")
    )
    flagged_keys_df = lasting(
        key_stats_df.filter("NOT kept OR count > 1").drop("count"), "exceptions"
    )
    keyed_df = with_key(rows, key)
    duplicate_keys_df = flagged_keys_df.filter("kept")
    result_df = keyed_df.join(flagged_keys_df, "document", "left_anti").select("row")
    if not duplicate_keys_df.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("document.id", "document.content").orderBy("document")
        )
        duplicates_df = keyed_df.join(
            duplicate_keys_df, "document", "left_semi"
        ).withColumn("turn", row_number)
        result_df = result_df.union(duplicates_df.filter("turn = 1").select("row"))
    return result_df.select("row.*")


@contextmanager
def workspace(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Open a context that cleans up shuffle files after each step and deletes its materialized tables on exit.

    Settings are session-wide. Contexts may overlap in any order, and the last to exit restores the original values.
    """
    overrides = {
        name: [value]
        for name, value in {**_WORKSPACE_SETTINGS, **(settings or {})}.items()
    }
    with _settings_lock:
        session_overrides = _active_conf_overrides.setdefault(spark, {})
        for name, override in overrides.items():
            session_overrides.setdefault(name, [[spark.conf.get(name)]]).append(
                override
            )
            spark.conf.set(name, *override)
    try:
        with temporary_tables(spark):
            yield
    finally:
        with _settings_lock:
            for name, override in overrides.items():
                remaining = [
                    entry
                    for entry in session_overrides.pop(name)
                    if entry is not override
                ]
                spark.conf.set(name, *remaining[-1])
                if remaining[1:]:
                    session_overrides[name] = remaining


def lasting(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a shared table that outlives any ``workspace``, and read them back."""
    return written(rows, new_scratch_path(rows.sparkSession, purpose))
