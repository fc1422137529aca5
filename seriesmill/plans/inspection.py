"""Read-only store inspection. Integrity issues are reported rather than raised."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.operators import monitoring
from seriesmill.operators.keyed import union_by_name
from seriesmill.session import run_concurrently
from seriesmill.sources.schemas import (
    SERIES_METADATA,
    SERIES_VALUES,
    STORE_TABLES,
    Table,
)
from seriesmill.sources.store import Store


def integrity_issues(store: Store) -> list[str]:
    """List the tables and columns missing from the store's files."""
    present_columns = run_concurrently(
        store.spark, *[partial(store.columns_present, table) for table in STORE_TABLES]
    )
    return monitoring.find_integrity_issues(
        {table.name: columns for table, columns in zip(STORE_TABLES, present_columns)}
    )


def read_if_present(store: Store, table: Table) -> DataFrame:
    """Read the table, or return an empty DataFrame if it is missing. Missing columns are read as null."""
    return store.read(table) if store.is_present(table) else table.empty(store.spark)


def check_integrity(store: Store) -> DataFrame:
    """Return one row with the ``integrity_issues`` and the series and observation counts."""
    metadata = read_if_present(store, SERIES_METADATA)
    values = read_if_present(store, SERIES_VALUES)
    return monitoring.build_integrity_record(integrity_issues(store), metadata, values)


def describe_store(store: Store) -> DataFrame:
    """Return one row per column of each store table, with its position, data type, row count and null count."""

    def profile_table(table: Table) -> DataFrame:
        df = store.read(table)
        column_stats = [
            F.expr(
                f"struct('{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,"
                f" count(*) AS row_count, count(*) - count(`{name}`) AS null_count)"
            )
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        ]
        stats_df = df.agg(F.array(*column_stats).alias("columns"))
        return stats_df.select(
            F.lit(table.name).alias("table_name"), F.inline("columns")
        )

    return union_by_name(*map(profile_table, STORE_TABLES))
