"""Incrementally sync the store to a replica."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.operators.keyed import union_by_name
from seriesmill.session import run_concurrently
from seriesmill.sources.schemas import (
    SERIES_METADATA,
    SERIES_VALUES,
    STORE_TABLES,
    UPDATE_LOG,
    Table,
)
from seriesmill.sources.scratch import materialize, materialize_with_metrics
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import Changes


def sync_replica(store: Store, replica: Store, as_of: datetime) -> DataFrame:
    """Upsert new and changed rows from the store's three tables into the replica in a single commit.

    The replica records the last synced store version, so the next sync reads only rows written since that version.
    A full comparison runs on the first sync, after unsynced directories have expired, or if the replica was modified.
    Values are compared numerically, null equals null and NaN equals NaN. Rows are never deleted. A replica whose log
    has a different entry for one of the store's ids has diverged and is rejected.

    Returns one row per synced series with ``metadata_sent``, ``values_added``, ``values_revised``, ``log_rows`` and the
    replica's resulting ``values_count``. Rerunning a sync with the same ``as_of`` returns the same result.
    """
    source_version = store.version

    def build_changes() -> Changes:
        synced_version = replica.note.get(store.location)

        def get_unsynced_rows(table: Table) -> DataFrame:
            source_df = (
                store.parts(table, source_version).rows()
                if synced_version is None
                else store.written_since(table, synced_version, source_version)
            )
            if table is UPDATE_LOG:
                return _get_unsynced_entries(source_df, replica)
            return materialize(
                replica.parts(table).revised().differing(source_df, signed_zeros=False),
                "unsent",
            )

        deltas = dict(
            zip(
                STORE_TABLES,
                run_concurrently(
                    store.spark,
                    *[partial(get_unsynced_rows, table) for table in STORE_TABLES],
                ),
            )
        )
        # Write an empty replica's first rows as base data, with buckets sized to fit, rather than as a revision.
        upserts, overwrites = (
            ({}, deltas)
            if synced_version is None and replica.is_empty(*STORE_TABLES)
            else (deltas, {})
        )
        return Changes(
            upserts,
            overwrites,
            receipt=_summarise_sync(deltas),
            note={store.location: source_version},
        )

    summary_df = replica.run_once(
        build_changes, "sync", as_of, store.location, source_version
    )
    counts_df = (
        replica.values().groupBy("series_id").agg(F.count("*").alias("values_count"))
    )
    return summary_df.join(counts_df, "series_id", "left").fillna(0, "values_count")


def _get_unsynced_entries(entries_df: DataFrame, replica: Store) -> DataFrame:
    """Return log entries missing from the replica, raising ValueError on conflicting ids.

    Ids increase across runs, so replica log files below the smallest incoming id are skipped.
    """
    entry_struct = F.struct(*UPDATE_LOG.columns)
    replica_log_df = replica.log().filter(
        F.col("id") >= F.lit(entries_df.agg(F.min("id")).first()[0])
    )
    joined_df = entries_df.join(
        replica_log_df.select("id", entry_struct.alias("held")), "id", "left"
    )
    diff_df = joined_df.filter(~entry_struct.eqNullSafe(F.col("held")))
    unsynced_df, (conflict_count,) = materialize_with_metrics(
        diff_df, "unsent", F.count("held")
    )
    if conflict_count:
        raise ValueError(
            f"{conflict_count} log entries in {replica.location} aren't those that the store has under their ids"
        )
    return unsynced_df


def _summarise_sync(deltas: dict[Table, DataFrame]) -> DataFrame:
    changes_df = union_by_name(
        deltas[SERIES_METADATA].selectExpr("series_id", "'metadata' AS kind"),
        deltas[SERIES_VALUES].selectExpr(
            "series_id", "if(is_new, 'added', 'revised') AS kind"
        ),
        deltas[UPDATE_LOG].selectExpr("series_id", "'log' AS kind"),
    )
    change_type = F.col("kind")
    return changes_df.groupBy("series_id").agg(
        F.bool_or(change_type == "metadata").alias("metadata_sent"),
        F.count_if(change_type == "added").alias("values_added"),
        F.count_if(change_type == "revised").alias("values_revised"),
        F.count_if(change_type == "log").alias("log_rows"),
    )
