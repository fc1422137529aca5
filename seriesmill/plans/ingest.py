"""Ingest parsed downloads into the store.

Each job is one atomic commit across all of its tables. Jobs are idempotent: rerunning with the same ``as_of`` and input
is a no-op, while different input counts as a new run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.log import UPDATE
from seriesmill.operators import deliveries as rules
from seriesmill.operators import log_entries
from seriesmill.operators.keyed import skew_join, repartition_if_small
from seriesmill.session import run_concurrently
from seriesmill.sources.schemas import (
    REJECTED_DELIVERIES,
    REJECTED_POINTS,
    SERIES_METADATA,
    SERIES_VALUES,
    UPDATE_LOG,
    Table,
)
from seriesmill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)
from seriesmill.sources.store import Store
from seriesmill.sources.versioned import Changes


def _fingerprint(df: DataFrame) -> Column:
    """Return an aggregate expression for a checksum of ``df`` that is independent of row order."""
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.col(name).isNull())
    ]
    return F.sum(F.xxhash64(*hash_inputs).cast("decimal(28)"))


def _checked(points: DataFrame) -> tuple[DataFrame, list]:
    """Validate the points and compute their fingerprint in a single pass."""
    return materialize_with_metrics(
        rules.validate_points(repartition_if_small(points)),
        "points",
        _fingerprint(points),
    )


def _build_value_changes(validated_df: DataFrame) -> dict[Table, DataFrame]:
    return {
        SERIES_VALUES: rules.get_latest_points(validated_df),
        REJECTED_POINTS: rules.filter_invalid_points(validated_df),
    }


def _build_metadata_changes(
    deliveries: DataFrame, as_of: datetime
) -> dict[Table, DataFrame]:
    return {
        SERIES_METADATA: rules.get_latest_metadata(deliveries, as_of),
        REJECTED_DELIVERIES: rules.filter_rejected_deliveries(deliveries),
    }


def upsert_values(store: Store, points: DataFrame, as_of: datetime) -> None:
    """Upsert the latest delivered point per series and date into the observations; quarantine invalid points."""
    with temporary_tables(store.spark):
        validated_df, fingerprint = _checked(points)
        store.run_once(
            lambda: Changes(_build_value_changes(validated_df)),
            "upsert-values",
            as_of,
            *fingerprint,
        )


def upsert_metadata(store: Store, deliveries: DataFrame, as_of: datetime) -> None:
    """Upsert each series' metadata from its latest delivery; quarantine deliveries without an id."""
    fingerprint = deliveries.agg(_fingerprint(deliveries)).first()
    store.run_once(
        lambda: Changes(_build_metadata_changes(deliveries, as_of)),
        "upsert-metadata",
        as_of,
        *fingerprint,
    )


def append_new_values(store: Store, points: DataFrame, as_of: datetime) -> DataFrame:
    """Append and return the points dated after their series' latest stored date. Existing rows are not modified."""

    def build_changes() -> Changes:
        new_points = materialize(
            rules.get_incremental_points(validated_df, store.values()), "new-values"
        )
        return Changes(merge={SERIES_VALUES: new_points}, receipt=new_points)

    with temporary_tables(store.spark):
        validated_df, fingerprint = _checked(points)
        return store.run_once(build_changes, "append-values", as_of, *fingerprint)


def store_deliveries(
    store: Store, deliveries: DataFrame, points: DataFrame, as_of: datetime
) -> DataFrame:
    """Replace metadata, upsert observations and log every stored delivery.

    Returns each delivery's outcome, its valid and invalid point counts, and its series' resulting observation count. A
    failure leaves the data unchanged and is logged as an ERROR.
    """

    def build_changes() -> Changes:
        outcomes = materialize(
            rules.summarise_deliveries(deliveries, validated_df), "deliveries"
        )
        log_df = store.new_log_rows(
            as_of, log_entries.stored(outcomes.filter("outcome = 'stored'"))
        )
        upserts = {
            **_build_value_changes(validated_df),
            **_build_metadata_changes(deliveries, as_of),
            UPDATE_LOG: log_df,
        }
        return Changes(upserts, receipt=outcomes)

    with store.logging_failure(UPDATE, as_of), temporary_tables(store.spark):
        (validated_df, points_fingerprint), deliveries_fingerprint = run_concurrently(
            store.spark,
            lambda: _checked(points),
            deliveries.agg(_fingerprint(deliveries)).first,
        )
        outcomes = store.run_once(
            build_changes,
            "deliveries",
            as_of,
            *points_fingerprint,
            *deliveries_fingerprint,
        )
    outcomes_with_counts = skew_join(
        outcomes, store.values().groupBy("series_id").count(), ["series_id"]
    )
    values_after = F.zeroifnull(F.when(F.col("outcome") == "stored", F.col("count")))
    return outcomes_with_counts.select(
        *outcomes.columns, values_after.alias("values_after")
    )
