"""Detect changes between the portal's data and the store, and build version histories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.times import moment
from seriesmill.operators.deliveries import (
    DELIVERY_ORDER,
    validate_points,
    filter_valid_points,
    get_latest_points,
)
from seriesmill.operators.fetch_choice import FETCH_ORDER, get_latest_fetches
from seriesmill.operators.keyed import repartition_if_small, union_by_name
from seriesmill.operators.pages import parse_latest_pages, with_labels
from seriesmill.operators.payloads import parse_lines, filter_valid_lines
from seriesmill.operators.screening import extract_usable_markup
from seriesmill.operators.timeline import HotKeys, Timeline, runs
from seriesmill.sources.scratch import materialize

# Descriptive fields tracked for changes. The update timestamp is excluded because it changes with every release.
TRACKED_METADATA_FIELDS = (
    "title",
    "frequency",
    "units",
    "seasonal_adjustment",
    "data_source",
)
# Each salt bucket of a hot series adds a row to the join, so cap them well below such a series' observation count.
_MAX_SLICES = 256


def detect_value_changes(values_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Return the observations ``added``, ``revised`` or ``withdrawn`` by each series' latest readable download.

    Stored and published rows are co-partitioned by series, so one shuffle per side serves both the join and the
    comparison. Skewed series that are too large for one task are salted by month.
    """
    # Each task holds rows from both sides, so use twice as many partitions as for a single table.
    num_partitions = 2 * int(
        values_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = HotKeys.find(values_df, ["series_id"], num_partitions)
    num_salts = F.when(hot_keys.condition, min(hot_keys.slices, _MAX_SLICES)).otherwise(
        1
    )
    salt = F.pmod(F.hash(F.trunc("date", "month")), num_salts)
    join_keys = ["series_id", "slice"] if hot_keys.slices else ["series_id"]

    lines_df = materialize(
        parse_lines(get_latest_fetches(payloads_df)).drop(*FETCH_ORDER), "lines"
    )
    published_df = (
        filter_valid_lines(lines_df)
        .withColumn("slice", salt)
        .repartition(num_partitions, *join_keys)
    )
    # Every download that isn't rejected outright has a first line, even if that line is invalid.
    readable_series_df = lines_df.filter("line_no = 1").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    stored_df = (
        values_df.select("series_id", "date", "value", salt.alias("slice")).join(
            readable_series_df.repartition(num_partitions, *join_keys),
            join_keys,
            "left_semi",
        )
        # Spark skips this repartition if the join has already shuffled the rows.
        .repartition(num_partitions, *join_keys)
    )
    is_stored = F.col("line_no").isNull()
    comparison_df = (
        union_by_name(published_df, stored_df)
        .groupBy(*join_keys, "date")
        # max() on a struct uses sort-based aggregation, which needs less memory than hash-aggregating all observations.
        .agg(
            F.max(F.when(is_stored, F.struct("value"))).alias("old"),
            F.max(F.when(~is_stored, F.struct("line_no", "value"))).alias("new"),
        )
        .withColumns({"old_value": F.col("old.value"), "new_value": F.col("new.value")})
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "withdrawn")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "revised")
    )
    diff_df = comparison_df.select(
        "series_id", "date", change_type.alias("change"), "old_value", "new_value"
    )
    return diff_df.filter("change IS NOT NULL")


def detect_metadata_drift(metadata_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return one row per stored field that differs from the series' latest page. Empty page fields are ignored."""
    latest_pages_df = parse_latest_pages(
        pages_df, metadata_df, with_labels, *TRACKED_METADATA_FIELDS
    )
    stored_df = metadata_df.select(
        "series_id", F.struct(*TRACKED_METADATA_FIELDS).alias("stored")
    )
    stack_args = ", ".join(
        f"'{name}', stored.{name}, {name}" for name in TRACKED_METADATA_FIELDS
    )
    return (
        latest_pages_df.join(stored_df, "series_id")
        .selectExpr(
            "series_id",
            f"stack({len(TRACKED_METADATA_FIELDS)}, {stack_args}) AS (field, stored_value, page_value)",
        )
        .filter("page_value != '' AND page_value IS DISTINCT FROM stored_value")
    )


def build_description_history(pages_df: DataFrame) -> DataFrame:
    """Build each series' metadata history, with one row per run of consecutive usable fetches with equal metadata."""
    descriptions_df = with_labels(extract_usable_markup(pages_df)).select(
        "series_id", *FETCH_ORDER, *TRACKED_METADATA_FIELDS
    )
    fetches_df = materialize(descriptions_df.distinct(), "descriptions")
    versions_df = runs(
        Timeline.of(fetches_df, ["series_id"], FETCH_ORDER),
        TRACKED_METADATA_FIELDS,
        {"fetches": F.lit(True)},
    )
    return versions_df.withColumnRenamed("run_no", "version_no")


def build_value_history(points_df: DataFrame) -> DataFrame:
    """Build each observation's history across deliveries, with one row per value version and its validity interval."""
    key_cols = ["series_id", "date"]
    valid_df = filter_valid_points(validate_points(points_df))
    hot_keys = HotKeys.find(valid_df, key_cols)
    # Without hot keys, a single shuffle on the observation key serves all steps.
    by_delivery = (
        valid_df if hot_keys.slices else valid_df.repartition(*key_cols)
    ).groupBy(*key_cols, "delivery_id")
    last_points_df = by_delivery.agg(
        *[F.max_by(name, "point_no").alias(name) for name in ("fetched_at", "value")]
    )
    return runs(
        Timeline.of(last_points_df, key_cols, DELIVERY_ORDER, hot_keys), ["value"]
    ).withColumnRenamed("run_no", "version_no")


def get_values_as_of(points_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the observations, ignoring deliveries fetched after ``as_of``."""
    return get_latest_points(
        validate_points(
            repartition_if_small(points_df.filter(F.col("fetched_at") <= moment(as_of)))
        )
    )
