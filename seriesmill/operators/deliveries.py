"""Validate parsed downloads delivered to the store and compute the rows to upsert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.evaluation import with_pushdown_barrier
from seriesmill.functions.text import has_text, is_finite
from seriesmill.functions.times import parse_strict_date
from seriesmill.operators.keyed import latest_per_key, union_by_name
from seriesmill.portal import SOURCE_NAME
from seriesmill.sources.schemas import SERIES_METADATA, SERIES_VALUES
from seriesmill.sources.scratch import materialize

DELIVERY_ORDER = ("fetched_at", "delivery_id")
POINT_ORDER = (*DELIVERY_ORDER, "point_no")

NO_SERIES_ID = "no_series_id"


def validate_points(points: DataFrame) -> DataFrame:
    """Add the parsed date as ``day`` and a rejection ``reason``, null for valid points. Inputs are not trimmed."""
    reason = (
        F.when(~has_text(F.col("series_id")), NO_SERIES_ID)
        .when(F.col("day").isNull(), "bad_date")
        .when(~is_finite(F.col("value")), "bad_value")
    )
    return points.withColumn(
        "day", with_pushdown_barrier(parse_strict_date(F.col("date")))
    ).withColumn("reason", reason)


def filter_valid_points(validated_points: DataFrame) -> DataFrame:
    """Keep points with a series id, a valid date and a finite or null value, and convert ``date`` to a date type."""
    return (
        validated_points.filter("reason IS NULL")
        .withColumn("date", F.col("day"))
        .drop("day", "reason")
    )


def filter_invalid_points(validated_points: DataFrame) -> DataFrame:
    return validated_points.filter("reason IS NOT NULL").drop("day").distinct()


def filter_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.filter(~has_text(F.col("series_id")))
        .distinct()
        .withColumn("reason", F.lit(NO_SERIES_ID))
    )


def get_latest_points(validated_points: DataFrame) -> DataFrame:
    """Return the latest valid point for each series and date, even if its value is null."""
    return latest_per_key(
        filter_valid_points(validated_points), SERIES_VALUES.key, POINT_ORDER
    ).select(SERIES_VALUES.columns)


def get_incremental_points(
    validated_points: DataFrame, stored_values: DataFrame
) -> DataFrame:
    """Return the latest points dated after their series' high-water mark, or all of them if the series has none.

    The high-water marks (the latest stored date per series) are materialized so that Spark knows their size. If they
    are small, it filters old points at the scan. Otherwise it joins them to the deduplicated points, where even a hot
    series has only one row per date.
    """
    high_water_marks = stored_values.groupBy(F.col("series_id").alias("stored_id")).agg(
        F.max("date").alias("stored_until")
    )
    is_old = F.expr("series_id = stored_id AND date <= stored_until")
    return get_latest_points(validated_points).join(
        materialize(high_water_marks, "marks"), is_old, "left_anti"
    )


def to_stored_metadata(descriptions: DataFrame, as_of: datetime) -> DataFrame:
    """Build full replacement metadata rows with ``last_checked`` set to ``as_of``. No existing values are preserved."""
    audit_columns = {
        "last_checked": F.lit(as_of.isoformat()),
        "source": F.lit(SOURCE_NAME),
        "notes": F.lit(None),
    }
    return SERIES_METADATA.conform(descriptions.withColumns(audit_columns))


def get_latest_metadata(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Return one replacement metadata row per series, built from its latest delivery."""
    valid_deliveries = deliveries.filter(has_text(F.col("series_id")))
    return to_stored_metadata(
        latest_per_key(valid_deliveries, ["series_id"], DELIVERY_ORDER), as_of
    )


def summarise_deliveries(
    deliveries: DataFrame, validated_points: DataFrame
) -> DataFrame:
    """Label each delivery ``stored`` or ``rejected`` and count its distinct valid ``points`` and ``bad_points``."""
    # Pack point numbers into 64-bit bitmaps, which deduplicates them and shuffles one row per 64 distinct points.
    buckets = validated_points.groupBy(
        "delivery_id",
        F.col("reason").isNull().alias("valid"),
        F.shiftright("point_no", 6),
    )
    bucket_counts = buckets.agg(
        F.expr("bit_count(bit_or(shiftleft(1L, point_no & 63))) AS members")
    )
    is_valid = F.col("valid")
    point_count = F.col("members")
    delivery_counts = bucket_counts.groupBy("delivery_id").agg(
        F.sum(F.when(is_valid, point_count)).alias("points"),
        F.sum(F.when(~is_valid, point_count)).alias("bad_points"),
    )
    outcome = F.when(has_text(F.col("series_id")), "stored").otherwise("rejected")
    return (
        deliveries.select("delivery_id", "series_id", outcome.alias("outcome"))
        .distinct()
        .join(delivery_counts, "delivery_id", "left")
        .fillna(0, ["points", "bad_points"])
    )


def get_latest_dates(stored_values: DataFrame, *series_tables: DataFrame) -> DataFrame:
    """Return the latest stored date and its value for each series in ``stored_values`` or any of ``series_tables``."""
    combined = union_by_name(
        stored_values, *[table.select("series_id") for table in series_tables]
    ).filter(has_text(F.col("series_id")))
    return combined.groupBy("series_id").agg(
        F.max("date").alias("latest_date"),
        F.max_by("value", "date").alias("latest_value"),
    )
