"""Read, merge and compare lists of series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions import csv_records
from seriesmill.functions.evaluation import with_pushdown_barrier
from seriesmill.functions.text import has_text
from seriesmill.operators.keyed import (
    earliest_per_key,
    skew_join,
    repartition_if_small,
    union_by_name,
)
from seriesmill.sources.schemas import CATALOGUE_FIELDS

# Matches link text that isn't a usable series name: blank, or only a seasonal adjustment label.
_PLACEHOLDER_NAME_PATTERN = r"(?i)\A *(?:(?:not )?seasonally adjusted)? *\z"


def _with_column_positions(files_df: DataFrame) -> DataFrame:
    """Add each file's 1-based catalogue column positions (``places``) and validation error, if any (``fault``)."""
    content = F.col("content")
    header = F.col("header")

    def find_first_match(matches: Column) -> Column:
        return F.nullifzero(F.array_position(matches, True)).cast("int")

    def find_column_position(name: str) -> Column:
        return find_first_match(F.transform(header, lambda col_name: col_name == name))

    positions = {name: find_column_position(name) for name in CATALOGUE_FIELDS}
    fallback_id_position = find_first_match(
        F.transform(header, lambda col_name: col_name.rlike("(?i)id"))
    )
    positions["series_id"] = F.coalesce(positions["series_id"], fallback_id_position)
    error_reason = (
        F.when(content.isNull() | ~content.rlike(r"\S"), "no_content")
        .when(csv_records.has_unclosed_quote(content), "open_quote")
        .when(F.col("places.series_id").isNull(), "no_id_column")
    )
    return (
        files_df.withColumn(
            "header",
            F.transform(csv_records.header_fields(content), csv_records.field_value),
        )
        .withColumn(
            "places",
            F.struct(*[position.alias(name) for name, position in positions.items()]),
        )
        .withColumn("fault", error_reason)
    )


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return files that can't be parsed, with a ``reason``: ``no_content``, ``open_quote`` or ``no_id_column``."""
    validated_df = _with_column_positions(repartition_if_small(files_df))
    return validated_df.select(
        *files_df.columns, with_pushdown_barrier(F.col("fault")).alias("reason")
    ).filter("reason IS NOT NULL")


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Parse ``catalogue_files`` rows into one row per record with an id, resolving columns from each file's header."""
    records = F.when(
        F.col("fault").isNull(), csv_records.split_records(F.col("content"))
    )
    field_cols = [
        csv_records.field_value(
            F.try_element_at("fields", F.col("places")[name])
        ).alias(name)
        for name in CATALOGUE_FIELDS
    ]
    return (
        _with_column_positions(repartition_if_small(files_df))
        .select(
            "file_id",
            "saved_at",
            "places",
            F.posexplode(records).alias("row_no", "record"),
        )
        .filter("row_no > 0")
        .withColumn(
            "fields",
            with_pushdown_barrier(csv_records.split_raw_fields(F.col("record"))),
        )
        .select("file_id", "row_no", *field_cols, "saved_at")
        .filter("series_id IS NOT NULL")
    )


def merge_snapshots(records_df: DataFrame) -> DataFrame:
    """Deduplicate ``parse_file_records`` output to each series' earliest record, with file count and last save time."""
    earliest_record = F.min(
        F.struct("saved_at", "file_id", "row_no", "name", "url", "source_category")
    )
    return (
        records_df.groupBy("series_id")
        .agg(
            earliest_record.alias("first"),
            F.count_distinct("file_id").alias("files"),
            F.max("saved_at").alias("last_saved_at"),
        )
        .select(
            "series_id",
            "first.name",
            "first.url",
            "first.source_category",
            F.col("first.file_id").alias("first_file_id"),
            "files",
            "last_saved_at",
        )
    )


def get_listed_ids(series_list_df: DataFrame) -> DataFrame:
    """Return every non-blank ``series_id`` in the list, including duplicates."""
    return series_list_df.filter(has_text(F.col("series_id"))).select("series_id")


def diff_series_list(series_list_df: DataFrame, crawled_df: DataFrame) -> DataFrame:
    """Compare a new crawl with the current list and return the ``added``, ``removed`` and ``renamed`` series."""
    has_id = has_text(F.col("series_id"))
    old_df = earliest_per_key(
        series_list_df.filter(has_id).select("series_id", "line_no", "name"),
        ["series_id"],
        ["line_no"],
    )
    old_df = old_df.selectExpr("series_id", "name AS old_name", "true AS was_listed")
    new_df = crawled_df.filter(has_id).selectExpr(
        "series_id", "name AS new_name", "true AS is_found"
    )
    change_type = (
        F.when(F.col("was_listed").isNull(), "added")
        .when(F.col("is_found").isNull(), "removed")
        .when(
            F.coalesce("old_name", F.lit("")) != F.coalesce("new_name", F.lit("")),
            "renamed",
        )
    )
    diff_df = old_df.join(new_df, "series_id", "full").select(
        "series_id", change_type.alias("change"), "old_name", "new_name"
    )
    return diff_df.filter("change IS NOT NULL")


def compute_list_coverage(
    series_list_df: DataFrame, metadata_df: DataFrame, values_df: DataFrame
) -> DataFrame:
    """For each listing page, count its lines, the series found in the store, and the lines missing an id or a name."""
    has_id = has_text(F.col("series_id"))
    entries_df = series_list_df.groupBy(
        F.coalesce("source_category", F.lit("")).alias("source_category"), "series_id"
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(
            F.coalesce("name", F.lit("")).rlike(_PLACEHOLDER_NAME_PATTERN)
        ).alias("weak_names"),
    )
    store_status_df = (
        union_by_name(
            metadata_df.selectExpr("series_id", "true AS stored"),
            values_df.selectExpr("series_id", "true AS observed"),
        )
        .groupBy("series_id")
        .agg(
            F.bool_or("stored").alias("stored"), F.bool_or("observed").alias("observed")
        )
    )
    return (
        skew_join(entries_df, store_status_df, ["series_id"])
        .groupBy("source_category")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(has_id, 0).otherwise(F.col("lines"))).alias(
                "lines_without_id"
            ),
            F.count_if(has_id).alias("series"),
            F.count_if(has_id & F.col("stored")).alias("stored"),
            F.count_if(has_id & F.col("observed")).alias("with_values"),
            F.sum("weak_names").alias("weak_names"),
        )
    )
