"""Exact deduplication by a distributed sort of the full texts, using only built-in Spark functions.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal texts adjacent, and
each text is compared in full with the previous one. Equality never depends on a hash.

Range boundaries must be short, so they hold only a text prefix, with ties broken by a digest and then a salt derived
from the id. A duplicate group too large for one range therefore spans several, and the first rows of its runs are
compared in full afterwards. The texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.frames import (
    document_key,
    select_kept_rows,
    lasting,
    quoted_col,
    text_or_empty,
    workspace,
)
from seriesmill.llm.ranges import KeyRanges

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_LEADING_BYTES = 32


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranges: int | None = None,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are duplicates if they match after collapsing each whitespace run to one space; the digest is computed on this
    normalised text. Exactly one row per group is kept, the one with the smallest id, even if that row is repeated.
    Null texts are treated as empty, and null ids sort last. Texts of any length are compared in full, empty input gives
    no rows, and other columns are ignored. ``ranges`` defaults to the number of shuffle partitions.
    """
    groups_df = _find_duplicate_groups(docs, id_column, text_column, ranges)
    return groups_df.select(
        F.col("document.id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, unchanged and with all their columns."""
    return select_kept_rows(
        docs,
        document_key(id_column, text_column),
        _find_duplicate_groups(docs, id_column, text_column, None),
    )


def _find_duplicate_groups(
    docs: DataFrame, id_column: str, text_column: str, range_count: int | None
) -> DataFrame:
    content = F.regexp_replace(
        text_or_empty(text_column), _IRREGULAR_WHITESPACE, " "
    ).cast("binary")
    salt = F.hex(F.xxhash64(quoted_col(id_column)))
    ranges = KeyRanges.sampled(
        docs, F.concat(_place(content, F.sha2(content, 256)), salt), range_count
    )
    texts_df = (
        docs.select(
            document_key(id_column, text_column),
            content.alias("content"),
            salt.alias("salt"),
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("place", _place(F.col("content"), F.col("text_sha256")))
    )
    first_range = ranges.number_of(F.col("place"))
    last_range = ranges.number_of(F.concat("place", F.lit("~")))
    with_range_df = texts_df.select(
        "document",
        "content",
        "text_sha256",
        ranges.number_of(F.concat("place", "salt")).alias("range"),
        (first_range != last_range).alias("straddles"),
    )
    with workspace(docs.sparkSession):
        return _merge_boundary_runs(
            lasting(
                _find_duplicate_runs(ranges.partition(with_range_df, "range")),
                "equal-runs",
            )
        )


def _place(content: Column, digest: Column) -> Column:
    return F.concat(
        F.rpad(F.hex(F.substring(content, 1, _LEADING_BYTES)), 2 * _LEADING_BYTES, "0"),
        digest,
    )


def _find_duplicate_runs(partitioned_df: DataFrame) -> DataFrame:
    """Find runs of equal texts in each range. Only the first row of a run that may span ranges retains its text."""
    sort_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("document.id"), "document.content"
    )
    ranked_df = partitioned_df.withColumns(
        {
            "is_head": ~F.lag("content").over(sort_window).eqNullSafe(F.col("content")),
            "turn": F.rank().over(sort_window),
        }
    )
    pruned_df = ranked_df.withColumn(
        "content", F.expr("if(is_head AND straddles, content, NULL)")
    )
    run_id = F.max(F.expr("if(is_head, turn, NULL)")).over(
        Window.partitionBy("range").orderBy("turn")
    )
    run_window = Window.partitionBy("range", "run")
    run_aggregates = {
        "keep_id": F.min("document.id").over(run_window),
        "group_size": F.count("*").over(run_window),
    }
    return (
        pruned_df.withColumn("run", run_id)
        .withColumns(run_aggregates)
        .drop("turn", "straddles")
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Merge runs of the same text across ranges. Only boundary texts span ranges, so each range has at most two."""
    content_window = Window.partitionBy("content")
    merged_df = runs_df.filter("content IS NOT NULL").select(
        "range",
        "run",
        F.min("keep_id").over(content_window).alias("united_id"),
        F.sum("group_size").over(content_window).alias("united_size"),
        (
            F.row_number().over(
                content_window.orderBy(F.asc_nulls_last("keep_id"), "range")
            )
            == 1
        ).alias("leads"),
    )
    return runs_df.join(F.broadcast(merged_df), ["range", "run"], "left").selectExpr(
        "document",
        "coalesce(united_id, keep_id) AS keep_id",
        "coalesce(united_size, group_size) AS group_size",
        "is_head AND coalesce(leads, true) AS kept",
        "text_sha256",
    )
