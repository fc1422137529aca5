"""Parse landed payloads into observations and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions import payload
from seriesmill.functions.evaluation import with_pushdown_barrier
from seriesmill.operators.keyed import repartition_if_small
from seriesmill.operators.steps import ColumnSteps, column_steps
from seriesmill.sources.schemas import REJECTED_PAYLOADS


def deduplicate_fetches(payloads: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id`` before parsing, since a raw payload is smaller than its parsed rows."""
    return repartition_if_small(payloads.dropDuplicates(["fetch_id"]))


def with_csv_text(payloads: DataFrame) -> DataFrame:
    """Replace ``payload`` with its plain ``csv_text``."""
    return payloads.withColumn("csv_text", payload.csv_text(F.col("payload"))).drop(
        "payload"
    )


def parse_lines(payloads: DataFrame) -> DataFrame:
    """Parse payloads into one row per data line, with ``line_no``, ``date`` and ``value``, or a rejection ``reason``.

    A fully rejected payload produces one row with line number 0. ``line`` is populated for invalid lines only.
    """
    fetch_cols = ["fetch_id", "fetched_at", "series_id"]
    text = F.col("csv_text")
    payload_error = F.col("fault")
    line = F.col("line")
    lines = F.when(payload_error.isNull(), payload.text_lines(text)).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    return (
        with_csv_text(payloads)
        .withColumn("fault", payload.text_rejection_reason(text))
        .select(*fetch_cols, "fault", F.posexplode(lines).alias("line_no", "line"))
        .filter("line_no > 0 OR fault IS NOT NULL")
        .withColumn("fields", with_pushdown_barrier(payload.line_fields(line)))
        .withColumn(
            "reason",
            F.coalesce(
                payload_error, payload.line_rejection_reason(line, F.col("fields"))
            ),
        )
        .select(
            *fetch_cols,
            "line_no",
            "fields.*",
            "reason",
            F.when(F.col("reason").isNotNull(), line).alias("line"),
        )
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid observations from ``parse_lines``. A null value means the portal marks it as missing."""
    return lines.filter("reason IS NULL").drop("reason", "line")


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NOT NULL").select(REJECTED_PAYLOADS.columns)


@column_steps
def with_observations() -> ColumnSteps:
    """Parse each ``payload`` into array columns on the same row, avoiding any shuffle or aggregation.

    ``data`` holds the observations in line order and is null if the entire payload is rejected. ``rejects`` holds the
    payload-level rejection or the invalid lines; it is null if there are none or the row has no ``fetch_id``.
    """
    text, payload_error, lines, parsed = map(
        F.col, ("_text", "_fault", "_lines", "_parsed")
    )
    yield {"_text": payload.csv_text(F.col("payload"))}
    yield {"_fault": payload.text_rejection_reason(text)}
    yield {"_lines": F.when(payload_error.isNull(), payload.text_lines(text))}
    yield {"_parsed": F.transform(lines, payload.line_fields)}
    yield {
        "data": F.filter(
            parsed,
            lambda fields, i: (i > 0)
            & payload.line_rejection_reason(lines[i], fields).isNull(),
        )
    }

    def build_reject(line_no: Column, reason: Column, line: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"), reason.alias("reason"), line.alias("line")
        )

    checked = F.transform(
        lines,
        lambda line, i: build_reject(
            i, payload.line_rejection_reason(line, parsed[i]), line
        ),
    )
    invalid_lines = F.filter(
        checked, lambda line, i: (i > 0) & line["reason"].isNotNull()
    )
    has_invalid_lines = F.array_size("data") < F.array_size(lines) - 1
    payload_reject = F.array(
        build_reject(F.lit(0), payload_error, F.lit(None).cast("string"))
    )
    is_payload_rejected = payload_error.isNotNull() & F.col("fetch_id").isNotNull()
    yield {
        "rejects": F.when(has_invalid_lines, invalid_lines).when(
            is_payload_rejected, payload_reject
        )
    }
