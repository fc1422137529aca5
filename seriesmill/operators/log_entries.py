"""Build log entries for job outcomes. The store assigns each entry's id and timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.log import (
    DAILY_UPDATE,
    ERROR,
    RETRY,
    SUCCESS,
    SYSTEM,
    UPDATE,
    entry,
)
from seriesmill.operators.refresh import OUTCOMES, tally

NO_DATA = "No data obtained"
NO_PAGE = "No usable page landed"


def _stored_message() -> Column:
    return F.format_string("Stored %d points", "points")


def stored(series: DataFrame) -> DataFrame:
    """Build an UPDATE entry with status SUCCESS for each row, reporting its ``points`` count."""
    return series.select(*entry(F.col("series_id"), UPDATE, SUCCESS, _stored_message()))


def build_download_entries(records: DataFrame) -> DataFrame:
    """Build an UPDATE entry for each stored or failed download. Later retries are driven by the failure entries."""
    status = F.col("status")
    message = (
        F.when(status == "no_page", NO_PAGE)
        .when(status == "no_data", NO_DATA)
        .otherwise(_stored_message())
    )
    records_to_log = records.filter(status.isin("ok", "no_page", "no_data"))
    return records_to_log.select(
        *entry(
            F.col("series_id"),
            UPDATE,
            F.when(status == "ok", SUCCESS).otherwise(ERROR),
            message,
        )
    )


def build_retry_entries(records: DataFrame) -> DataFrame:
    """Build a RETRY entry for each retried download."""
    succeeded = F.col("status") == "ok"
    message = F.when(
        succeeded, F.format_string("Stored %d points on retry", "points")
    ).otherwise(NO_DATA)
    return records.select(
        *entry(
            F.col("series_id"),
            RETRY,
            F.when(succeeded, SUCCESS).otherwise(ERROR),
            message,
        )
    )


def build_run_summary_entry(outcomes: DataFrame) -> DataFrame:
    """Build a single entry with a refresh's outcome counts, even if ``outcomes`` is empty."""
    message = F.format_string(
        " ".join(f"{outcome}=%d" for outcome in OUTCOMES), *OUTCOMES
    )
    return tally(outcomes).select(*entry(F.lit(SYSTEM), DAILY_UPDATE, SUCCESS, message))
