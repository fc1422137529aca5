"""Strict date and timestamp parsing, and arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are lenient (they accept "2020" as a date), so validate the format first.
ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME = rf"{ISO_DATE}(?:[T ]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d{{1,6}})?)?"


def moment(value: datetime) -> Column:
    """Return ``value`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def parse_strict_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd``, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted as ``yyyy-MM-dd[(T| )HH:mm:ss[.ffffff]]``, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_ISO_TIME}\z"), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )
