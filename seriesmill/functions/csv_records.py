"""Split the text of a whole CSV file into records and fields.

Spark's CSV reader expects one header for all files and ``from_csv`` expects one record per row, so neither can parse a
column of files with different headers. Quoted fields may contain commas, line breaks and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.functions.text import null_if_empty

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_UNQUOTED = r"(?:[^,\r\n]+|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def has_unclosed_quote(content: Column) -> Column:
    return ~content.rlike(rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z")


def split_records(content: Column) -> Column:
    """Split a file into raw records, header first, skipping empty lines."""
    return F.regexp_extract_all(content, F.lit(rf"\G(?:\r?\n)*+(?!\z)({_RECORD})"), 1)


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )


def header_fields(content: Column) -> Column:
    """Return the raw fields of the first record; see ``split_raw_fields``."""
    return split_raw_fields(F.regexp_extract(content, rf"\A(?:\r?\n)*+({_RECORD})", 1))


def field_value(field: Column) -> Column:
    """Unquote a raw field without trimming it. Return null if it is empty."""
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))
