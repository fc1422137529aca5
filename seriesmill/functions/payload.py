"""Parse an observation CSV payload: strip its HTML wrapper, split it into lines, and extract dates and values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.functions.evaluation import evaluate_once
from seriesmill.functions.text import ASCII_WHITE_SPACE, is_finite, replace_in_order
from seriesmill.functions.times import ISO_DATE

# Tokens that, like an empty field, mark an observation that exists but has no value.
MISSING_VALUE_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# HTML entities that a browser writes into a wrapped payload, in decoding order: ``&amp;quot;`` decodes to a quote.
WRAPPER_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
    "&quot;": '"',
    "&apos;": "'",
}

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_MISSING = "|".join([*map(re.escape, MISSING_VALUE_TOKENS), ""])
_LINE = r"\G([^\n]+)(?:(?<!\r)\n|\r\n|\z)(?:[^\S\n]*+\n)*+"
# Capture and preserve the text after an unclosed "<", so that it is scanned once rather than from every "<".
_TAG_OR_UNCLOSED_REST = r"<[^>]++>|(<[^>]*+\z)"
_HEADER_WITH_TWO_FIELDS = r'\A(?:[^,"\n]++|"[^"\n]*+")*+,'


def _field_pattern(content: str) -> str:
    """Build a regex for a whole CSV field, optionally padded or quoted, that captures its content in group 2."""
    return rf' *+("?)({content})\1 *+(?:,|\z)'


def csv_text(payload: Column) -> Column:
    """Extract plain CSV text from a payload that a browser may have wrapped in a ``pre`` or ``body`` element."""

    def extract_inner_html(tag: str) -> Column:
        return F.regexp_extract(
            payload, rf"(?s)\A(?>.*?<{tag})[^>]*+>((?:[^<]+|<(?!/{tag}>))*+)</{tag}>", 1
        )

    # Most payloads contain no entities or tags, and checking for one character is much cheaper than replacing.
    def decode_entities(text: Column) -> Column:
        return F.when(
            text.contains("&"), replace_in_order(text, WRAPPER_ENTITIES)
        ).otherwise(text)

    def strip_tags(text: Column) -> Column:
        return F.when(
            text.contains("<"), F.regexp_replace(text, _TAG_OR_UNCLOSED_REST, "$1")
        ).otherwise(text)

    content = F.when(payload.contains("<pre"), extract_inner_html("pre")).otherwise(
        extract_inner_html("body")
    )
    wrapped = F.when(payload.contains("<html"), content)
    unwrapped = evaluate_once(
        wrapped, lambda text: F.when(text != "", text).otherwise(payload)
    )
    return F.btrim(
        evaluate_once(evaluate_once(unwrapped, decode_entities), strip_tags),
        F.lit(ASCII_WHITE_SPACE),
    )


def text_rejection_reason(text: Column) -> Column:
    """Return the reason to reject a whole ``csv_text`` (``no_data`` or ``one_column``), or null if it is valid."""
    return F.when(text.isNull() | ~text.contains("\n"), "no_data").when(
        ~text.rlike(_HEADER_WITH_TWO_FIELDS), "one_column"
    )


def text_lines(text: Column) -> Column:
    """Split a ``csv_text`` into non-blank lines, with the header at index 0."""
    return F.regexp_extract_all(text, F.lit(_LINE), 1)


def line_fields(line: Column) -> Column:
    """Parse a line into ``date`` (null unless a valid ``yyyy-MM-dd``) and ``value`` (null unless a plain number).

    A cast alone would also accept ``2020`` as a date, and ``1d`` or ``inf`` as a number.
    """
    date = F.regexp_extract(line, rf"\A{_field_pattern(ISO_DATE)}", 2).try_cast("date")
    value = F.get(
        F.regexp_extract_all(line, F.lit(rf"\A[^,]*,{_field_pattern(_NUMBER)}"), 2), 0
    ).cast("double")
    return F.struct(date.alias("date"), value.alias("value"))


def line_rejection_reason(line: Column, fields: Column) -> Column:
    """Validate a line and its ``line_fields``, returning ``bad_date``, ``bad_value``, or null if it is valid."""
    is_missing = line.rlike(rf"\A[^,]*+(?:\z|,{_field_pattern(_MISSING)})")
    is_valid_value = F.coalesce(is_finite(fields["value"]), is_missing)
    return F.when(fields["date"].isNull(), "bad_date").when(
        ~is_valid_value, "bad_value"
    )
