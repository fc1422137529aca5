"""String and numeric column helpers shared by the parsers."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\r\f\v"


def has_text(text: Column) -> Column:
    """Return whether the text is non-null and non-empty. The result is never null."""
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def squeeze_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[^\S ]", " "))


def replace_in_order(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements sequentially."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def first_contained(text: Column, phrases: Iterable[str]) -> Column:
    """Return the first of ``phrases``, in the order given, that the text contains, or null if none match."""
    return F.coalesce(*[F.when(text.contains(phrase), phrase) for phrase in phrases])


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf
