"""Resolve links against a base URL, as described in RFC 3986 section 5.2."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.functions.evaluation import evaluate_once

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_PARTS = rf"(?s)\A({_ORIGIN})([^?#]*+)(.*)"
_DOT_SEGMENT = r"/\.\.?(?:[/?#]|\z)"


def last_segment(url: Column) -> Column:
    """Return everything after the last slash, including the query and fragment."""
    return F.substring_index(url, "/", -1)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL, without any further normalization."""

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, rf"\A{pattern}", 0)

    directory = F.regexp_replace(
        extract_base_prefix(rf"{_ORIGIN}(?:[^?#]*/)?"), rf"\A{_SCHEME}//[^/]*+\z", "$0/"
    )
    prefix = (
        F.when(href.startswith("//"), extract_base_prefix(_SCHEME))
        .when(href.startswith("/"), extract_base_prefix(_ORIGIN))
        .when(href.rlike(rf"\A{_SCHEME}"), "")
        .otherwise(directory)
    )
    return (
        F.when(href.startswith("?"), F.concat(extract_base_prefix("[^?#]*"), href))
        .when(
            href.startswith("#") | (href == ""),
            F.concat(extract_base_prefix("[^#]*"), href),
        )
        .otherwise(evaluate_once(F.concat(prefix, href), _remove_dot_segments))
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (F.regexp_extract(url, _PARTS, group) for group in (1, 2, 3))
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*|[^/]+"), 0
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_replace(acc, r"/?[^/]*\z", ""))
            .otherwise(F.concat(acc, segment))
        )

    return F.when(
        url.rlike(_DOT_SEGMENT),
        F.concat(origin, F.aggregate(segments, F.lit(""), apply_segment), suffix),
    ).otherwise(url)
