"""Classify page fetches as usable, blocked or failed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.markup import clean_markup
from seriesmill.operators.fetch_choice import FETCH_ORDER
from seriesmill.operators.keyed import latest_per_key, repartition_if_small
from seriesmill.operators.steps import ColumnSteps, column_steps
from seriesmill.portal import ACCESS_DENIED_PHRASES


def is_blocked_page() -> Column:
    return reduce(
        or_, (F.col("html").contains(phrase) for phrase in ACCESS_DENIED_PHRASES)
    )


def is_usable() -> Column:
    return F.col("html").isNotNull() & ~is_blocked_page()


def fetch_state() -> Column:
    """Return ``failed`` for null HTML, ``blocked`` if access was denied, else ``usable`` (even for an empty page)."""
    return (
        F.when(F.col("html").isNull(), "failed")
        .when(is_blocked_page(), "blocked")
        .otherwise("usable")
    )


@column_steps
def with_markup() -> ColumnSteps:
    """Add ``markup``, the cleaned ``html``. Nulls propagate to all derived columns with no parsing cost."""
    yield {"markup": clean_markup(F.col("html"))}


def extract_usable_markup(pages: DataFrame) -> DataFrame:
    """Return the usable fetches with their cleaned ``html`` added as ``markup``.

    Duplicates are kept: deduplicating the parsed output shuffles far less data than deduplicating the pages.
    """
    return with_markup(repartition_if_small(pages.filter(is_usable())))


def get_unusable_fetches(pages: DataFrame) -> DataFrame:
    """Return the distinct blocked and failed fetches, with ``state`` in place of ``html``."""
    return (
        pages.filter(~is_usable())
        .withColumn("state", fetch_state())
        .drop("html")
        .distinct()
    )


def classify_fetches(pages: DataFrame, kind: str, key_col: str) -> DataFrame:
    """Return one row per fetch with its ``state`` and ``is_newest``, which flags the latest fetch per ``key_col``."""
    latest_df = latest_per_key(
        pages.select(key_col, *FETCH_ORDER), [key_col], FETCH_ORDER
    ).selectExpr("fetch_id", "true AS newest")
    states = pages.select(
        "fetch_id", F.col(key_col).alias("target"), fetch_state().alias("state")
    ).distinct()
    return states.join(latest_df, "fetch_id", "left").select(
        F.lit(kind).alias("kind"),
        "fetch_id",
        "target",
        "state",
        F.col("newest").isNotNull().alias("is_newest"),
    )


def classify_page_fetches(
    category_pages: DataFrame, series_pages: DataFrame
) -> DataFrame:
    """Apply ``classify_fetches`` to category and series pages and union the results."""
    return classify_fetches(category_pages, "category", "url").union(
        classify_fetches(series_pages, "series", "series_id")
    )
