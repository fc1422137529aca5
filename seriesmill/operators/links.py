"""Extract series, subcategory and pagination links from landed category pages."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.markup import (
    Selector,
    all_elements,
    attribute_of,
    has_attribute,
    is_marked,
    mark_subtrees,
    text_of,
)
from seriesmill.functions.urls import last_segment, resolve_url
from seriesmill.operators.screening import fetch_state, extract_usable_markup
from seriesmill.operators.steps import ColumnSteps, column_steps
from seriesmill.portal import CATEGORY_PATH, ROOT_URL, SERIES_PATH

ANCHOR = Selector(tag="a")
PAGER = Selector(tag="ul", class_part="pagination")
NEXT_PAGE_TEXT = "Next"

LINK_ORDER = ("fetch_id", "link_no")


def _link_struct(index: Column, kind: Column, anchor: Column) -> Column:
    return F.struct(
        (index + 1).alias("link_no"), kind.alias("kind"), anchor.alias("anchor")
    )


def _series_link_steps() -> ColumnSteps:
    """Build the ``_to_series`` link array from a page's ``_anchors``."""

    def is_series_link(anchor: Column) -> Column:
        return anchor.contains(SERIES_PATH) & attribute_of(anchor, "href").contains(
            SERIES_PATH
        )

    anchors = F.filter("_anchors", is_series_link)
    yield {
        "_to_series": F.transform(
            anchors, lambda anchor, index: _link_struct(index, F.lit("series"), anchor)
        )
    }


def _category_link_steps() -> ColumnSteps:
    """Extract a page's ``_anchors``, marking those in pagination lists, and build the ``_to_categories`` link array."""
    markup, page_url, links, next_index = map(
        F.col, ("markup", "page_url", "_links", "_next_at")
    )

    def parse_anchor(anchor: Column) -> Column:
        is_next_link = (
            is_marked(anchor)
            & (text_of(anchor) == NEXT_PAGE_TEXT)
            & has_attribute(anchor, "href")
        )
        return F.struct(
            anchor.alias("anchor"),
            attribute_of(anchor, "href").alias("href"),
            is_next_link.alias("next"),
        )

    def is_subcategory(link: Column, index: Column) -> Column:
        return (
            (index != next_index)
            & link["href"].contains(CATEGORY_PATH)
            & ~link["url"].isin(page_url, F.lit(ROOT_URL))
        )

    def build_category_link(link: Column, index: Column) -> Column:
        return _link_struct(
            index,
            F.when((index == 0) & (next_index >= 0), "next").otherwise("subcategory"),
            link["anchor"],
        )

    annotated_markup = F.when(
        markup.contains(PAGER.class_part), mark_subtrees(markup, PAGER)
    ).otherwise(markup)
    yield {"_anchors": all_elements(annotated_markup, ANCHOR)}
    candidate_anchors = F.filter(
        "_anchors", lambda anchor: anchor.contains(CATEGORY_PATH) | is_marked(anchor)
    )
    parsed_anchors = F.transform(candidate_anchors, parse_anchor)
    yield {
        "_links": F.transform(
            parsed_anchors,
            lambda link: link.withField("url", resolve_url(page_url, link["href"])),
        )
    }
    next_page_flags = F.transform(
        links, lambda link: link["next"] & (link["url"] != page_url)
    )
    yield {"_next_at": F.array_position(next_page_flags, True) - 1}
    links_to_follow = F.concat(
        F.filter(links, lambda _, index: index == next_index),
        F.filter(links, is_subcategory),
    )
    yield {"_to_categories": F.transform(links_to_follow, build_category_link)}


def _explode_link_steps(*array_columns: str) -> ColumnSteps:
    """Explode the link arrays into one row per link and add the link's columns."""
    yield {"_link": F.explode(F.concat(*array_columns))}
    yield {"_href": attribute_of(F.col("_link.anchor"), "href")}
    yield {"url": resolve_url(F.col("page_url"), F.col("_href"))}
    yield {
        "link_no": F.col("_link.link_no"),
        "kind": F.col("_link.kind"),
        "target_id": last_segment(F.col("url")),
        "name": text_of(F.col("_link.anchor")),
    }


@column_steps
def _with_series_link() -> ColumnSteps:
    yield {"_anchors": all_elements(F.col("markup"), ANCHOR)}
    yield from chain(_series_link_steps(), _explode_link_steps("_to_series"))


@column_steps
def _with_category_link() -> ColumnSteps:
    yield from chain(_category_link_steps(), _explode_link_steps("_to_categories"))


@column_steps
def _with_any_link() -> ColumnSteps:
    yield from chain(
        _category_link_steps(),
        _series_link_steps(),
        _explode_link_steps("_to_categories", "_to_series"),
    )


def _get_listing_pages(category_pages: DataFrame) -> DataFrame:
    return extract_usable_markup(category_pages).withColumnRenamed("url", "page_url")


def series_links(category_pages: DataFrame) -> DataFrame:
    """Return one row per series link on a usable page, numbered within its fetch. Input rows are not deduplicated."""
    links = _with_series_link(_get_listing_pages(category_pages))
    return links.select(
        *LINK_ORDER,
        "page_url",
        F.col("target_id").alias("series_id"),
        "name",
        "url",
        "fetched_at",
    )


def extract_category_links(category_pages: DataFrame) -> DataFrame:
    """Return one row per link that a crawl follows from a usable page. Input rows are not deduplicated.

    The ``next`` link, the first "Next" in a pagination list that points to another page, is numbered 1. The
    ``subcategory`` links follow in document order, excluding links to the root and to the page itself.
    """
    links = _with_category_link(_get_listing_pages(category_pages))
    return links.select(
        *LINK_ORDER,
        "page_url",
        "kind",
        "url",
        F.col("target_id").alias("category_id"),
        "name",
    )


def extract_all_links(category_pages: DataFrame) -> DataFrame:
    """Extract category links and series links (kind ``series``) in a single pass over the pages."""
    links = _with_any_link(_get_listing_pages(category_pages))
    return links.select(*LINK_ORDER, "page_url", "kind", "url", "target_id", "name")


def find_dangling_links(category_pages: DataFrame) -> DataFrame:
    """Return linked category pages that have no usable fetch, with the reason, attempt count and referrers."""
    referrer_stats = (
        extract_category_links(category_pages)
        .groupBy("url")
        .agg(
            F.count_distinct("page_url").alias("referrers"),
            F.min("page_url").alias("first_referrer"),
        )
    )
    state = F.col("state")
    fetch_stats = (
        category_pages.select("url", "fetch_id", fetch_state().alias("state"))
        .groupBy("url")
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            F.bool_or(state == "usable").alias("usable"),
            F.bool_or(state == "blocked").alias("blocked"),
        )
    )
    reason = (
        F.when(F.col("attempts").isNull(), "never_landed")
        .when(F.col("blocked"), "blocked")
        .otherwise("failed")
    )
    return (
        referrer_stats.join(fetch_stats, "url", "left")
        .filter("usable IS NOT TRUE")
        .select(
            "url", reason.alias("reason"), "attempts", "referrers", "first_referrer"
        )
        .fillna(0, "attempts")
    )
