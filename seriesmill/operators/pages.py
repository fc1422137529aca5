"""Extract series metadata from landed HTML pages.

There are two parsing strategies. ``with_descriptors``, ``with_frequency`` and ``with_units`` search the whole page and
fall back on heuristics, which suits an initial inventory. ``with_labels`` uses only the page's labelled fields, and
its output is what the store persists. Each adds columns to a DataFrame that has cleaned ``markup``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.frequency import is_frequent
from seriesmill.functions.layout import page_layout
from seriesmill.functions.markup import (
    Selector,
    all_elements,
    first_element,
    first_sibling,
    short_texts,
    text_of,
    texts_with_sibling,
)
from seriesmill.functions.text import first_contained, has_text, null_if_empty
from seriesmill.operators.fetch_choice import FETCH_ORDER, get_latest_fetches
from seriesmill.operators.keyed import skew_join
from seriesmill.operators.screening import is_usable, with_markup
from seriesmill.operators.steps import ColumnSteps, column_steps
from seriesmill.portal import SOURCE_NAME
from seriesmill.sources.schemas import DESCRIPTION_FIELDS

# Frequency names to match in short texts and, as a fallback, in the raw HTML, each in order of precedence.
FREQUENCIES_IN_TEXT = (
    "Monthly",
    "Weekly",
    "Daily",
    "Quarterly",
    "Annual",
    "Biweekly",
    "Semiannual",
)
FREQUENCIES_IN_SOURCE = (
    "Monthly",
    "Daily",
    "Weekly",
    "Quarterly",
    "Annual",
    "Biweekly",
    "Semiannual",
)
FREQUENCY_SOURCE_FORMS = ("Frequency: {}", "Frequency:</div><div>{}", ">{}<")
SHORT_TEXT_LENGTH = 30
DEFAULT_FREQUENCY = "Monthly"

# Fallback phrases to match on pages without labelled units, in order of precedence.
COMMON_UNITS = (
    "Thousands of Persons",
    "Billions of Dollars",
    "Millions of Dollars",
    "Percent",
    "Index",
)
ADJUSTMENTS = ("Not Seasonally Adjusted", "Seasonally Adjusted")

# Maps each label keyword (case-insensitive) to its output column, in order of precedence.
LABEL_COLUMNS = {
    "frequency": "frequency",
    "units": "units",
    "adjustment": "seasonal_adjustment",
    "last updated": "last_updated",
    "source": "data_source",
}

DIV = Selector(tag="div")
TITLE = Selector(css_class="series-title")
LABEL = Selector(tag="span", css_class="series-meta-label")
LABEL_VALUE = Selector(tag="span", css_class="series-meta-value")
LABELLED_ITEM = Selector(css_class="series-meta-item")

INVENTORY_FIELDS = (
    "title",
    "frequency",
    "units",
    "seasonal_adjustment",
    "last_updated",
    "source",
    "data_source",
)


def _text_after_label(label: str) -> Column:
    return text_of(first_sibling(F.col("markup"), Selector(tag="div", says=label), DIV))


def _text_without_label(label: str, element: Column) -> Column:
    return F.trim(F.replace(text_of(element), F.lit(label)))


@column_steps
def with_frequency() -> ColumnSteps:
    """Add ``frequency`` and the fallback ``tier`` it came from: label, short text, ``html`` pattern or default."""
    from_label = F.col("_labelled")
    from_text = F.col("_in_text")
    from_html = F.col("_in_source")
    yield {"_labelled": null_if_empty(_text_after_label("Frequency:"))}

    texts = short_texts(F.col("markup"), SHORT_TEXT_LENGTH)
    yield {"_short_texts": F.when(from_label.isNull(), F.array_join(texts, "\n"))}
    yield {"_in_text": first_contained(F.col("_short_texts"), FREQUENCIES_IN_TEXT)}

    patterns = [
        (fmt.format(name), name)
        for name in FREQUENCIES_IN_SOURCE
        for fmt in FREQUENCY_SOURCE_FORMS
    ]
    matches = [
        F.when(F.col("html").contains(pattern), name) for pattern, name in patterns
    ]
    yield {
        "_in_source": F.when(
            from_label.isNull() & from_text.isNull(), F.coalesce(*matches)
        )
    }

    tiers = {
        "label": from_label,
        "text": from_text,
        "pattern": from_html,
        "default": F.lit(DEFAULT_FREQUENCY),
    }
    yield {
        "frequency": F.coalesce(*tiers.values()),
        "tier": F.coalesce(
            *[F.when(value.isNotNull(), tier) for tier, value in tiers.items()]
        ),
    }


@column_steps
def with_units() -> ColumnSteps:
    """Add ``units`` and ``seasonal_adjustment`` from the labelled units, falling back to known phrases in ``html``."""
    yield {"_labelled": null_if_empty(_text_after_label("Units:"))}
    yield {
        "units": F.coalesce("_labelled", first_contained(F.col("html"), COMMON_UNITS)),
        "seasonal_adjustment": first_contained(
            F.coalesce("_labelled", "html"), ADJUSTMENTS
        ),
    }


@column_steps
def with_descriptors() -> ColumnSteps:
    """Add ``title``, ``last_updated`` and ``data_source``. The last two are null if no element contains their label."""
    updated_label = "Updated:"
    source_label = "Source:"
    markup, div_text, updated_element, source_element = map(
        F.col, ("markup", "_in_div", "_stamp", "_source")
    )
    yield {
        "_in_div": _text_without_label(
            updated_label,
            first_element(markup, Selector(tag="div", says=updated_label)),
        )
    }
    yield {
        "_stamp": F.when(
            div_text == "", first_element(markup, Selector(says=updated_label))
        ),
        "_source": first_element(markup, Selector(says=source_label)),
    }
    after_label = F.trim(
        F.split_part(text_of(updated_element), F.lit(updated_label), F.lit(2))
    )
    yield {
        "title": text_of(first_element(markup, Selector(tag="h1"), TITLE)),
        "last_updated": F.when(div_text != "", div_text).when(
            updated_element != "", after_label
        ),
        "data_source": F.when(
            source_element != "", _text_without_label(source_label, source_element)
        ),
    }


@column_steps
def with_labels() -> ColumnSteps:
    """Add the ``DESCRIPTION_FIELDS`` and ``stamp``, the last-updated text used for change detection.

    Each field takes the value of its last matching label, or null if there is none. ``stamp`` comes from the first
    "last updated" label that has a value element, falling back to a metadata item's plain text. It is null, never
    empty, if the page has neither.
    """
    markup, heading, labels, stamp = map(
        F.col, ("markup", "_heading", "_labels", "_stamp")
    )

    def with_target_column(label: Column) -> Column:
        matches = [
            F.when(label["text"].rlike(f"(?i){keyword}"), name)
            for keyword, name in LABEL_COLUMNS.items()
        ]
        return label.withField("column", F.coalesce(*matches))

    def get_last_value(name: str) -> Column:
        matching_labels = F.filter(labels, lambda label: label["column"] == name)
        values = F.transform(
            matching_labels, lambda label: F.coalesce(label["sibling_text"], F.lit(""))
        )
        return F.try_element_at(values, F.lit(-1))

    def has_last_updated_value(label: Column) -> Column:
        return label["sibling_text"].isNotNull() & label["text"].rlike(
            "(?i)last updated"
        )

    yield {
        "_heading": first_element(
            markup, Selector(tag="h1", css_class=TITLE.css_class)
        ),
        "_labels": F.transform(
            texts_with_sibling(markup, LABEL, LABEL_VALUE), with_target_column
        ),
    }
    yield {
        "title": text_of(
            F.when(heading != "", heading).otherwise(first_element(markup, TITLE))
        ),
        **{name: get_last_value(name) for name in LABEL_COLUMNS.values()},
        "_stamp": F.get(F.filter(labels, has_last_updated_value), 0)["sibling_text"],
    }
    item_texts = F.transform(all_elements(markup, LABELLED_ITEM), text_of)
    updated_text = F.get(
        F.filter(item_texts, lambda text: text.contains("Last Updated:")), 0
    )
    fallback_stamp = F.trim(
        F.regexp_substr(updated_text, F.lit("(?s)(?<=Last Updated:).+"))
    )
    yield {"stamp": F.when(has_text(stamp), stamp).otherwise(fallback_stamp)}


@column_steps
def with_layout() -> ColumnSteps:
    """Add the ``layout`` of ``html``."""
    yield {"layout": page_layout(F.col("html"))}


def summarise_layouts(pages: DataFrame) -> DataFrame:
    """Summarise fetches per ``layout``: first and last seen, and how often the frequency or stamp was not found.

    ``pages`` must also have ``tier`` and ``stamp`` columns. Duplicate rows are counted once. ``example_fetch_id`` is
    the layout's latest fetch.
    """
    missing_flags = "tier = 'default' AS is_defaulted", "stamp IS NULL AS is_unstamped"
    fetches = pages.selectExpr(
        "layout", "series_id", *FETCH_ORDER, *missing_flags
    ).distinct()
    return fetches.groupBy("layout").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("series_id").alias("series"),
        F.count_if("is_defaulted").alias("default_frequency"),
        F.count_if("is_unstamped").alias("no_stamp"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max(F.struct(*FETCH_ORDER))["fetch_id"].alias("example_fetch_id"),
    )


def parse_latest_pages(
    series_pages: DataFrame,
    series: DataFrame,
    parser: Callable[[DataFrame], DataFrame],
    *columns: str,
) -> DataFrame:
    """Extract ``columns`` with ``parser`` for each ``series_id`` in ``series`` whose latest fetch is usable."""
    usable_pages = get_latest_fetches(series_pages, series).filter(is_usable())
    return parser(with_markup(usable_pages)).select("series_id", *columns)


def inventory(
    lines: DataFrame, series_pages: DataFrame, frequent_only: bool
) -> DataFrame:
    """Return the lines that have a ``series_id``, enriched with ``INVENTORY_FIELDS`` from that series' latest page.

    A series without a usable page gets empty fields and the default frequency, so it passes the frequency filter.
    """
    lines = lines.filter(has_text(F.col("series_id")))
    parsed = parse_latest_pages(
        series_pages,
        lines,
        lambda df: with_units(with_frequency(with_descriptors(df))),
        *DESCRIPTION_FIELDS,
    )
    pages = parsed.select("series_id", F.struct(*DESCRIPTION_FIELDS).alias("page"))
    defaults = [
        F.lit(DEFAULT_FREQUENCY if name == "frequency" else "").alias(name)
        for name in DESCRIPTION_FIELDS
    ]
    enriched = (
        skew_join(lines, pages, ["series_id"])
        .withColumns(
            {
                "page": F.coalesce("page", F.struct(*defaults)),
                "source": F.lit(SOURCE_NAME),
            }
        )
        .select(*lines.columns, "source", "page.*")
        .select(*lines.columns, *INVENTORY_FIELDS)
    )
    return (
        enriched.filter(is_frequent(F.col("frequency"))) if frequent_only else enriched
    )
