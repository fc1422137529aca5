"""Builders for synthetic portal pages, fetches and series metadata used in tests."""

from __future__ import annotations

from tests.support.plain_pages import ROOT_URL
from tests.support.tables import ago

ACCESS_DENIED_HTML = "<h1>Access Denied</h1>"


def category(name: str | int) -> str:
    return f"{ROOT_URL}{name}"


def make_category_page(
    *categories: str | int,
    series: tuple[str, ...] = (),
    next_page: str | int | None = None,
) -> str:
    """Build the HTML for a category page. Each ``series`` entry is either ``id`` or ``id=link text``."""
    links = [f'<a href="/categories/{name}">{name}</a>' for name in categories]
    links += [
        f'<a href="/series/{entry.partition("=")[0]}">{entry.rpartition("=")[2]}</a>'
        for entry in series
    ]
    if next_page is not None:
        links.append(
            f'<ul class="pagination"><li><a href="/categories/{next_page}">Next</a></li></ul>'
        )
    return "".join(links)


def make_category_fetches(pages: dict) -> list[tuple]:
    return [
        (fetch_id, category(name), ago(days=1), html)
        for fetch_id, (name, html) in enumerate(pages.items())
    ]


def make_series_page(
    frequency: str = "Daily", stamp: str | None = "new stamp", title: str = "A title"
) -> str:
    fields = {"Frequency": frequency, **({"Last Updated": stamp} if stamp else {})}
    items = "".join(
        f'<li><span class="series-meta-label">{label}:</span> <span class="series-meta-value">{value}</span></li>'
        for label, value in fields.items()
    )
    return f'<h1 class="series-title">{title}</h1><div>Frequency:</div><div>{frequency}</div><ul>{items}</ul>'


def stored_series(
    series_id: str,
    frequency: str | None = "Daily",
    checked: str | None = "2024-01-01",
    **extra_fields,
) -> dict:
    return dict(
        series_id=series_id,
        frequency=frequency,
        last_checked=checked,
        last_updated="old stamp",
        **extra_fields,
    )
