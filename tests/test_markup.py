"""Tests that regex-based HTML parsing matches a tree-based parser. All pages are synthetic."""

from __future__ import annotations

import html
import random
import time

import pytest
from pyspark.sql import functions as F
from seriesmill.functions.markup import Selector, all_elements, clean_markup, text_of
from seriesmill.functions.urls import resolve_url
from seriesmill.queries import all_queries
from tests.support.portal import category
from tests.support.tables import NOW, collect_sorted_tuples, write_tables

TEXTS = [
    *[
        "Frequency:",
        "Units:",
        "Updated:",
        "Source:",
        "Last Updated:",
        "LAST UPDATED",
        "Seasonal Adjustment:",
        "units",
    ],
    *[
        "Daily",
        "Weekly",
        "Biweekly",
        "Semiannual",
        "Annual",
        "Frequency: Quarterly and more than thirty characters",
    ],
    *[
        "Percent",
        "Index",
        "Not Seasonally Adjusted",
        "Seasonally Adjusted",
        "Next",
        "Next",
        "Next",
        " ",
        "\n\t",
        "Žeř",
    ],
    *["a &amp; b", "&amp;lt;", "&lt;div&gt;", "&nbsp;", "&eacute;&#x41;&#66;"],
    *["1 < 2", "x <> y", "a > b", "R & D", "$1"],
    *["R&amp D ", "&copy 2020", "&#233 ", "&notit;", "&lt=&#x41="],
]
CLASSES = [
    *[
        'class="series-title"',
        "class='wide series-title'",
        "CLASS=series-title",
        'class="series-title-bar"',
    ],
    *['class="series-meta-label"', 'class="series-meta-value"'] * 4,
    *[
        'class = "series-meta-item"',
        'class="pager pagination-lg"',
        'data-class="series-title"',
        "hidden",
    ],
    *[
        'title="a > b"',
        "title='<a href=\"/series/FAKE\">'",
        'title="class=series-title"',
        'title="<!--"',
    ],
]
HREFS = [
    *[
        'href="/series/A"',
        "href='/series/B?x=1&amp;y=2#z'",
        "HREF=/series/C/",
        'href="https://b.example/series/D"',
    ],
    *[
        'href="/categories/1"',
        'href="/categories/2"',
        'href="/categories/"',
        'href="?page=2"',
        'href="../series/E"',
    ],
    *[
        'data-href="/series/NO"',
        'href="/SERIES/NO"',
        'href="&#47;series&#47;F"',
        'href="//other.example/categories/3"',
    ],
    'href="/series/G&#233&amp"',
]
EXTRA_MARKUP = [
    *[
        "<br>",
        "<img src=x alt='Source: none'>",
        "<hr/>",
        "<!-- <a href='/series/OLD'>Next</a> -->",
        "<!DOCTYPE html>",
    ],
    "<script>if (a<b) row = '<div>Units:</div><div>none</div>';</script>",
    *["</br>", "</p>", "</td>", "</span>", "</div>", "<i>", "<span/>"],
    *[
        "<p>",
        "<p>",
        "<li>",
        "<dl><dt>",
        "<dd>",
        "</dl>",
        "<table><td>",
        "<tr>",
        "<th>",
        "<tfoot>",
        "</table>",
        "<h2>",
    ],
    *[
        "<select><optgroup><option>Daily<option>",
        "<option>",
        "<button>",
        "<table><col><caption>",
        "<style>a{}</style>",
    ],
    *[
        "<textarea><h1>Weekly</h1><!-- &amp;</textarea>",
        "<TITLE>Source: <b></title >",
        "<svg><g><path/><g/></g></svg>",
    ],
]


def generate_random_nodes(
    rng: random.Random, depth: int, in_anchor: bool = False
) -> str:
    nodes = []
    for _ in range(rng.choice([1, 1, 2, 4]) if depth < 4 else 6):
        node_type_draw = rng.random()
        if depth == 0 or node_type_draw < 0.35:
            nodes.append(rng.choice(TEXTS))
        elif node_type_draw < 0.45:
            nodes.append(rng.choice(EXTRA_MARKUP))
        else:
            tag = rng.choice(
                [
                    "div",
                    "div",
                    "span",
                    "span",
                    "span",
                    "h1",
                    "ul",
                    "b",
                    "b" if in_anchor else "a",
                ]
            )
            attributes = rng.sample(CLASSES, rng.randint(0, 2))
            attributes += rng.sample(HREFS, rng.randint(1, 2) * (tag == "a"))
            if tag == "ul" and rng.random() < 0.7:
                attributes = ['class="pagination"']
            rng.shuffle(attributes)
            inner_html = generate_random_nodes(rng, depth - 1, in_anchor or tag == "a")
            if tag == "ul" and not in_anchor:
                inner_html += f"<a {rng.choice(HREFS)}> <b>Next</b></a>"
            nodes.append(
                f"<{' '.join([rng.choice([tag, tag.upper()]), *attributes])} >{inner_html}</{tag}>"
            )
    return "".join(nodes)


@pytest.fixture(scope="module")
def random_pages(tmp_path_factory):
    rng = random.Random(3)
    fetches = [
        {"fetch_id": fetch_id, "fetched_at": NOW, "html": generate_random_nodes(rng, 4)}
        for fetch_id in range(3000)
    ]
    tables = {
        "series_pages": [{**fetch, "series_id": "A"} for fetch in fetches],
        "category_pages": [{**fetch, "url": category(1)} for fetch in fetches],
    }
    return write_tables(tmp_path_factory.mktemp("pages"), **tables), tables


def texts(spark, page: str, selector: Selector) -> list[str]:
    element_texts = F.transform(
        all_elements(clean_markup(F.col("html")), selector), text_of
    )
    return (
        spark.createDataFrame([(page,)], "html string").select(element_texts).first()[0]
    )


def test_unclosed_list_items_end_at_next_item(spark):
    page = "<ul><li>one <b>bold</b><li>two</ul><p>after"
    assert texts(spark, page, Selector(tag="li")) == ["one bold", "two"]
    assert texts(spark, "<li>1<ol><li>2<li>3</ol>4<li>5", Selector(tag="li")) == [
        "1234",
        "2",
        "3",
        "5",
    ]


def test_parses_truncated_page_up_to_truncation_point(spark):
    assert texts(spark, "<a>one</a><a>two<!-- <a>three</a>", Selector(tag="a")) == [
        "one",
        "two",
    ]
    assert texts(spark, '<a>one</a><a href="/ser', Selector(tag="a")) == ["one"]


def read(spark, base_dir, query_name: str, *pages: str) -> list[tuple]:
    fetches = [
        (fetch_id, category(1), NOW, page) for fetch_id, page in enumerate(pages)
    ]
    write_tables(base_dir / query_name, series_pages=fetches, category_pages=fetches)
    return [
        row[2:]
        for row in collect_sorted_tuples(
            all_queries()[query_name](spark, str(base_dir / query_name))
        )
    ]


def make_deeply_nested_html(tag: str, text: str) -> list[str]:
    return [f"{f'<{tag}>' * depth}{text}{f'</{tag}>' * depth}" for depth in (65, 1000)]


def test_entities_are_decoded_once(spark):
    escaped_text = "&amp;amp; &#38;lt; &AMP;gt; &apos;&euro;&check;&#150;&#x1F600;&#0;&#xD800;&#99999999999; &unknown; &"
    assert texts(spark, f"<p>{escaped_text}</p>", Selector(tag="p")) == [
        html.unescape(escaped_text)
    ]


def test_parses_multi_megabyte_page_in_full(spark):
    rows = '<tr><td title="x">a &amp; b<!-- c --></td></tr>' * 40_000
    for prefix in ("", "&nbsp;"):
        actual = texts(
            spark,
            f"{prefix}<div><table>{rows}</table>Source: last</div>",
            Selector(says="Source:"),
        )
        assert actual == ["a & b" * 40_000 + "Source: last"]


def test_resolve_url_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../g": "http://a/b/g",
        "../../": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/./x": "http://a/b/c/g#s/./x",
        "HTTP://B//x/?": "HTTP://B//x/?",
    }
    hrefs_df = spark.createDataFrame([(href,) for href in examples], "href string")
    assert (
        dict(
            hrefs_df.select(
                "href", resolve_url(F.lit("http://a/b/c/d;p?q"), F.col("href"))
            ).collect()
        )
        == examples
    )
    assert (
        spark.range(1).select(resolve_url(F.lit("http://a"), F.lit("g"))).first()[0]
        == "http://a/g"
    )
