"""Reference page parsers that build the full element tree with Python's HTML parser and search it."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin

ROOT_URL = "https://stats.example/categories/"
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Element categories from the HTML standard.
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | set(
    "address article aside blockquote dd details div dl dt fieldset figure footer form header hr li main nav ol p pre "
    "section table ul".split()
)
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
TABLE_PART_TAGS = ROW_GROUP_TAGS | {"caption", "col", "colgroup", "td", "th", "tr"}
SCOPE_TAGS = {"caption", "object", "table", "td", "th"}
SPECIAL_TAGS = PARAGRAPH_CLOSING_TAGS | SCOPE_TAGS | {"button", "select"}
FORMATTING_TAGS = {"a", "b", "code", "em", "font", "i", "small", "strong", "u"}
HEAD_TAGS = {"base", "link", "meta", "noscript", "script", "style", "title"}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    parent: Element | None
    children: list = field(default_factory=list)

    @property
    def content(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.content
            for child in self.children
        )

    @property
    def text(self) -> str:
        return re.sub(r"\s+", " ", self.content, flags=re.ASCII).strip(" ")

    def says(self, label: str) -> bool:
        return label in next(
            (child for child in self.children if isinstance(child, str)), ""
        )

    def has_class(self, name: str) -> bool:
        return name in self.attributes.get("class", "").split()

    def later_siblings(self) -> list[Element]:
        siblings = [
            child for child in self.parent.children if isinstance(child, Element)
        ]
        return siblings[siblings.index(self) + 1 :]

    def ancestors(self) -> list[Element]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__()
        self.current = Element("", {}, None)
        self.elements = []

    def innermost(self, tags, scope_tags=()) -> Element | None:
        element = self.current
        while element and element.tag not in tags and element.tag not in scope_tags:
            element = element.parent
        return element if element and element.tag in tags else None

    def end(self, tags, scope_tags):
        if element := self.innermost(tags, scope_tags):
            self.current = element.parent

    def start(self, tag, attrs=()):
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self.current = element

    def start_in_table(self, tag, attrs):
        def get_enclosing_table_tag():
            return self.innermost(TABLE_PART_TAGS | {"table"}).tag

        if tag in ("td", "th", "tr"):
            self.end(
                {"caption", "colgroup"} | ({"tr"} if tag == "tr" else {"td", "th"}),
                {"table"},
            )
            if get_enclosing_table_tag() == "table":
                self.start("tbody")
            if tag != "tr" and get_enclosing_table_tag() in ROW_GROUP_TAGS:
                self.start("tr")
        elif tag != "col":
            self.end(ROW_GROUP_TAGS | {"caption", "colgroup"}, {"table"})
        elif get_enclosing_table_tag() == "table":
            self.start("colgroup")
        self.start(tag, attrs)

    def handle_starttag(self, tag, attrs):
        if tag in TABLE_PART_TAGS:
            if self.innermost({"table"}):
                self.start_in_table(tag, attrs)
            return
        previous = self.current
        if tag in ("li", "dd", "dt"):
            self.end(
                {"li"} if tag == "li" else {"dd", "dt"},
                SPECIAL_TAGS - {"address", "div", "p"},
            )
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.end({"p"}, SCOPE_TAGS | {"button"})
        if tag in HEADING_TAGS and previous.tag in HEADING_TAGS:
            self.current = previous.parent
        if tag in ("a", "button"):
            self.end({tag}, SCOPE_TAGS)
        if tag in ("option", "optgroup"):
            self.end({"option"}, {"select"})
            self.end({tag}, {"select"})
        if tag == "table" and previous is self.current:
            self.end({"table"}, {"caption", "td", "th"})
        self.start(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "br" or (
            tag == "p" and not self.innermost({"p"}, SCOPE_TAGS | {"button"})
        ):
            self.start(tag)
        if tag in TABLE_PART_TAGS or tag == "table":
            self.end({tag}, {"table"})
        elif tag in SPECIAL_TAGS | FORMATTING_TAGS:
            self.end(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                SCOPE_TAGS | ({"ol", "ul"} if tag == "li" else set()),
            )
        else:
            self.end({tag}, SPECIAL_TAGS)

    def handle_comment(self, data):
        self.current.children.append(Element("comment", {}, self.current))

    def handle_data(self, data):
        children = self.current.children
        data = (
            unescape(data) if self.current.tag in self.CDATA_CONTENT_ELEMENTS else data
        )
        if self.current.tag != "script":
            children.append(
                children.pop() + data
                if children and isinstance(children[-1], str)
                else data
            )


class _BodyBuilder(_TreeBuilder):
    """Build a tree rooted at ``<body>``, containing only the elements inside it."""

    in_body = False

    def handle_starttag(self, tag, attrs):
        self.in_body |= tag not in HEAD_TAGS | {"html", "head"}
        if self.in_body and tag not in ("html", "head", "body"):
            super().handle_starttag(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.innermost({"svg", "math"}):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.in_body |= tag in ("body", "br", "html", "p")
        super().handle_endtag(tag)

    def handle_data(self, data):
        self.in_body |= bool(data.strip(" \t\n\r\f")) and not self.cdata_elem


def layout(html: str) -> str:
    builder = _BodyBuilder()
    builder.feed(html)
    return " ".join(
        sorted(
            {
                f"{element.parent.tag or 'body'}>{element.tag}"
                for element in builder.elements
            }
        )
    )


@cache
def elements(html: str) -> list[Element]:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements


def first(candidates, default=None):
    return next(iter(candidates), default)


def state(html: str | None) -> str:
    if html is None:
        return "failed"
    return (
        "blocked"
        if "Access Denied" in html or "You don't have permission to access" in html
        else "usable"
    )


def _anchors(html: str, page_url: str) -> list[tuple[Element, str, str]]:
    anchors = [
        element
        for element in elements(html)
        if element.tag == "a" and "href" in element.attributes
    ]
    return [
        (
            anchor,
            anchor.attributes["href"],
            urljoin(page_url, anchor.attributes["href"]),
        )
        for anchor in anchors
    ]


def series_links(html: str, page_url: str) -> list[dict]:
    return [
        {"series_id": url.rpartition("/")[2], "name": anchor.text, "url": url}
        for anchor, href, url in _anchors(html, page_url)
        if "/series/" in href
    ]


def category_links(html: str, page_url: str) -> list[dict]:
    next_page_links, subcategory_links = [], []
    for anchor, href, url in _anchors(html, page_url):
        link = {"url": url, "category_id": url.rpartition("/")[2], "name": anchor.text}
        in_pagination = any(
            e.tag == "ul" and "pagination" in e.attributes.get("class", "")
            for e in anchor.ancestors()
        )
        if (
            not next_page_links
            and in_pagination
            and anchor.text == "Next"
            and url != page_url
        ):
            next_page_links.append({"kind": "next", **link})
        elif "/categories/" in href and url not in (page_url, ROOT_URL):
            subcategory_links.append({"kind": "subcategory", **link})
    return next_page_links + subcategory_links


def _get_sibling_text(html: str, label: str) -> str:
    label_divs = [
        element
        for element in elements(html)
        if element.tag == "div" and element.says(label)
    ]
    siblings = {
        sibling
        for element in label_divs
        for sibling in element.later_siblings()
        if sibling.tag == "div"
    }
    return first(
        (element.text for element in elements(html) if element in siblings), ""
    )


def frequency(html: str) -> dict:
    short_texts = [element.text for element in elements(html) if len(element.text) < 30]
    text_keywords = "Monthly Weekly Daily Quarterly Annual Biweekly Semiannual".split()
    html_keywords = "Monthly Daily Weekly Quarterly Annual Biweekly Semiannual".split()
    values_by_tier = {
        "label": _get_sibling_text(html, "Frequency:"),
        "text": first(
            name for name in text_keywords if any(name in text for text in short_texts)
        ),
        "pattern": first(
            n
            for n in html_keywords
            if re.search(f"Frequency: {n}|Frequency:</div><div>{n}|>{n}<", html)
        ),
        "default": "Monthly",
    }
    return first(
        {"frequency": value, "tier": tier}
        for tier, value in values_by_tier.items()
        if value
    )


def units(html: str) -> dict:
    labelled_value = _get_sibling_text(html, "Units:")
    known_units = [
        "Thousands of Persons",
        "Billions of Dollars",
        "Millions of Dollars",
        "Percent",
        "Index",
    ]
    adjustments = ["Not Seasonally Adjusted", "Seasonally Adjusted"]
    return {
        "units": labelled_value
        or first(phrase for phrase in known_units if phrase in html),
        "seasonal_adjustment": first(
            phrase for phrase in adjustments if phrase in (labelled_value or html)
        ),
    }


def descriptors(html: str) -> dict:
    nodes = elements(html)
    last_updated = first(
        e.text.replace("Updated:", "").strip(" ")
        for e in nodes
        if e.tag == "div" and e.says("Updated:")
    )
    return {
        "title": first(
            (e.text for e in nodes if e.tag == "h1" or e.has_class("series-title")), ""
        ),
        "last_updated": last_updated
        or first(
            e.text.split("Updated:")[1].strip(" ") for e in nodes if e.says("Updated:")
        ),
        "data_source": first(
            e.text.replace("Source:", "").strip(" ") for e in nodes if e.says("Source:")
        ),
    }


def _extract_labelled_values(html: str) -> list[tuple[str, str | None]]:
    return [
        (
            label.text.lower(),
            first(
                e.text
                for e in label.later_siblings()
                if e.tag == "span" and e.has_class("series-meta-value")
            ),
        )
        for label in elements(html)
        if label.tag == "span" and label.has_class("series-meta-label")
    ]


def labels(html: str) -> dict:
    titles = [
        element for element in elements(html) if element.has_class("series-title")
    ]
    title = first((element for element in titles if element.tag == "h1"), first(titles))
    columns = [
        "frequency",
        "units",
        "seasonal_adjustment",
        "last_updated",
        "data_source",
    ]
    keywords = ["frequency", "units", "adjustment", "last updated", "source"]
    metadata = {"title": title.text if title else "", **dict.fromkeys(columns)}
    for label, value in _extract_labelled_values(html):
        if column := first(
            column for keyword, column in zip(keywords, columns) if keyword in label
        ):
            metadata[column] = value or ""
    return metadata


def stamp(html: str) -> str | None:
    labelled_value = first(
        value
        for label, value in _extract_labelled_values(html)
        if "last updated" in label and value is not None
    )
    meta_items = [
        element.text
        for element in elements(html)
        if element.has_class("series-meta-item")
    ]
    inline_value = first(
        item.partition("Last Updated:")[2].strip(" ")
        for item in meta_items
        if "Last Updated:" in item
    )
    return labelled_value or inline_value or None
