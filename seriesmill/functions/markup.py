"""Select elements of an HTML page with Spark's built-in regex functions, so that pages never leave the JVM.

Preprocess each page with ``clean_markup``. In its output every ``<`` starts a real tag, comments and scripts are
replaced by the empty node ``<>``, and every element has an end tag. If a page needs balancing, or nests deeper than the
patterns support, its tags are numbered by depth and each element is prefixed with a copy of its direct text nodes:
``<7 div class=x><:one|two>one<8 br><:></8 >two</7 >``. This lets patterns find an element's end and direct text at any
depth. A ``Selector`` specifies which elements to match, the finder functions return them as cleaned markup, and
``text_of`` and ``attribute_of`` extract values from them.

Every repeated group is possessive, so matching uses no stack and doesn't backtrack regardless of page length.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.functions.entities import (
    RARE_ENTITY,
    decode_common_entities,
    decode_rare_entities,
)
from seriesmill.functions.evaluation import evaluate_once, prefix_sums
from seriesmill.functions.nesting import (
    BLOCKS,
    HEADINGS,
    TABLE_PARTS,
    resolve_tag_nesting,
)
from seriesmill.functions.tags import (
    COMMENT,
    NAME,
    NAME_ENDS,
    RAW_TEXT_TAGS,
    REST_OF_TAG,
    VALUE,
    VOID_TAGS,
    raw_text_pattern,
)
from seriesmill.functions.text import squeeze_spaces

# Numbering tags is slower than parsing a page, so it is skipped for balanced pages up to this depth.
_PLAIN_DEPTH = 20
_NUMBER = r"(?:\d++ )?+"

# Matches a comment, declaration or script after its "<"; these contribute no elements or text.
_COMMENT_OR_SCRIPT = (
    rf"{COMMENT}|(?i:script{NAME_ENDS}(?:[^<]+|<(?!/script\s*>))*+(?:</script\s*>)?)"
)
_RAW_START = rf"(?<raw>(?i:{RAW_TEXT_TAGS})){NAME_ENDS}{REST_OF_TAG}"
_DOCTYPE = "(?i:<!doctype)[^>]*>"

# Delimits the fragments extracted in one regex pass. As in a browser, cleaned markup never contains this character.
_SENTINEL = "\0"

# A browser may nest even balanced tags differently. Each entry is (after, before, tags): if one of ``tags`` follows an
# ``after`` tag with no ``before`` tag in between, the page's nesting is ambiguous and is resolved tag by tag.
_AMBIGUOUS_NESTINGS = (
    ("p", "/p", BLOCKS),
    ("li|/ol|/ul", "/li|ol|ul", "li"),
    ("dd|dt|/dl", "/dd|/dt|dl", "dd|dt"),
    ("td|th|/table", "/td|/th|table", TABLE_PARTS),
    ("tr", "/tr|table", "tr"),
    ("option", "/option", "optgroup|option"),
    *[
        (names, f"/(?:{names})", names)
        for names in ("a", "button", "form", HEADINGS, "optgroup", "rp|rt")
    ],
)


@dataclass(frozen=True)
class Selector:
    """Conditions for matching elements; unset conditions are ignored.

    ``css_class`` matches a whole class, ``class_part`` a substring of the class attribute, and ``says`` a substring of
    the first direct text node. ``says`` must not contain any of ``<>=|``. Only tag names are case-insensitive.
    """

    tag: str | None = None
    css_class: str | None = None
    class_part: str | None = None
    says: str | None = None

    def start(self, group: str) -> str:
        """Build a regex that matches just enough after the opening ``<`` to identify a selected element."""
        pattern = _NUMBER + (f"(?i:{self.tag}){NAME_ENDS}" if self.tag else NAME)
        if self.css_class:
            pattern += _class_contains_pattern(
                rf"""(?<=[\s"'=]){re.escape(self.css_class)}(?=[\s"'>])"""
            )
        if self.class_part:
            pattern += _class_contains_pattern(re.escape(self.class_part))
        if self.says:
            own_text = rf"(?:{_node_pattern(f'{group}Child')})*+(?:[^<]*?|<:\|*+[^|>]*?){re.escape(self.says)}"
            pattern = f"(?={pattern}{REST_OF_TAG}{own_text})"
        return pattern


def _skip_to_attribute(name: str) -> str:
    """Build a regex that skips from the end of a tag name to the first attribute called ``name``."""
    target = rf"(?i:{name})[\s/>=]"
    return (
        rf"(?:[\s/]*+(?!{target})[^\s/>=]++(?:\s*+=\s*+{VALUE})?+)*+(?=[\s/]*+{target})"
    )


def _attribute_pattern(name: str) -> str:
    return rf"[\s/]*+(?i:{name})\s*+=\s*+"


def _class_contains_pattern(target: str) -> str:
    return rf"""(?={_skip_to_attribute("class")}{_attribute_pattern("class")}(?:"[^"]*?|'[^']*?|[^\s>"']*?){target})"""


def _element_tail_pattern(group: str) -> str:
    """Build a regex for an element after its ``<``. ``group`` captures any depth number; keep it unique per regex."""
    unnumbered = "(?:[^<]++|<>)*+"
    for _ in range(_PLAIN_DEPTH):
        unnumbered = f"(?:[^<]++|<(?!/)(?>>|{unnumbered}<))*+"
    return rf"(?>(?=[A-Za-z]){unnumbered}|(?<{group}>\d++ )(?:[^<]++|<(?!/\k<{group}>))*+)[^>]*+>"


def _node_pattern(group: str) -> str:
    """Build a regex for a single non-text node: an empty node or an element."""
    return f"<(?>>|{_element_tail_pattern(group)})"


def _skip_to_element(*selectors: Selector) -> str:
    """Build a regex that skips to the next element matching any of the selectors."""
    starts = "|".join(selector.start(f"s{i}") for i, selector in enumerate(selectors))
    return f"(?>[^<]*)(?:<(?!{starts})[^<]*)*+"


def _skip_to_sibling(sibling: Selector) -> str:
    """Build a regex that skips from the end of an element to its next matching sibling, and fails if there is none."""
    return rf"(?:[^<]+|(?!<{sibling.start('sibling')}){_node_pattern('p')})*+(?=<\w)"


_FOUND = f"(?<found><{_element_tail_pattern('f')})"


def _found_group_index(pattern: str) -> int:
    """Return the index of the ``found`` capture group; Spark only extracts groups by index."""
    return re.findall(r"\(\?<(\w+)>", pattern).index("found") + 1


def clean_markup(html: Column) -> Column:
    """Convert a page to the format that the finder functions expect; see the module docstring.

    A single-pass fast path handles most pages. Its output ends with an empty node unless it stops at a stray "<", at
    markup inside an attribute value or raw text, or at a rare entity; only those pages fall back to full normalisation.
    """
    raw_markup = rf"(?=[INSTXinstx]){_RAW_START}[^<]*+<(?!/(?i:\k<raw>){NAME_ENDS})"
    regular_markup = (
        rf"""(?:[^<=&\x00]+|<(?=/[A-Za-z]|(?!(?i:script){NAME_ENDS}|{raw_markup})[A-Za-z])"""
        rf"""|=(?!\s*(?>"[^"<]*|'[^'<]*)<)|(?!{RARE_ENTITY})&)*+"""
    )
    pattern = rf"\G(?:\A\s*{_DOCTYPE})?+({regular_markup})(?:\z|(?!{_DOCTYPE})<(?:{_COMMENT_OR_SCRIPT}))"
    fast_path = F.regexp_replace(F.concat(html, F.lit(" ")), pattern, "$1<>")
    return _balance_tags(
        evaluate_once(
            fast_path,
            lambda page: F.when(page.endswith("<>"), page).otherwise(
                _normalize_markup(html)
            ),
        )
    )


def _normalize_markup(html: Column) -> Column:
    # A tag with markup inside an attribute value keeps only class and href, the only attributes that are ever read.
    tag_with_markup = rf"""(?=(?:[^<>=]+|=\s*+(?:"[^"<]*"?|'[^'<]*'?)?)*+<)({NAME})"""
    attrs = "".join(
        f"(?={_skip_to_attribute(name)}({_attribute_pattern(name)}{VALUE})|)"
        for name in ("class", "href")
    )
    raw_escaped = _escape_raw_text(
        F.replace(html, F.lit(_SENTINEL), F.lit("\N{REPLACEMENT CHARACTER}"))
    )
    escaped = F.regexp_replace(
        F.regexp_replace(raw_escaped, "<(?![!?]|/?[A-Za-z])", "&lt;"), _DOCTYPE, ""
    )
    stripped = F.regexp_replace(
        escaped,
        f"<(?:{_COMMENT_OR_SCRIPT}|{tag_with_markup}{attrs}{REST_OF_TAG})",
        "<$1$2$3>",
    )
    tokens = F.regexp_extract_all(stripped, F.lit(f"<(?:{REST_OF_TAG})?|[^<]+"), 0)
    decoded = F.transform(
        tokens, lambda token: decode_rare_entities(token, is_tag=token.startswith("<"))
    )
    return F.array_join(decoded, "")


def _escape_raw_text(html: Column) -> Column:
    raw_tag = rf"(?i:{RAW_TEXT_TAGS}){NAME_ENDS}{REST_OF_TAG}"
    prefix = (
        rf"(?:[^<]++|<(?!{raw_tag})(?:{_COMMENT_OR_SCRIPT}|{NAME}{REST_OF_TAG})?+)*+"
    )
    delimited = F.regexp_replace(
        html,
        rf"\G({prefix}<{_RAW_START})({raw_text_pattern('raw')})",
        f"$1{_SENTINEL}$3{_SENTINEL}",
    )
    return _transform_between_sentinels(
        delimited, lambda text: F.replace(text, F.lit("<"), F.lit("&lt;"))
    )


def _transform_between_sentinels(
    page: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the text between each pair of sentinels, and remove the sentinels."""
    parts = F.transform(
        F.split(page, _SENTINEL),
        lambda part, i: F.when(i % 2 == 1, func(part)).otherwise(part),
    )
    return F.array_join(parts, "")


def _balance_tags(page: Column) -> Column:
    self_closing = (
        rf"""(?=(?i:{VOID_TAGS}){NAME_ENDS}|{NAME}(?:/>|{REST_OF_TAG}(?<=[\s"']/>)))"""
    )
    with_end_tags = F.regexp_replace(
        page, f"<{self_closing}({NAME}){REST_OF_TAG}", "$0</$1>"
    )
    content = "(?:[^<]++|<>)*+"
    for depth in range(_PLAIN_DEPTH):
        content = rf"(?:[^<]++|<(?>>|(?<n{depth}>{NAME}){REST_OF_TAG}{content}</(?i:\k<n{depth}>)\s*+>))*+"
    ambiguous = "|".join(
        f"(?:{after}){NAME_ENDS}(?:[^<]++|<(?!(?:{before}|{tags}){NAME_ENDS}))*+<(?:{tags}){NAME_ENDS}"
        for after, before, tags in _AMBIGUOUS_NESTINGS
    )

    def balance_if_needed(markup: Column) -> Column:
        # Prepend "</table>" because a cell is just as invalid at the start of the page as after the end of a table.
        is_plain = markup.rlike(rf"\A{content}\z") & ~F.concat(
            F.lit("</table>"), markup
        ).rlike(f"<(?i:{ambiguous})")
        return F.when(is_plain, markup).otherwise(_number_tags_by_depth(markup))

    return evaluate_once(with_end_tags, balance_if_needed)


def _number_tags_by_depth(page: Column) -> Column:
    """Rewrite the page with tags nested as a browser would parse them, and numbered by depth.

    Sorting the output fragments moves the copies of each element's text nodes up to its start tag.
    """
    # Drop truncated tags.
    delimited = F.regexp_replace(page, f"<(?!>|/?{NAME}{REST_OF_TAG})[^<]*", " ")
    delimited = F.regexp_replace(
        delimited, f"(</?{NAME})({REST_OF_TAG})", f"$1{_SENTINEL}$2{_SENTINEL}"
    )

    def close_tags(from_depth: Column, to_depth: Column) -> Column:
        depths = F.array_join(
            F.sequence(from_depth, to_depth + 1).cast("array<string>"), " ></"
        )
        return F.when(
            from_depth > to_depth, F.concat(F.lit("</"), depths, F.lit(" >"))
        ).otherwise("")

    def make_fragment(position: Column, order: Column | int, *texts: Column) -> Column:
        return F.struct(
            position.alias("place"),
            F.lit(order).alias("order"),
            F.concat_ws("", *texts).alias("text"),
        )

    def tag_to_fragments(tag: Column, i: Column) -> Column:
        opens = tag["depth"] > tag["floor"]
        closes = tag["was"] > tag["floor"]
        start_tag = F.concat(
            F.lit("<"),
            tag["depth"],
            F.lit(" "),
            tag["name"],
            F.lit(" "),
            tag["rest"],
            F.lit("<:"),
        )
        text_nodes = F.replace(
            F.regexp_replace(tag["text"], "[=|]|(?<!<)>", " "), F.lit("<>"), F.lit("|")
        )
        text_copy = F.concat_ws("", F.when(closes, "|"), text_nodes)
        return F.array(
            make_fragment(
                i, -1, close_tags(tag["was"], tag["floor"]), F.when(opens, start_tag)
            ),
            make_fragment(
                F.when(opens, i).otherwise(tag["parent"]),
                i,
                F.when(tag["depth"] > 0, text_copy),
            ),
            make_fragment(i, 1 << 30, F.when(opens, ">"), tag["text"]),
        )

    def render(tags: Column) -> Column:
        fragments = F.sort_array(F.flatten(F.transform(tags, tag_to_fragments)))
        return F.concat(
            F.array_join(fragments["text"], ""),
            close_tags(F.element_at(tags, -1)["depth"], F.lit(0)),
        )

    return evaluate_once(resolve_tag_nesting(delimited), render)


def first_element(markup: Column, *selectors: Selector) -> Column:
    """Return the first element in document order matching any of the selectors, or an empty string if none does."""
    pattern = rf"\A{_skip_to_element(*selectors)}{_FOUND}"
    return F.regexp_extract(markup, pattern, _found_group_index(pattern))


def all_elements(markup: Column, selector: Selector) -> Column:
    """Return all matching elements in document order. They may nest, so each match consumes only its ``<``."""
    pattern = rf"\G{_skip_to_element(selector)}(?:\z|(?={_FOUND}|)<)"
    return F.array_remove(
        F.regexp_extract_all(markup, F.lit(pattern), _found_group_index(pattern)), ""
    )


def first_sibling(markup: Column, anchor: Selector, sibling: Selector) -> Column:
    """Return the first element in document order matching ``anchor ~ sibling`` (as in CSS), or an empty string."""
    pair = f"<{_element_tail_pattern('a')}{_skip_to_sibling(sibling)}(?<found>(?s:.*+))"
    pattern = rf"\G{_skip_to_element(anchor)}(?:\z|(?={pair}|)<)"
    # Anchors may nest, so the first anchor's sibling isn't always the earliest. The earliest starts the longest suffix.
    suffixes = F.regexp_extract_all(markup, F.lit(pattern), _found_group_index(pattern))
    sized = F.transform(
        suffixes,
        lambda suffix: F.struct(
            F.octet_length(suffix).alias("size"), suffix.alias("rest")
        ),
    )
    return F.regexp_extract(F.array_max(sized)["rest"], rf"\A{_FOUND}", 0)


def texts_with_sibling(markup: Column, selector: Selector, sibling: Selector) -> Column:
    """Return each matching element's ``text`` and the ``sibling_text`` of its next ``sibling`` (null if none)."""
    optional_sibling = f"(?:{_skip_to_sibling(sibling)}(?=<(?<hasSibling>.)){_FOUND}|)"
    pair = (
        f"(?=<(?<isFound>.))(?<element><{_element_tail_pattern('a')}){optional_sibling}"
    )
    # A single pass emits four fields per element: a match flag and the element, then the same two for its sibling.
    replacement = "".join(
        f"${{{group}}}{_SENTINEL}"
        for group in ("isFound", "element", "hasSibling", "found")
    )
    delimited = F.regexp_replace(
        markup, rf"\G{_skip_to_element(selector)}(?:\z|(?={pair}|)<)", replacement
    )

    def build_pairs(texts: Column) -> Column:
        def build_pair(i: Column) -> Column:
            sibling_text = F.when(texts[i + 2] != "", F.trim(texts[i + 3]))
            return F.struct(
                F.trim(texts[i + 1]).alias("text"), sibling_text.alias("sibling_text")
            )

        offsets = F.sequence(F.lit(0), F.size(texts) - 1, F.lit(4))
        return F.when(
            texts.isNotNull(),
            F.transform(F.filter(offsets, lambda i: texts[i] != ""), build_pair),
        )

    return evaluate_once(F.split(text_of(delimited), _SENTINEL), build_pairs)


def mark_subtrees(markup: Column, container: Selector) -> Column:
    """Mark the elements matching ``container`` and all their descendants, for detection by ``is_marked``."""
    pattern = rf"\G({_skip_to_element(container)})(?:{_FOUND}|(?s:.*))"
    delimited = F.regexp_replace(markup, pattern, f"$1{_SENTINEL}${{found}}{_SENTINEL}")
    return _transform_between_sentinels(
        delimited,
        lambda subtree: F.regexp_replace(
            subtree, f"<{_NUMBER}{NAME}", f"$0 {_SENTINEL}"
        ),
    )


def is_marked(element: Column) -> Column:
    return element.contains(_SENTINEL) & element.rlike(rf"\A<{_NUMBER}{NAME} \x00")


def text_of(element: Column) -> Column:
    """Return an element's text with tags stripped, entities decoded and whitespace collapsed."""
    return decode_common_entities(
        squeeze_spaces(F.regexp_replace(element, f"<{REST_OF_TAG}", ""))
    )


def short_texts(markup: Column, limit: int) -> Column:
    """Return ``text_of`` for every element whose text is shorter than ``limit`` characters, in no particular order.

    Long texts are never copied. A prefix sum over the tags packs each tag's depth and text offset into the high and
    low 32 bits of a sort key; sorted by that key, every start tag is immediately followed by its end tag.
    """
    # Reduce each tag to "<" plus one character, and keep only the whitespace that ``text_of`` might keep.
    minified = F.regexp_replace(
        markup, rf"\A(?:[^<]++|<>)++|<(?::[^>]*+)?>|(<[/\w]){REST_OF_TAG}", "$1"
    )
    collapsed = F.regexp_replace(squeeze_spaces(minified), "(?<= )((?:<.)++) ", "$1")
    depth_unit = 1 << 32
    max_bytes = len("&quot;") * (limit + 1)

    def compute_delta(tag: Column) -> Column:
        return (
            F.when(tag.startswith("/"), -depth_unit).otherwise(depth_unit)
            + F.octet_length(tag)
            - 1
        )

    def compute_keys(tags: Column) -> Column:
        sums = prefix_sums(F.transform(tags, compute_delta))
        return F.zip_with(
            tags,
            sums,
            lambda tag, total: total
            + F.when(tag.startswith("/"), 0).otherwise(depth_unit),
        )

    def index_page(page: Column) -> Column:
        tags = F.array_remove(F.split(page, "<"), "")
        sorted_keys = evaluate_once(
            tags,
            lambda arr: F.sort_array(F.slice(compute_keys(arr), 1, F.array_size(arr))),
        )
        return F.struct(
            sorted_keys.alias("places"),
            F.regexp_replace(page, "<.", "").cast("binary").alias("text"),
        )

    def extract_texts(page: Column) -> Column:
        def extract_text(end: Column, i: Column) -> Column:
            start = page["places"][i - 1]
            content = F.substring(
                page["text"],
                (start % depth_unit + 1).cast("int"),
                (end - start).cast("int"),
            )
            is_short = (i % 2 == 1) & (end - start <= max_bytes)
            return F.when(
                is_short, decode_common_entities(F.trim(content.cast("string")))
            )

        return F.filter(
            F.transform(page["places"], extract_text),
            lambda text: F.length(text) < limit,
        )

    return evaluate_once(evaluate_once(collapsed, index_page), extract_texts)


def has_attribute(element: Column, name: str) -> Column:
    return element.rlike(rf"\A<{_NUMBER}{NAME}{_skip_to_attribute(name)}")


def attribute_of(element: Column, name: str) -> Column:
    """Return the decoded value of an element's attribute, or an empty string if it is missing."""
    value = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    pattern = rf"\A<{_NUMBER}{NAME}{_skip_to_attribute(name)}{_attribute_pattern(name)}{value}"
    return decode_common_entities(F.regexp_extract(element, pattern, 1))
