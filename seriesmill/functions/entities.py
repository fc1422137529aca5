"""Decode HTML entities in two steps, so that decoded text is never mistaken for markup.

``decode_rare_entities`` runs once over a page's tags and text and leaves only the five entities for markup characters.
``decode_common_entities`` decodes those five once text or an attribute value has been extracted from the page.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.functions.evaluation import evaluate_once
from seriesmill.functions.text import replace_in_order

# Decode the ampersand last to avoid double decoding.
_COMMON_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}
_ESCAPES = {
    character: entity for entity, character in reversed(_COMMON_ENTITIES.items())
}

_NAMED_ENTITIES = json.dumps({f"&{name}": text for name, text in html5.items()})
# Numeric and legacy named entities need no semicolon. If one name is a prefix of another, match the longer one.
_BARE_NAME = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), reverse=True)
)
_NUMBER = r"#\d++|#[xX]\p{XDigit}++"
RARE_ENTITY = rf"&(?!(?:lt|gt|quot|#39|amp);)(?:{_NUMBER}|\p{{Alnum}}++;|{_BARE_NAME})"

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
# Browsers interpret code points 128 to 159 as Windows-1252 rather than as control characters.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def decode_common_entities(text: Column) -> Column:
    return replace_in_order(text, _COMMON_ENTITIES)


def decode_rare_entities(fragment: Column, is_tag: Column) -> Column:
    """Decode all named and numeric entities, re-escaping markup characters as one of the five common entities.

    Inside a tag, a name without a semicolon is not decoded if more letters or "=" follow, as in ``?a=1&copy=2``.
    """
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_token(token: Column) -> Column:
        from_hex = F.conv(
            F.regexp_extract(token, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
        )
        code_point = F.coalesce(
            from_hex, F.regexp_extract(token, r"\A&#(\d+)", 1)
        ).try_cast("int")
        bare_name, suffix = (
            F.regexp_extract(token, rf"\A(&(?:{_BARE_NAME}))(.*)", group)
            for group in (1, 2)
        )
        from_bare_name = F.when(
            ~is_tag | (suffix == ""),
            F.concat(F.try_element_at(entity_map, bare_name), suffix),
        )
        decoded = F.when(
            token.startswith("&#"), evaluate_once(code_point, _decode_code_point)
        ).when(
            token.startswith("&"),
            F.coalesce(F.try_element_at(entity_map, token), from_bare_name, token),
        )
        return F.coalesce(replace_in_order(decoded, _ESCAPES), token)

    tokens = F.regexp_extract_all(
        fragment, F.lit(rf"&(?:{_NUMBER});?|&\p{{Alnum}}*+[;=]?|[^&]+"), 0
    )
    return F.when(
        fragment.contains("&"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(fragment)


def _decode_code_point(number: Column) -> Column:
    is_valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    return (
        F.when(
            number.between(128, 159), F.substring(F.lit(_WINDOWS_1252), number - 127, 1)
        )
        .when(is_valid, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))
        .otherwise(_REPLACEMENT_CHARACTER)
    )
