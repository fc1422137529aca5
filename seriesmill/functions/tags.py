"""Regex fragments for tokenizing HTML. Every repeated group is possessive, to avoid stack growth and backtracking."""

from __future__ import annotations

NAME = r"[A-Za-z][^\s/<>]*+"
NAME_ENDS = r"(?=[\s/>])"
VALUE = r"""(?>"[^"]*"|'[^']*'|(?!["'])[^\s>]*)"""
REST_OF_TAG = rf"(?:[^<>=]+|=\s*+{VALUE})*+>"
# Matches a comment or declaration after its opening "<".
COMMENT = r"!--(?:-?>|(?:[^-]+|-(?!->))*+(?:-->)?)|[!?][^>]*>?"

# Void elements have no content. Raw text elements (listed without script) have content that is never parsed as markup.
VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
RAW_TEXT_TAGS = "iframe|noembed|noframes|style|textarea|title|xmp"


def raw_text_pattern(group: str) -> str:
    """Build a regex for the content of the element named by capture ``group``, up to its end tag or end of input."""
    return rf"(?:[^<]++|<(?!/(?i:\k<{group}>){NAME_ENDS}))*+"
