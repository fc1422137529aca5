"""Resolve HTML tag nesting as a browser does, including implied tags, in time linear in the number of tags.

A single pass maintains a stack of open elements. No rule looks past the innermost open element with a given name, so
the parser also keeps a short string, the *view*, listing only those elements, innermost first, as
``>name depth number``. A regex on the view determines which elements a tag closes. The stack holds the views to
restore, innermost first, each followed by ``<depth<``. Tags are processed in batches (*runs*), and the stack from
earlier runs is read-only within a run, so the cost per tag doesn't grow with nesting depth.

Two browser error-recovery steps are not implemented: formatting elements such as ``b`` aren't reopened after another
tag closes them, and misplaced text in a table isn't moved before the table (foster parenting).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.functions.evaluation import evaluate_once, runs_of

# Element categories from the HTML standard's tree construction rules.
HEADINGS = "h[1-6]"
_SECTIONS = (
    "article|aside|blockquote|center|dd|details|dialog|dir|dl|dt|fieldset|figcaption|figure|footer|form|"
    f"{HEADINGS}|header|hgroup|hr|li|listing|main|menu|nav|ol|pre|search|section|summary|table|ul|xmp"
)
BLOCKS = f"address|div|p|{_SECTIONS}"
FORMATTING = "a|b|big|code|em|font|i|nobr|s|small|strike|strong|tt|u"
_ROW_GROUPS = "tbody|tfoot|thead"
TABLE_PARTS = f"caption|col|colgroup|td|th|tr|{_ROW_GROUPS}"
_SCOPES = "applet|caption|marquee|object|table|td|template|th"
_CONTAINERS = f"{_SECTIONS}|{_SCOPES}|button|select"

_ANY, _SAME = "[^ >]++", r"\1"
# Each rule is (tag, open element it closes, scope barriers). A barrier opened inside the element prevents the close.
# The first rule that matches an open element applies.
_CLOSING_RULES = (
    ("/p", "p", f"button|{_SCOPES}"),
    ("/li", "li", f"ol|ul|{_SCOPES}"),
    (f"/{HEADINGS}", HEADINGS, _SCOPES),
    (f"/(?:table|{TABLE_PARTS})", _SAME, "table"),
    (f"/(?:{FORMATTING}|address|div|(?!li>)(?:{_CONTAINERS}))", _SAME, _SCOPES),
    (f"/{_ANY}", _SAME, f"address|div|p|{_CONTAINERS}"),
    ("li", "li", _CONTAINERS),
    ("dd|dt", "dd|dt", _CONTAINERS),
    (BLOCKS, "p", f"button|{_SCOPES}"),
    (HEADINGS, HEADINGS, _ANY),
    ("a|button", _SAME, _SCOPES),
    ("optgroup", "optgroup", "select"),
    ("optgroup|option", "option", "select"),
    ("rp|rt", "rp|rt", _ANY),
    ("td|th", "td|th", "table"),
    ("tr", "tr", "table"),
    (f"caption|colgroup|{_ROW_GROUPS}", f"caption|colgroup|{_ROW_GROUPS}", "table"),
    (r"\?tbody", "caption|colgroup", "table"),
    ("table", "table", "caption|td|th"),
    ("body", "head", "body"),
)
# Pairs of (tag, start tag implied before it). The implied tag is inserted with a "?" prefix and only takes effect if
# the page omitted it.
_IMPLIED_STARTS = (
    ("(t[dhr])", "tbody"),
    ("(t[dh])", "tr"),
    ("(col)", "colgroup"),
    ("/(p|br)", "$1"),
)


def _in_scope_pattern(target: str, barriers: str) -> str:
    """Build a regex matching the view up to the innermost ``target`` element's depth, without crossing a barrier."""
    return f"(?:>(?!(?:{target}|{barriers}) )[^>]*+)*+>(?:{target}) "


_CLOSED_DEPTH = r"\A(?=/?([^>]*+))(?:{})(\d++)".format(
    "|".join(
        f"(?:{tag})(?=>){_in_scope_pattern(target, barriers)}"
        for tag, target, barriers in _CLOSING_RULES
    )
)
_NON_OPENING_TAG = r"\A(?:{})".format(
    "|".join(
        (
            "/",
            rf"\?(p|br){_in_scope_pattern(_SAME, f'button|{_SCOPES}')}",
            rf"\?(?:tbody|colgroup)(?!{_in_scope_pattern('table', TABLE_PARTS)})",
            rf"\?tr(?!{_in_scope_pattern(_ROW_GROUPS, f'table|{TABLE_PARTS}')})",
            f"(?:{TABLE_PARTS})(?=>)(?!{_in_scope_pattern('table', 'table')})",
            f"form{_in_scope_pattern('form', 'form')}",
        )
    )
)
_TAG_WITH_RULES = (
    rf"\A(?:{BLOCKS}|{_CONTAINERS}|{TABLE_PARTS}|a|head|optgroup|option|rp|rt)\z"
)


def resolve_tag_nesting(page: Column) -> Column:
    """Return an array of tag records for a page whose tags are encoded as ``<``, name, NUL, rest of the tag, NUL.

    The array starts with a placeholder for the document root and includes implied start tags. Each record has the
    tag's lowercase ``name``, its ``rest`` and the ``text`` that follows it. A tag closes the elements from depth
    ``was`` down to, but excluding, ``floor``, and opens an element if its ``depth`` exceeds ``floor``. ``parent`` is
    the index of the tag that is open at depth ``floor``.
    """
    for tag, implied in _IMPLIED_STARTS:
        page = F.regexp_replace(page, rf"(?i)<{tag}\x00", f"<?{implied}\0>\0$0")
    tags = F.transform(
        F.split(F.concat(F.lit("/-\0\0"), page), "<(?!>)"),
        lambda tag: F.split(tag, "\0"),
    )

    def parse_tags(pieces: Column) -> Column:
        names = F.array_distinct(F.transform(pieces, lambda piece: F.lower(piece[0])))
        descriptors = evaluate_once(
            F.concat_ws(">", names, F.lit("")),
            lambda tag_names: _build_tag_descriptors(pieces, tag_names),
        )
        runs = evaluate_once(descriptors, runs_of)
        notes = F.split(
            F.aggregate(
                runs, _parser_state(F.lit(">. 0 0"), F.lit(0)), _process_tag_run
            )["notes"],
            ",",
        )
        return F.zip_with(pieces, F.array_remove(notes, ""), _build_tag_record)

    return evaluate_once(tags, parse_tags)


def _build_tag_descriptors(pieces: Column, tag_names: Column) -> Column:
    """Build each tag's token, view entry and index.

    Elements that no tag on the page can look up share a placeholder name, which keeps the view short.
    """

    def build_descriptor(piece: Column, index: Column) -> Column:
        token = F.lower(piece[0])
        name = F.ltrim(token, F.lit("?"))
        is_referenced = name.rlike(_TAG_WITH_RULES) | tag_names.contains(
            F.concat(F.lit("/"), name, F.lit(">"))
        )
        entry = F.concat(
            F.lit(">"), F.when(is_referenced, name).otherwise("."), F.lit(" ")
        )
        return F.struct(
            token.alias("token"), entry.alias("entry"), index.alias("number")
        )

    return F.transform(pieces, build_descriptor)


def _parser_state(
    view: Column,
    depth: Column,
    stack: Column | str = "",
    cut: Column | str = "<<",
    notes: Column | str = "",
) -> Column:
    """Build the parser state struct.

    Within a run, ``stack`` and ``notes`` hold only that run's additions. The stack from earlier runs resumes after the
    ``cut`` marker.
    """
    fields = {"view": view, "depth": depth, "stack": stack, "cut": cut, "notes": notes}
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _process_tag_run(before: Column, run: Column) -> Column:
    def process_tag(state: Column, tag: Column) -> Column:
        closed_depth = F.regexp_extract(
            F.concat(tag["token"], state["view"]), _CLOSED_DEPTH, 2
        )
        popped_state = evaluate_once(
            closed_depth,
            lambda depth: F.when(depth == "", state).otherwise(
                _pop_elements(state, depth, before["stack"])
            ),
        )
        return evaluate_once(
            popped_state, lambda popped: _push_element(popped, tag, state["depth"])
        )

    def merge_state(run_state: Column) -> Column:
        stack = F.concat(
            run_state["stack"],
            _substring_by_delimiter(before["stack"], run_state["cut"], -1),
        )
        return _parser_state(
            run_state["view"],
            run_state["depth"],
            stack,
            notes=F.concat(before["notes"], run_state["notes"]),
        )

    return F.aggregate(
        run, _parser_state(before["view"], before["depth"]), process_tag, merge_state
    )


def _pop_elements(state: Column, depth: Column, prior_stack: Column) -> Column:
    marker = F.concat(F.lit("<"), depth, F.lit("<"))
    stack = state["stack"]
    is_in_run = stack.contains(marker)
    view = F.substring_index(
        _substring_by_delimiter(
            F.when(is_in_run, stack).otherwise(prior_stack), marker, 1
        ),
        "<",
        -1,
    )
    remaining_stack = F.when(
        is_in_run, _substring_by_delimiter(stack, marker, -1)
    ).otherwise("")
    cut = F.when(is_in_run, state["cut"]).otherwise(marker)
    return _parser_state(
        view, depth.cast("int") - 1, remaining_stack, cut, state["notes"]
    )


def _push_element(state: Column, tag: Column, prior_depth: Column) -> Column:
    """Push the element that the tag opens, if any, and append the tag's depths and parent to ``notes``."""
    view = state["view"]
    parent_depth = state["depth"]
    entry = tag["entry"]
    outer_entries = F.ltrim(
        _substring_by_delimiter(view, entry, -1), F.lit("0123456789 ")
    )
    other_entries = F.when(
        view.contains(entry),
        F.concat(_substring_by_delimiter(view, entry, 1), outer_entries),
    ).otherwise(view)

    def append_note(depth: Column) -> Column:
        return F.concat(
            state["notes"],
            prior_depth,
            F.lit(" "),
            depth,
            F.lit(" "),
            F.substring_index(view, ">", 2),
            F.lit(","),
        )

    stack = F.concat(view, F.lit("<"), parent_depth + 1, F.lit("<"), state["stack"])
    new_view = F.concat(
        entry, parent_depth + 1, F.lit(" "), tag["number"], other_entries
    )
    pushed_state = _parser_state(
        new_view, parent_depth + 1, stack, state["cut"], append_note(parent_depth + 1)
    )
    same_depth_state = _parser_state(
        view, parent_depth, state["stack"], state["cut"], append_note(parent_depth)
    )
    return F.when(
        F.concat(tag["token"], view).rlike(_NON_OPENING_TAG), same_depth_state
    ).otherwise(pushed_state)


def _substring_by_delimiter(text: Column, delimiter: Column, side: int) -> Column:
    """Return the text before (``side=1``) or after (``side=-1``) the delimiter, or the whole text if it is absent."""
    return F.call_function("substring_index", text, delimiter, F.lit(side))


def _build_tag_record(piece: Column, note: Column) -> Column:
    """Build a tag's output struct. ``note`` holds the depths before and after the tag, then the parent's view entry."""
    field_positions = {"was": 1, "depth": 2, "floor": 4, "parent": 5}
    raw_fields = {
        name: F.substring_index(F.substring_index(note, " ", position), " ", -1)
        for name, position in field_positions.items()
    }
    int_fields = [value.cast("int").alias(name) for name, value in raw_fields.items()]
    name = F.ltrim(F.lower(piece[0]), F.lit("?"))
    return F.struct(
        name.alias("name"), piece[1].alias("rest"), piece[2].alias("text"), *int_fields
    )
