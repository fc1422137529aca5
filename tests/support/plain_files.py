"""Pure-Python reference parsers for downloaded CSV payloads and saved series lists."""

from __future__ import annotations

import csv
import io
import math
import re
import string
from datetime import date

NULL_MARKERS = {
    *"NA N/A n/a NaN nan -NaN -nan NULL null None <NA> #N/A #NA 1.#IND -1.#IND 1.#QNAN -1.#QNAN".split(),
    "#N/A N/A",
    "",
}


def csv_text(payload: str | None) -> str | None:
    if payload is None:
        return None
    if "<html" in payload:
        tag = "pre" if "<pre" in payload else "body"
        inner_html, end_tag, _ = (
            payload.partition(f"<{tag}")[2].partition(">")[2].partition(f"</{tag}>")
        )
        payload = inner_html if inner_html and end_tag else payload
    for entity, character in zip(["lt", "gt", "amp", "quot", "apos"], "<>&\"'"):
        payload = payload.replace(f"&{entity};", character)
    return re.sub("<[^>]+>", "", payload).strip(string.whitespace)


def _split_fields(line: str) -> list[str]:
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    trimmed = [field.strip(" ") for field in fields]
    return [
        field[1:-1] if len(field) > 1 and field[0] == field[-1] == '"' else field
        for field in trimmed
    ]


def _parse_date(text: str) -> date | None:
    try:
        parsed_date = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def _parse_number(text: str) -> float | None:
    try:
        number = float(text)
    except ValueError:
        return None
    return (
        number
        if math.isfinite(number) and set(text) <= set("0123456789+-.eE")
        else None
    )


def parse_payload(payload: str | None) -> tuple[list[dict], list[dict]]:
    """Parse a downloaded payload into valid observations and rejected records."""
    lines = [
        line
        for line in re.split(r"\r?\n", csv_text(payload) or "")
        if line.strip(string.whitespace)
    ]
    if len(lines) < 2 or len(_split_fields(lines[0])) < 2:
        return [], [
            {
                "line_no": 0,
                "reason": "no_data" if len(lines) < 2 else "one_column",
                "line": None,
            }
        ]
    observations, rejects = [], []
    for line_no, line in enumerate(lines[1:], 1):
        raw_date, raw_value = [*_split_fields(line), ""][:2]
        if _parse_date(raw_date) and (
            raw_value in NULL_MARKERS or _parse_number(raw_value) is not None
        ):
            observations.append(
                {
                    "line_no": line_no,
                    "date": _parse_date(raw_date),
                    "value": _parse_number(raw_value),
                }
            )
        else:
            rejects.append(
                {
                    "line_no": line_no,
                    "reason": "bad_value" if _parse_date(raw_date) else "bad_date",
                    "line": line,
                }
            )
    return observations, rejects


def parse_list_records(content: str | None) -> list[dict]:
    """Parse a saved series list and return the records that have a series ID."""
    try:
        reader = csv.reader(io.StringIO(content or "", newline=""), strict=True)
        header, *records = [row for row in reader if row] or [[]]
    except csv.Error:
        return []
    id_columns = [column for column in header if column == "series_id"] or [
        c for c in header if "id" in c.lower()
    ]
    if not id_columns:
        return []
    column_mapping = {
        "series_id": id_columns[0],
        "name": "name",
        "url": "url",
        "source_category": "source_category",
    }
    rows = []
    for row_no, record in enumerate(records, 1):
        values_by_column = dict(reversed(list(zip(header, record))))
        rows.append(
            {
                "row_no": row_no,
                **{
                    name: values_by_column.get(column) or None
                    for name, column in column_mapping.items()
                },
            }
        )
    return [row for row in rows if row["series_id"]]
