"""Helpers to build, read and compare small test tables."""

from __future__ import annotations

import contextlib
import io
import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seriesmill.sources import files, schemas
from seriesmill.sources.schemas import Table

NOW = datetime(2024, 1, 30, 12)
HOT_SERIES = "VELTONRATE"

ALL_TABLES = {
    table.name: table
    for table in (
        schemas.CATEGORY_PAGES,
        schemas.SERIES_PAGES,
        schemas.SERIES_PAYLOADS,
        schemas.SERIES_CATALOGUE,
        schemas.CATALOGUE_FILES,
        schemas.INCOMING_SERIES,
        schemas.INCOMING_POINTS,
        *schemas.STORE_TABLES,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_NULLABLE_COLUMNS = {
    "category_pages": ["html"],
    "series_pages": ["html"],
    "series_payloads": ["payload"],
    "series_catalogue": schemas.CATALOGUE_FIELDS,
    "catalogue_files": ["content"],
    "incoming_series": ["series_id", *schemas.DESCRIPTION_FIELDS],
    "incoming_points": ["series_id", "date", "value"],
    "series_metadata": schemas.SERIES_METADATA.columns[1:],
    "series_values": ["value"],
    "update_log": ["series_id", "message"],
}
_TABLES_ALLOWING_DUPLICATES = (
    "category_pages",
    "series_pages",
    "series_payloads",
    "incoming_series",
    "incoming_points",
)
_TABLES_ALLOWING_SKEW = (
    *_TABLES_ALLOWING_DUPLICATES[1:],
    "series_catalogue",
    "update_log",
)


def ago(**offset: float) -> datetime:
    return NOW - timedelta(**offset)


def create_arrow_table(table: Table, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing keys and omitted trailing values are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path | str, files: int = 1, **tables: list) -> str:
    """Append rows to the tables under ``folder`` as new Parquet files."""
    for name, rows in tables.items():
        for part in range(files):
            _write_parquet_file(
                Path(ALL_TABLES[name].path_in(str(folder))),
                create_arrow_table(ALL_TABLES[name], rows[part::files]),
            )
    return str(folder)


def _write_parquet_file(folder: Path, arrow_table: pa.Table) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, folder / f"{files.generate_unique_name()}.parquet")


@cache
def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(table.path_in(folder)).to_pylist()
        for name, table in ALL_TABLES.items()
    }


def make_dirty_tables(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Copy the tables, injecting nulls, invalid values, duplicates and skew (a third of the rows in one series)."""
    rng = random.Random(7)
    dirty_tables = {}
    for name, original in tables.items():
        rows = [
            dict(items)
            for items in dict.fromkeys(tuple(row.items()) for row in original)
        ]
        for row in rows:
            if name in _TABLES_ALLOWING_SKEW and rng.random() < 1 / 3:
                row["series_id"] = HOT_SERIES
            for column in _NULLABLE_COLUMNS[name]:
                if rng.random() < 0.02:
                    row[column] = rng.choice(
                        [None, math.nan, -math.inf, -0.0]
                        if column == "value"
                        else [None, ""]
                    )
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        dirty_tables[name] = rows
    return dirty_tables


def make_edge_case_tables(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Copy the tables, injecting IDs with special characters, extreme numbers and dates, and timestamp ties."""
    rng = random.Random(9)
    id_suffixes = [
        "",
        " ",
        '","',
        "\n",
        "\\",
        "$1",
        "(",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        "é",
    ]
    edge_values = {
        "value": [1e-320, 2.0**53, -1e15, 0.0],
        "status": ["error", "ERROR ", ""],
        "action": ["retry", "DAILY_UPDATE"],
        "message": [
            "updated=1 skipped=2 failed=3\n",
            "updated=9999999999 skipped=0 failed=0",
            "\rÉ 1",
            "\tA  ٣\f",
        ],
        "frequency": [
            "Semiannual or weekly",
            "BiWeekly, daily",
            " ",
            *id_suffixes[-3:],
        ],
        "last_checked": [
            "2023-11-05 01:30:00",
            "0001-01-01",
            "9999-12-31T23:59:59.999999",
            "2024-01-01T00:00:60",
        ],
    }

    def to_edge_case(column: str, value):
        if column in ("id", "fetch_id", "delivery_id", "file_id", "line_no"):
            return (
                value - 2**62 if random.Random(value).random() < 0.5 else value + 2**61
            )
        if column == "series_id" and value not in (None, "", "SYSTEM", HOT_SERIES):
            return value + random.Random(value).choice(["", "", "", *id_suffixes])
        if isinstance(value, datetime):
            return value.replace(
                hour=value.hour // 12 * 12,
                minute=value.minute % 2 * 5,
                second=0,
                microsecond=0,
            )
        return value

    result = {}
    for name, original in tables.items():
        rows = [
            {column: to_edge_case(column, value) for column, value in row.items()}
            for row in original
        ]
        for row in rows if name not in _TABLES_ALLOWING_DUPLICATES else []:
            columns_to_replace = [
                column for column in edge_values if column in row and rng.random() < 0.1
            ]
            row |= {
                column: rng.choice(edge_values[column]) for column in columns_to_replace
            }
        result[name] = rows
    extreme_dates = [date(2, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    result["series_values"] += [
        {"series_id": HOT_SERIES, "date": day, "value": 1.0} for day in extreme_dates
    ]
    return result


def run_sql(sql: str, tables: dict[str, list[dict]]) -> list[dict]:
    with duckdb.connect() as connection:
        for name, rows in tables.items():
            if name in sql:
                connection.register(name, create_arrow_table(ALL_TABLES[name], rows))
        return pa.table(connection.sql(sql)).to_pylist()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, with the same column order and a small tolerance for floats."""
    sorted_results = [
        sorted(
            collect_dicts(result) if isinstance(result, DataFrame) else result,
            key=_row_sort_key,
        )
        for result in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(sorted_results[0]) == len(sorted_results[1])


def _row_sort_key(row: dict) -> list[str]:
    return [repr(value) for value in row.values() if not isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and all(
            _values_match(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
