"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the landing and store tables, each as ``<name>.parquet``, and is treated as read-only. Queries
that modify the store run on a branch of it, and all output goes to new directories in the shared scratch space.
Queries use the default parameters in ``standard``; call the jobs and operators directly to use other values.

The ``sql`` directory contains DuckDB SQL equivalents of many of these queries, and the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "catalogue",
    "pages",
    "payloads",
    "store",
    "refresh",
    "monitoring",
    "log_history",
    "quality",
    "streams",
    "models",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``MODULES``, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def read_query_sql(query_name: str) -> str:
    return (files(__name__) / "sql" / f"{query_name}.sql").read_text(encoding="utf-8")


def sql_statements() -> dict[str, str]:
    """Return the available SQL statements, keyed by query name."""
    filenames = [
        path.name
        for path in (files(__name__) / "sql").iterdir()
        if path.name.endswith(".sql")
    ]
    return {
        query_name: read_query_sql(query_name)
        for query_name in (name.removesuffix(".sql") for name in filenames)
    }
