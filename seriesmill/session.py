"""Build a Spark session and run independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs repeat the same plans for every level and nightly run, so let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The library adds no classes to a session, and per-session class loaders would each recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution renders the full plan description after every stage, even without listeners.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column operation takes longer than building the parsers.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. None of the settings are required, so an existing session works too."""
    builder = SparkSession.builder.appName("seriesmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions as concurrent jobs, so that small ones don't leave the cluster idle, and return their results.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
