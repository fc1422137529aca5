"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from seriesmill.sources import files

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="seriesmill-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Paths are grouped by application to allow bulk cleanup."""
    return f"{get_shared_folder(spark)}/seriesmill-{spark.sparkContext.applicationId}/{purpose}-{files.generate_unique_name()}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)
    _temporary_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and return the result with small aggregate metrics observed in the same pass."""
    observation = Observation()
    metrics = {
        f"figure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        purpose,
    )
    return df, [observation.get[name] for name in metrics]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` wrote inside this context."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            filesystem, path = files.get_filesystem_and_path(spark, folder)
            filesystem.delete(path, True)


def written(rows: DataFrame, folder: str) -> DataFrame:
    """Atomically write ``rows`` to a new Parquet folder and read them back."""
    files.write_atomically(rows.sparkSession, folder, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def saved(rows: DataFrame, folder: str) -> DataFrame:
    """Read ``folder``, first writing ``rows`` to it if it doesn't exist, so a restarted job skips completed stages."""
    spark = rows.sparkSession
    return (
        spark.read.schema(rows.schema).parquet(folder)
        if files.exists(spark, folder)
        else written(rows, folder)
    )
