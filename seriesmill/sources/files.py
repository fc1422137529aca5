"""Utilities for folders and small marker files on any file system available to the session."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache
from urllib.parse import quote, unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Spark's readers ignore names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
# Spark's default minimum size for a file split.
_MIN_SPLIT_BYTES = 4 << 20


@lru_cache(maxsize=1)
def _get_hadoop_api(context: SparkContext):
    """Return Hadoop's ``Path`` class and the session's configuration (file systems, credentials); PySpark has no file API."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, hadoop_conf = _get_hadoop_api(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:16]


def file_name(text: str) -> str:
    """Encode ``text`` as a single, collision-free path segment."""
    return quote(text, safe="").replace("%", "+")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its file system's scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def has_entries(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a non-hidden file, or a folder with at least one non-hidden entry."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return any(
        not status.getPath().getName().startswith(_HIDDEN_PREFIXES)
        for status in statuses
    )


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def has_fewer_splits(rows: DataFrame, limit: int) -> bool:
    """Return whether ``rows`` is read from files that yield fewer than ``limit`` input splits."""
    # The public ``inputFiles`` would copy potentially millions of paths into Python one by one.
    paths = rows._jdf.inputFiles()
    if not 0 < len(paths) < limit:
        return False
    resolved_paths = [
        get_filesystem_and_path(rows.sparkSession, unquote(path)) for path in paths
    ]
    return (
        sum(
            fs.getFileStatus(path).getLen() // _MIN_SPLIT_BYTES + 1
            for fs, path in resolved_paths
        )
        < limit
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def make_hidden_sibling_path(path: str, purpose: str) -> str:
    """Return a unique sibling of ``path``, hidden from Spark's readers by its leading underscore."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{purpose}-{generate_unique_name()}"


def write_atomically(
    spark: SparkSession,
    target: str,
    write: Callable[[str], None],
    supersede: bool = False,
) -> None:
    """Call ``write`` on a staging path, then rename it to ``target``, so that partial output is never visible.

    An existing target is an error unless ``supersede`` is set, in which case it is moved to a hidden path.
    """
    if not supersede and exists(spark, target):
        raise FileExistsError(target)
    staging_path = make_hidden_sibling_path(target, "staging")
    write(staging_path)
    if supersede and exists(spark, target):
        move(spark, target, make_hidden_sibling_path(target, "superseded"))
    move(spark, staging_path, target)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if it already exists."""

    def write(staging_path: str) -> None:
        fs, hadoop_path = get_filesystem_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    write_atomically(spark, path, write)


def claim_job_folder(spark: SparkSession, folder: str, purpose: str) -> None:
    """Record a resumable job's ``purpose`` in a marker file, and raise if ``folder`` holds another job's state."""
    marker_path = f"{folder}/_purpose"
    if not exists(spark, marker_path):
        write_text(spark, marker_path, purpose)
    elif (existing_purpose := read_text(spark, marker_path)) != purpose:
        raise ValueError(f"{folder} holds {existing_purpose}, not {purpose}")
