"""Extract metadata for a list of series from their landed pages and write it as CSV."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.evaluation import with_pushdown_barrier
from seriesmill.operators.ordering import with_row_number
from seriesmill.operators.pages import inventory
from seriesmill.sources import files
from seriesmill.sources.csv_files import (
    WRITE_OPTIONS,
    read_csv,
    read_series_list,
    write_csv,
)
from seriesmill.sources.landing import Landing
from seriesmill.sources.schemas import SERIES_PAGES
from seriesmill.sources.scratch import materialize

logger = logging.getLogger(__name__)

BATCH_SIZE = 10_000
# Number of batches written in parallel per Spark job. An interruption loses at most one job's batches.
BATCHES_PER_JOB = 1_000


@dataclass(frozen=True)
class ExtractResult:
    """The extracted rows. If there are none, ``succeeded`` is false and no output was written."""

    rows: DataFrame
    succeeded: bool


def extract_metadata(
    landing: Landing,
    series_list: str,
    output: str,
    frequent_only: bool = True,
    skip: int = 0,
    limit: int | None = None,
) -> ExtractResult:
    """Write the metadata of the listed series to the new directory ``output``, one row per line that has an id.

    ``series_list`` is the path of a CSV list or a ``series_catalogue`` table. The first ``skip`` lines are skipped,
    then ``limit`` lines are read (all if zero or None). Lines without an id count towards both.
    """
    lines = read_series_list(landing.spark, series_list).select("line_no", "series_id")
    if skip or limit:
        lines = with_row_number(lines, ["line_no"], "position")
        positions = _get_position_range(lines, skip, limit)
        lines = lines.filter(
            F.col("position").between(positions.start, positions.stop - 1)
        ).drop("position")
    return _write_unless_empty(
        inventory(lines, landing.fetches(SERIES_PAGES), frequent_only), output
    )


def extract_series(landing: Landing, series_id: str, output: str) -> ExtractResult:
    """Write one series' metadata to ``<output>/<id>_metadata.csv``; fails if it is published less than quarterly."""
    pages = landing.fetches(SERIES_PAGES).filter(F.col("series_id") == series_id)
    series_df = landing.spark.range(1, numPartitions=1).select(
        with_pushdown_barrier(F.lit(series_id)).alias("series_id")
    )
    target_path = f"{output}/{files.file_name(series_id)}_metadata.csv"
    return _write_unless_empty(
        inventory(series_df, pages, frequent_only=True), target_path
    )


def _write_unless_empty(rows: DataFrame, output: str) -> ExtractResult:
    rows = materialize(rows, "metadata")
    if rows.isEmpty():
        logger.error("No series is left to describe; %s was not written", output)
        return ExtractResult(rows, succeeded=False)
    return ExtractResult(write_csv(rows, output), succeeded=True)


def _get_position_range(lines: DataFrame, skip: int, limit: int | None) -> range:
    """Return the 1-based positions that remain after applying ``skip`` and then ``limit``."""
    remaining = range(1, lines.count() + 1)[max(skip, 0) :]
    return remaining[:limit] if limit and limit > 0 else remaining


def extract_in_batches(
    landing: Landing,
    series_list: str,
    output: str,
    frequent_only: bool = False,
    skip: int = 0,
    limit: int | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Like ``extract_metadata``, but write each batch to its own CSV directory ``<output>/lines-<first>-<last>``.

    Batches whose directory exists are complete and are skipped, so an interrupted run resumes and runs with different
    ``skip`` and ``limit`` can split the work within one output directory. Returns the rows of this run's batches.
    """
    spark = landing.spark
    lines = with_row_number(
        read_series_list(spark, series_list).select("line_no", "series_id"),
        ["line_no"],
        "position",
    )
    positions = _get_position_range(lines, skip, limit)
    lines = lines.filter(
        F.col("position").between(positions.start, positions.stop - 1)
    ).selectExpr(
        "position",
        f"int((position - 1) DIV {batch_size}) AS batch_no",
        "line_no",
        "series_id",
    )
    batch_names = _build_batch_names(positions, batch_size)
    files.claim_job_folder(
        spark,
        output,
        f"batches of {batch_size} lines with {'frequent' if frequent_only else 'all'} series",
    )
    completed = set(files.list_names(spark, output))
    pending = [
        batch_no for batch_no, name in batch_names.items() if name not in completed
    ]

    pending_lines = lines.filter(
        F.col("batch_no").between(min(pending, default=0), max(pending, default=-1))
    )
    rows = inventory(pending_lines, landing.fetches(SERIES_PAGES), frequent_only)
    if len(pending) > BATCHES_PER_JOB:
        rows = materialize(rows.repartitionByRange("batch_no"), "metadata")
    for job_batches in batched(pending, BATCHES_PER_JOB):
        _write_batches(
            rows,
            {batch_no: f"{output}/{batch_names[batch_no]}" for batch_no in job_batches},
        )
        logger.info("Wrote batches %d to %d", job_batches[0], job_batches[-1])
    return read_csv(
        spark, [f"{output}/{name}" for name in batch_names.values()], rows.schema
    )


def _build_batch_names(positions: range, batch_size: int) -> dict[int, str]:
    if not positions:
        return {}
    first, last = positions[0], positions[-1]
    return {
        batch_no: f"lines-{max(first, batch_no * batch_size + 1):012d}-{min(last, (batch_no + 1) * batch_size):012d}"
        for batch_no in range((first - 1) // batch_size, (last - 1) // batch_size + 1)
    }


def _write_batches(rows: DataFrame, target_paths: dict[int, str]) -> None:
    """Stage the given batches in one job, each as one file in line order, then move each to its target path."""
    spark = rows.sparkSession
    staging_dir = files.make_hidden_sibling_path(
        target_paths[min(target_paths)], "staging"
    )
    selected_df = rows.filter(
        f"batch_no IN ({', '.join(map(str, target_paths))})"
    ).withColumn("batch", F.col("batch_no"))
    sorted_df = selected_df.repartition("batch").sortWithinPartitions(
        "batch", "position"
    )
    sorted_df.write.partitionBy("batch").options(**WRITE_OPTIONS).csv(staging_dir)
    for batch_no, target_path in target_paths.items():
        # An empty batch still gets a directory, which marks it as complete.
        files.make_folder(spark, f"{staging_dir}/batch={batch_no}")
        files.move(spark, f"{staging_dir}/batch={batch_no}", target_path)
