"""Assign global row numbers without shuffling the whole table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.sources.scratch import materialize

# Largest limit for which Spark's top-k is used, since its final stage runs in a single task.
TOP_K_ROWS = 100_000


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers as column ``name``. The sort ``order`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then materialized once to fix the partition
    boundaries. Each partition's numbers are offset by the row count of the preceding partitions. Only one summary row
    per shuffle partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        name,
    )
    offsets, cumulative_count = [0], 0
    for partition_id, size, max_id in sorted(
        indexed.groupBy("_range").agg(F.count("*"), F.max("_place")).collect()
    ):
        cumulative_count += size
        offsets += [0] * (partition_id + 1 - len(offsets))
        offsets[partition_id] = cumulative_count - max_id
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return indexed.select(*df.columns, (F.col("_place") + offset).alias(name))


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with 1-based row numbers in column ``name``."""
    if n > TOP_K_ROWS:
        return with_row_number(df, order, name).filter(F.col(name) <= n)
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    )
