"""Per-key selections, counts and joins that tolerate data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.sources.files import has_fewer_splits


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by``. Partial aggregation shuffles only one row per key and task."""
    return _select_row_per_key("max", df, keys, order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_by``."""
    return _select_row_per_key("min", df, keys, order_by)


def _select_row_per_key(
    agg_name: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    columns = df.columns
    value_columns = [
        name for name in columns if name not in keys and name not in order_by
    ]
    fields = ", ".join(f"`{name}`" for name in (*order_by, *value_columns))
    aggregated = df.groupBy(*keys).agg(F.expr(f"{agg_name}(struct({fields})) AS _row"))
    return aggregated.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in columns]
    )


def skew_join(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join keys.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly from a shuffle. An
    aggregate already partitioned by the key doesn't, so the rebalance hint adds that shuffle.
    """
    return df.join(aggregated.hint("rebalance"), list(keys), how)


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition before expensive per-row work if the input files yield fewer splits than there are cores.

    Spark sizes tasks by compressed bytes, and a few megabytes can take seconds to parse. Larger inputs aren't shuffled.
    If ``df`` comes from a join, pass the side whose files should be checked as ``like``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if has_fewer_splits(df if like is None else like, parallelism)
        else df
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. Grouping the result can replace outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    combined = union_by_name(*aggregates)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def top_k_by_count(
    df: DataFrame, item_columns: Mapping[str, Column], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Compute several top-k lists in one scan, as rows of ``per``, ``list``, ``rank``, ``item`` and ``count``.

    ``item_columns`` maps each list name to the string column to count. Nulls are ignored, and ties are broken by item
    in ascending order. Spark applies the rank filter in every task before the last shuffle, so no task sorts a whole
    list.
    """
    items = F.array(
        *[
            F.struct(F.lit(name).alias("list"), item.alias("item"))
            for name, item in item_columns.items()
        ]
    )
    counts = (
        df.select(*per, F.inline(items))
        .filter("item IS NOT NULL")
        .groupBy(*per, "list", "item")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy(*per, "list").orderBy(F.desc("count"), "item")
    )
    return counts.withColumn("rank", rank).filter(F.col("rank") <= k)
