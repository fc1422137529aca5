"""Skew-tolerant window aggregations over each key's preceding rows.

A plain window partitioned by series sends all rows of a series to one task, and one series may make up a third of a
log. Hot keys are therefore detected first and range-partitioned into slices. Windows run within each slice, and a table
with one row per slice supplies the aggregates of the key's earlier slices. Results are identical to the plain window's.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmill.functions.times import moment
from seriesmill.operators.keyed import union_by_name
from seriesmill.sources.scratch import materialize

# A key is hot if its row count exceeds the average rows per core, clamped to these bounds.
MIN_HOT_KEY_THRESHOLD = 1_000
MAX_HOT_KEY_THRESHOLD = 10_000_000

# Slices are hash-partitioned across tasks, so each is kept well below one task's share of the rows.
_SLICES_PER_SHARE = 8
_BUCKET_BITS = 16
_SLICE_COLUMN = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching all rows in the hash buckets of hot keys, and the number of slices to split them into."""

    condition: Column
    slices: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
    ) -> HotKeys:
        """Detect hot keys by counting rows in a fixed number of hash buckets, which bounds shuffle and result size.

        If ``num_tasks`` is given, the threshold is based on rows per task instead of rows per core.
        """
        bucket = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _BUCKET_BITS)
        bucket_counts = df.groupBy(bucket.alias("bucket")).agg(
            F.count("*").alias("rows")
        )
        total_rows = bucket_counts.agg(F.sum("rows")).scalar()
        rows_per_task = total_rows / (
            num_tasks or df.sparkSession.sparkContext.defaultParallelism
        )
        threshold = F.greatest(
            F.least(rows_per_task, F.lit(MAX_HOT_KEY_THRESHOLD)),
            F.lit(MIN_HOT_KEY_THRESHOLD),
        )
        is_hot = F.col("rows") - total_rows / (1 << _BUCKET_BITS) > threshold
        num_slices = F.ceil(_SLICES_PER_SHARE * F.col("rows") / threshold)
        hot_buckets = (
            bucket_counts.filter(is_hot)
            .select("bucket", num_slices.alias("slices"))
            .collect()
        )
        return cls(
            bucket.isin([row.bucket for row in hot_buckets]),
            sum(row.slices for row in hot_buckets),
        )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by non-null ``keys`` in ascending ``order``. Only duplicate rows may tie in that order."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> Timeline:
        """Build a timeline, slicing hot keys. Pass ``hot_keys`` if they are cheaper to detect upstream of ``df``."""
        hot_keys = hot_keys or HotKeys.find(df, keys)
        if not hot_keys.slices:
            return cls(df, keys, order)
        slices = df.filter(hot_keys.condition).repartitionByRange(
            hot_keys.slices, *keys, *order
        )
        # Range boundaries are sampled, so materialize the slices to keep them stable across repeated reads.
        slices = materialize(
            slices.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
        )
        return cls(
            df.filter(~hot_keys.condition)
            .withColumn(_SLICE_COLUMN, F.lit(_UNSLICED))
            .union(slices),
            keys,
            order,
            True,
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Timeline:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def looking_back(
        self,
        last: Mapping[str, Column] | None = None,
        sums: Mapping[str, Column] | None = None,
    ) -> Timeline:
        """Add aggregates over each key's preceding rows: ``last`` non-null values and running ``sums`` from 0."""
        last, sums = dict(last or {}), dict(sums or {})
        partition_cols = (
            [*self.keys, _SLICE_COLUMN] if self.is_sliced else list(self.keys)
        )
        local_aggs = _aggregate_preceding_rows(
            last, sums, Window.partitionBy(*partition_cols).orderBy(*self.order)
        )
        if not self.is_sliced:
            return self.with_columns(local_aggs)

        sort_key = F.struct(*self.order)
        last_values = [
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in last.items()
        ]
        totals = [F.sum(amount).alias(name) for name, amount in sums.items()]
        per_slice_df = (
            self.rows.filter(F.col(_SLICE_COLUMN) != _UNSLICED)
            .groupBy(*partition_cols)
            .agg(*last_values, *totals)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        prefix_aggs = _aggregate_preceding_rows(
            {name: name for name in last}, {name: name for name in sums}, key_window
        )
        # At most one key spans each slice boundary, so the broadcast table has fewer rows than there are slices.
        carryover_df = per_slice_df.select(
            *partition_cols,
            F.struct(*[value.alias(name) for name, value in prefix_aggs.items()]).alias(
                "_in"
            ),
            F.row_number().over(key_window).alias("_part"),
        )
        carryover_df = carryover_df.filter("_part > 1").drop("_part")
        merged_aggs = {
            name: F.coalesce(local_aggs[name], F.col("_in")[name]) for name in last
        }
        merged_aggs |= {
            name: local_aggs[name] + F.coalesce(F.col("_in")[name], F.lit(0))
            for name in sums
        }
        return replace(
            self,
            rows=self.rows.join(F.broadcast(carryover_df), partition_cols, "left")
            .withColumns(merged_aggs)
            .drop("_in"),
        )


def _aggregate_preceding_rows(
    last: Mapping, sums: Mapping, window: WindowSpec
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        name: F.last(value, ignorenulls=True).over(preceding)
        for name, value in last.items()
    }
    return columns | {
        name: F.coalesce(F.sum(amount).over(preceding), F.lit(0))
        for name, amount in sums.items()
    }


def runs(
    timeline: Timeline,
    value_cols: Sequence[str],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` (null-safe) into one row per run.

    The result has the keys, the values, a 1-based ``run_no``, ``valid_from`` (the first ``order`` column of the run's
    first row), ``valid_to`` (the next run's ``valid_from``) and a count of matching rows per condition in ``counts``.
    """
    state = F.struct(*value_cols)
    time = F.col(timeline.order[0])
    flagged_df = (
        timeline.looking_back(last={"_before": state})
        .with_columns({"_starts": (~state.eqNullSafe(F.col("_before"))).cast("int")})
        .looking_back(sums={"_earlier_runs": F.col("_starts")})
        .rows
    )
    # Duplicate each run's first row into the previous run, so one aggregation computes both valid_from and valid_to.
    closes_previous = (F.col("_starts") == 1) & (F.col("_earlier_runs") > 0)
    exploded_df = flagged_df.withColumn(
        "_closes",
        F.explode(F.when(closes_previous, F.lit([0, 1])).otherwise(F.lit([0]))),
    )
    is_member = F.col("_closes") == 0
    run_no = (F.col("_earlier_runs") + F.col("_starts") - F.col("_closes")).cast("int")
    return exploded_df.groupBy(*timeline.keys, run_no.alias("run_no")).agg(
        *[
            F.max(F.when(is_member & (F.col("_starts") == 1), F.col(name))).alias(name)
            for name in value_cols
        ],
        F.min(F.when(is_member, time)).alias("valid_from"),
        F.min(F.when(~is_member, time)).alias("valid_to"),
        *[
            F.count_if(is_member & condition).alias(name)
            for name, condition in (counts or {}).items()
        ],
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """As-of join: add a ``match`` struct to ``left`` with the key's nearest right row within ``tolerance``, or null.

    Each order names a timestamp column and a unique integer id column. The match is the last right row at or before the
    left row's timestamp or, with ``forward``, the first at or after it. Both sides are unioned into one timeline and
    right rows are forward-filled along it, which avoids a many-to-many join however many rows share a key.
    """
    epoch = moment(datetime(1970, 1, 1))

    def to_events(
        df: DataFrame, order: tuple[str, str], struct_name: str, side_rank: int
    ) -> DataFrame:
        time, row_id = map(F.col, order)
        return df.select(
            *keys,
            (epoch - time if forward else time - epoch).alias("_time"),
            F.lit(side_rank).alias("_turn"),
            (F.bitwise_not(row_id) if forward else row_id).alias("_id"),
            F.struct(*[column for column in df.columns if column not in keys]).alias(
                struct_name
            ),
        )

    events = union_by_name(
        to_events(right, right_order, "_right", 0),
        to_events(left, left_order, "_left", 1),
    )
    filled = Timeline.of(events, keys, ["_time", "_turn", "_id"]).looking_back(
        last={"match": F.col("_right")}
    )
    time_diff = F.abs(F.col("_left")[left_order[0]] - F.col("match")[right_order[0]])
    max_diff = F.expr(f"INTERVAL '{tolerance.total_seconds():f}' SECOND")
    return filled.rows.filter("_turn = 1").select(
        *keys, "_left.*", F.when(time_diff <= max_diff, F.col("match")).alias("match")
    )
