"""Select fetches by their metadata columns, then read the text of only the selected ones.

Fetches from a landing folder or an archive include their storage location. The ``choice`` struct retains it, so the
text scan can prune every day and file without a selected fetch and keep just one of a fetch's duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.times import moment
from seriesmill.operators.keyed import repartition_if_small
from seriesmill.operators.timeline import Timeline
from seriesmill.sources.landing import COPY_COLUMN, PARTITION_COLUMNS
from seriesmill.sources.scratch import materialize_with_metrics

FETCH_ORDER = ("fetched_at", "fetch_id")
# Maximum number of selected fetch ids to broadcast. Broadcasting avoids shuffling the text columns.
BROADCAST_FETCHES = 5_000_000


def latest_fetch_agg(fetches: DataFrame) -> Column:
    """Return the ``choice`` aggregate: a struct with the timestamp, id and location of a group's latest fetch."""
    return F.max(
        F.struct(
            *[
                name
                for name in (*FETCH_ORDER, COPY_COLUMN, *PARTITION_COLUMNS)
                if name in fetches.columns
            ]
        )
    ).alias("choice")


def read_chosen(
    fetches: DataFrame, rows: DataFrame, carried: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` and return them along with one row per selected fetch.

    Each row's ``choice`` must be unique or null. Its narrow ``carried`` columns are copied to the fetch it selects.
    """
    dtypes = dict(fetches.dtypes)
    partition_columns = [name for name in PARTITION_COLUMNS if name in dtypes]
    time_range_aggs = [
        agg_func("choice.fetched_at").cast("string") for agg_func in (F.min, F.max)
    ]
    partition_aggs = [
        F.concat_ws(" ", F.collect_set(F.col("choice")[name].cast("string")))
        for name in partition_columns
    ]
    rows, (fetch_count, min_time, max_time, *partition_values) = (
        materialize_with_metrics(
            rows, "chosen", F.count("choice"), *time_range_aggs, *partition_aggs
        )
    )

    pruned = fetches.filter(
        F.col("fetched_at").between(
            *[F.lit(bound).cast("timestamp_ntz") for bound in (min_time, max_time)]
        )
    )
    for name, joined_values in zip(partition_columns, partition_values):
        literals = [f"{dtypes[name]}('{value}')" for value in joined_values.split()]
        pruned = pruned.filter(
            f"{name} IS NULL OR {name} IN ({', '.join(literals or ['NULL'])})"
        )
    join_keys = [name for name in ("fetch_id", COPY_COLUMN) if name in dtypes]
    choices = rows.filter("choice IS NOT NULL").select(
        *[f"choice.{name}" for name in join_keys], *carried
    )
    matched = pruned.join(
        choices.hint(
            "broadcast" if fetch_count <= BROADCAST_FETCHES else "shuffle_hash"
        ),
        join_keys,
    )
    deduplicated = (
        matched.drop(COPY_COLUMN, *partition_columns)
        if COPY_COLUMN in join_keys
        else matched.dropDuplicates(join_keys)
    )
    return rows.drop("choice"), repartition_if_small(deduplicated, like=fetches)


def get_latest_fetches(
    fetches: DataFrame, series: DataFrame | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest fetch for each series and ``per`` group, optionally restricted to ``series``."""
    choices = fetches.groupBy("series_id", *per).agg(latest_fetch_agg(fetches))
    if series is not None:
        choices = choices.join(series.select("series_id"), "series_id", "left_semi")
    return read_chosen(fetches, choices.select("choice"))[1]


def with_superseded_at(fetch_times: DataFrame) -> DataFrame:
    """Add ``superseded_at`` to deduplicated fetches: the time of the series' next fetch, or null for the latest."""
    descending_keys = {
        "_age": moment(datetime(1970, 1, 1)) - F.col("fetched_at"),
        "_turn": F.bitwise_not("fetch_id"),
    }
    timeline = Timeline.of(
        fetch_times.withColumns(descending_keys), ["series_id"], list(descending_keys)
    )
    with_next_fetch = timeline.looking_back(last={"superseded_at": F.col("fetched_at")})
    return with_next_fetch.rows.select(*fetch_times.columns, "superseded_at")
