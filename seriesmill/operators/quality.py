"""Data quality checks and summaries for the stored observations.

The store holds one row per series and date, so series size is bounded: a century of daily values is under 37,000 rows.
Windows partitioned by series are therefore safe here, unlike on the log or on landed fetches.
"""

from __future__ import annotations

import itertools
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmill.functions import frequency
from seriesmill.functions.log import is_series_log, is_success
from seriesmill.functions.text import has_text, is_finite
from seriesmill.functions.times import moment, parse_strict_timestamp
from seriesmill.operators.keyed import skew_join, union_by_name
from seriesmill.sources.scratch import materialize


def _series_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy("date")


def with_date_interval(values: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``step``, the number of days since it. Both are null on a series' first row."""
    lagged = values.withColumn("previous_date", F.lag("date").over(_series_window()))
    return lagged.withColumn("step", F.datediff("date", "previous_date"))


def pair_consecutive_values(values: DataFrame) -> DataFrame:
    """Pair each finite value with the finite ``previous_value``, regardless of gaps. Drop each series' first value."""
    finite = values.filter(is_finite(F.col("value")))
    return finite.withColumn(
        "previous_value", F.lag("value").over(_series_window())
    ).filter("previous_value IS NOT NULL")


def compute_median_intervals(values: DataFrame) -> DataFrame:
    """Compute each series' count of ``observations`` and ``step_days``, the lower median interval between dates."""
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY step)").cast("int")
    return (
        with_date_interval(values)
        .groupBy("series_id")
        .agg(F.count("*").alias("observations"), median.alias("step_days"))
    )


def find_inconsistencies(
    metadata: DataFrame, values: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Cross-check the metadata, values and log tables, returning one row per series and ``issue``."""
    last_checked = parse_strict_timestamp(F.col("last_checked"))
    flags = union_by_name(
        metadata.select(
            "series_id",
            F.lit(True).alias("stored"),
            has_text(F.col("frequency")).alias("has_frequency"),
            last_checked.isNotNull().alias("has_check_time"),
            (last_checked > moment(as_of)).alias("checked_in_future"),
        ),
        values.selectExpr(
            "series_id", "true AS observed", "value IS NOT NULL AS has_number"
        ),
        log.filter(is_success() & is_series_log()).selectExpr(
            "series_id", "true AS logged"
        ),
    )
    series_flags = flags.groupBy("series_id").agg(
        *[(F.count_if(name) > 0).alias(name) for name in flags.columns[1:]]
    )
    issue_conditions = {
        "no_values": "stored AND NOT observed",
        "no_metadata": "observed AND NOT stored",
        "only_nulls": "observed AND NOT has_number",
        "no_frequency": "stored AND NOT has_frequency",
        "bad_last_checked": "stored AND NOT has_check_time",
        "future_last_checked": "checked_in_future",
        "logged_not_stored": "logged AND NOT stored",
    }
    issues = F.array(
        *[
            F.when(F.expr(condition), issue)
            for issue, condition in issue_conditions.items()
        ]
    )
    return series_flags.select("series_id", F.explode(issues).alias("issue")).filter(
        "issue IS NOT NULL"
    )


def profile_series(values: DataFrame) -> DataFrame:
    """Profile each series' date range, value range and latest value. Null, NaN and infinite values count as missing.

    Distinct values are counted with ``collect_set``, bounded by the number of dates, so a task shuffles one row per
    series. ``count_distinct`` would shuffle one row per distinct value, each carrying all the other aggregates.
    """
    finite_value = F.col("number")
    return (
        values.withColumn("number", F.when(is_finite(F.col("value")), F.col("value")))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(finite_value.isNull()).alias("missing"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            # Adding 0.0 normalises -0.0 to 0.0.
            F.size(F.collect_set(finite_value + 0.0))
            .cast("bigint")
            .alias("distinct_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max_by(
                finite_value, F.when(finite_value.isNotNull(), F.col("date"))
            ).alias("latest_value"),
        )
    )


def _get_allowed_days(
    metadata: DataFrame, days_by_frequency: dict[str, int]
) -> DataFrame:
    max_days = frequency.lookup_by_frequency(F.col("frequency"), days_by_frequency)
    return metadata.filter(frequency.is_frequent(F.col("frequency"))).select(
        "series_id", max_days.alias("allowed_days")
    )


def gaps(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find pairs of consecutive dates that are further apart than the series' frequency allows."""
    return (
        with_date_interval(
            values.join(
                _get_allowed_days(metadata, frequency.ALLOWED_STEP_DAYS), "series_id"
            )
        )
        .filter("step > allowed_days")
        .selectExpr(
            "series_id",
            "previous_date AS after_date",
            "date AS before_date",
            "step AS days",
            "allowed_days",
        )
    )


def audit_frequencies(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compare the ``observed`` frequency with the ``declared`` one for each series with at least three dates."""
    declared = frequency.frequency_class(F.col("frequency"), frequency.ALL_CLASSES)
    return (
        compute_median_intervals(values)
        .filter("observations >= 3")
        .select(
            "series_id",
            "step_days",
            frequency.classify_step_days(F.col("step_days")).alias("observed"),
        )
        .join(metadata.select("series_id", declared.alias("declared")), "series_id")
        .withColumn("agrees", F.col("observed") == F.col("declared"))
    )


def find_stale_series(
    values: DataFrame, metadata: DataFrame, as_of: datetime
) -> DataFrame:
    """Find frequently published series that have no values or whose latest value is older than about three periods."""
    latest_dates = (
        values.filter("value IS NOT NULL")
        .groupBy("series_id")
        .agg(F.max("date").alias("latest_date"))
    )
    age = F.datediff(moment(as_of).cast("date"), "latest_date")
    return (
        _get_allowed_days(metadata, frequency.ALLOWED_AGE_DAYS)
        .join(latest_dates, "series_id", "left")
        .select("series_id", "latest_date", age.alias("age_days"), "allowed_days")
        .filter("age_days IS NULL OR age_days > allowed_days")
    )


def _fingerprint(seed: int) -> Column:
    """Aggregate a series' dates and values into a 128-bit hash that is independent of row order."""
    return F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(2 * seed + i), "date", "value")) for i in (0, 1)]
    )


def duplicates(values: DataFrame) -> DataFrame:
    """Find series with identical dates and values, returning each with its group's minimum ID and size.

    Series are grouped by fingerprint. Each group is then verified by counting instead of pairwise comparison: every
    observation must occur once per member. If a hash collision fails this check, the search retries with a new seed.
    """
    for seed in itertools.count():
        hashes = values.groupBy("series_id").agg(
            _fingerprint(seed).alias("print"), F.count("value").alias("figures")
        )
        hashes = hashes.filter("figures > 0")
        groups = hashes.groupBy("print").agg(
            F.min("series_id").alias("group_id"), F.count("*").alias("group_size")
        )
        members = skew_join(hashes, groups.filter("group_size > 1"), ["print"], "inner")
        members = materialize(
            members.select("series_id", "group_id", "group_size"), "duplicates"
        )
        occurrences = (
            values.join(members, "series_id")
            .groupBy("group_id", "group_size", "date", "value")
            .count()
        )
        if occurrences.filter("count != group_size").isEmpty():
            return members


def detect_outliers(
    values: DataFrame, factor: float = 20, min_deltas: int = 8
) -> DataFrame:
    """Find values whose absolute change exceeds ``factor`` times the series' lower median change, ``typical_jump``."""
    deltas = pair_consecutive_values(values).withColumn(
        "jump", F.abs(F.col("value") - F.col("previous_value"))
    )
    delta_window = Window.partitionBy("series_id").orderBy("jump")
    full_window = delta_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = deltas.withColumns(
        {
            "rank": F.row_number().over(delta_window),
            "jumps": F.count("*").over(full_window),
        }
    )
    median_delta = F.max(
        F.when(F.expr("rank = (jumps + 1) DIV 2"), F.col("jump"))
    ).over(full_window)
    return (
        ranked.withColumn("typical_jump", median_delta)
        .filter((F.col("jumps") >= min_deltas) & (F.col("typical_jump") > 0))
        .filter(F.col("jump") > factor * F.col("typical_jump"))
        .select("series_id", "date", "value", "previous_value", "typical_jump")
    )


def build_quarterly_panel(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Aggregate frequently published series by quarter: mean, closing value and its year-over-year ratio."""
    frequent_series = metadata.filter(frequency.is_frequent(F.col("frequency")))
    quarters = (
        values.filter(is_finite(F.col("value")))
        .join(frequent_series, "series_id", "left_semi")
        .groupBy("series_id", F.trunc("date", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("observations"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "date").alias("end_value"),
        )
    )
    quarter_no = F.year("quarter_start") * 4 + F.quarter("quarter_start")
    prior_year_value = F.max("end_value").over(
        Window.partitionBy("series_id").orderBy(quarter_no).rangeBetween(-4, -4)
    )
    return quarters.withColumn(
        "year_ratio", F.try_divide("end_value", prior_year_value)
    )
