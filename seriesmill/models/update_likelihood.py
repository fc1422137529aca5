"""Predict which series will be updated on a given day, so that a limited run can check those first."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.frequency import frequency_class
from seriesmill.functions.log import is_recent, is_successful_update, log_day
from seriesmill.models.chances import Predictions, predict_probabilities
from seriesmill.operators.keyed import repartition_if_small
from seriesmill.sources.scratch import materialize

# Releases are periodic, so each feature counts the series' updates at these lags, in days.
SEASONAL_LAGS = {
    "daily": (1, 2, 3, 4, 5, 6),
    "weekly": (7, 21, 35),
    "biweekly": (14, 28, 42),
    "monthly": (30, 60, 90),
    "long_monthly": (31, 61),
    "quarterly": (91, 92),
}
FEATURE_GROUPS = (
    ("declared", "weekday"),
    ("weekly", "biweekly"),
    *[("declared", period) for period in SEASONAL_LAGS],
)


def predict_updates(
    log_df: DataFrame,
    metadata_df: DataFrame,
    start_date: date,
    end_date: date,
    training_days: int = 28,
) -> Predictions:
    """Predict each stored series' update ``probability`` per ``day`` from ``start_date`` to ``end_date``, inclusive.

    The model is trained on every series for each of the ``training_days`` before ``start_date``. Features use only
    earlier log entries and look back one quarter, so the log should start a quarter before the training window.
    """
    train_start = start_date - timedelta(days=training_days)
    max_lag = max(map(max, SEASONAL_LAGS.values()))
    in_window = is_recent(datetime.combine(train_start, time()), max_lag) & (
        log_day() <= F.lit(end_date)
    )
    updates_df = log_df.filter(is_successful_update() & in_window)
    # The collected set is bounded by the few months of days in the window, regardless of a series' row count.
    update_days_df = updates_df.groupBy("series_id").agg(
        F.collect_set(log_day()).alias("days")
    )
    series_df = metadata_df.select(
        "series_id", frequency_class(F.col("frequency")).alias("declared")
    )
    series_df = repartition_if_small(
        materialize(series_df.join(update_days_df, "series_id", "left"), "update-days")
    )
    train_df = _build_daily_examples(
        series_df, train_start, start_date - timedelta(days=1)
    )
    return predict_probabilities(
        train_df,
        _build_daily_examples(series_df, start_date, end_date),
        "updated",
        FEATURE_GROUPS,
    )


def _build_daily_examples(
    series_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    def build_update_count_sql(*lags: int) -> str:
        return " + ".join(
            f"int(array_contains(days, day - {lag}) IS TRUE)" for lag in lags
        )

    return series_df.withColumn(
        "day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    ).selectExpr(
        "series_id",
        "day",
        f"{build_update_count_sql(0)} = 1 AS updated",
        "declared",
        "weekday(day) AS weekday",
        *[
            f"{build_update_count_sql(*lags)} AS {period}"
            for period, lags in SEASONAL_LAGS.items()
        ],
    )
