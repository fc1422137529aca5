"""Per-series first-order autoregressive (AR(1)) forecasts for validating new downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.quality import pair_consecutive_values


def forecast_next_values(values_df: DataFrame, min_pairs: int = 8) -> DataFrame:
    """Fit an AR(1) model to each series by least squares and forecast one step ahead.

    All series are fitted in one shuffle. Series with too few pairs or constant lagged values are omitted.
    """
    # Mean-centre the values to avoid losing precision when their variance is small relative to their magnitude.
    series_mean = F.avg("previous_value").over(Window.partitionBy("series_id"))
    lagged = F.col("previous_value") - F.col("centre")
    current = F.col("value") - F.col("centre")
    slope = F.regr_slope(current, lagged)
    forecast = F.max("centre") + (
        F.avg(current) + slope * (F.max_by(current, "date") - F.avg(lagged))
    )
    fitted_df = (
        pair_consecutive_values(values_df)
        .withColumn("centre", series_mean)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("pairs"),
            F.max("date").alias("last_date"),
            slope.alias("slope"),
            forecast.alias("forecast"),
            (F.min("previous_value") < F.max("previous_value")).alias("varies"),
        )
    )
    return fitted_df.filter((F.col("pairs") >= min_pairs) & F.col("varies")).drop(
        "varies"
    )
