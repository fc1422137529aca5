"""Boundary-case tests for data quality checks on stored observations."""

from __future__ import annotations

import math
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from seriesmill.models.forecast import forecast_next_values
from seriesmill.operators import quality
from seriesmill.sources.schemas import SERIES_VALUES
from tests.support.tables import create_df, collect_sorted_tuples


def daily(spark, **series: list):
    start_date = date(2020, 1, 1)
    rows = [
        (series_id, start_date + timedelta(offset), value)
        for series_id in series
        for offset, value in enumerate(series[series_id])
    ]
    return create_df(spark, SERIES_VALUES, rows)


@pytest.fixture
def lookalikes(spark):
    return daily(
        spark,
        A=[0.0, math.nan, None],
        B=[-0.0, math.nan, None],
        swapped=[0.0, None, math.nan],
        shorter=[0.0, math.nan],
        blank=[None],
        also_blank=[None],
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_profile_counts_distinct_finite_values(spark, partitions):
    values_df = daily(
        spark,
        A=[2.0, 0.0, -1.0, -0.0, 2.0, math.nan, math.inf, None],
        blank=[None, -math.inf],
    )
    assert collect_sorted_tuples(
        quality.profile_series(values_df.repartition(partitions))
    ) == [
        ("A", 8, 3, date(2020, 1, 1), date(2020, 1, 8), 3, -1.0, 2.0, 2.0),
        ("blank", 2, 2, date(2020, 1, 1), date(2020, 1, 2), 0, None, None, None),
    ]


def test_profile_includes_null_keys_and_duplicate_rows(spark):
    day = date(2020, 1, 1)
    rows = [
        (None, day, 1.0),
        (None, day, 1.0),
        ("", None, 2.0),
        ("A", None, 3.0),
        ("A", day, 4.0),
    ]
    assert collect_sorted_tuples(
        quality.profile_series(create_df(spark, SERIES_VALUES, rows))
    ) == [
        (None, 2, 0, day, day, 1, 1.0, 1.0, 1.0),
        ("", 1, 0, None, None, 1, 2.0, 2.0, None),
        ("A", 2, 0, day, day, 2, 3.0, 4.0, 4.0),
    ]


def test_empty_store_has_no_profiles(spark):
    profiles_df = quality.profile_series(daily(spark))
    assert profiles_df.isEmpty() and ("distinct_values", "bigint") in profiles_df.dtypes


def test_duplicates_require_identical_dates_and_values(lookalikes):
    assert collect_sorted_tuples(quality.duplicates(lookalikes)) == [
        ("A", "A", 2),
        ("B", "A", 2),
    ]


def test_fingerprint_collisions_do_not_produce_false_duplicates(
    lookalikes, monkeypatch
):
    original_fingerprint = quality._fingerprint
    monkeypatch.setattr(
        quality,
        "_fingerprint",
        lambda seed: original_fingerprint(seed) if seed else F.count("*"),
    )
    assert collect_sorted_tuples(quality.duplicates(lookalikes)) == [
        ("A", "A", 2),
        ("B", "A", 2),
    ]


def test_flags_both_rise_and_fall_of_spike_as_outliers(spark):
    baseline = [1.0, 2.0, 3.0, None, 4.0, math.inf, 5.0, 6.0, 7.0]
    values_df = daily(
        spark,
        spike=[*baseline, 70.0, 8.0],
        exactly_twenty=[*baseline, 27.0, 28.0],
        too_short=[*baseline, 70.0],
        flat=[1.0] * 9 + [70.0],
    )
    outliers = collect_sorted_tuples(
        quality.detect_outliers(values_df),
        "series_id",
        "value",
        "previous_value",
        "typical_jump",
    )
    assert outliers == [("spike", 8.0, 70.0, 1.0), ("spike", 70.0, 7.0, 1.0)]


def test_forecast_is_numerically_stable_for_large_values_with_low_variance(spark):
    observations = [1e6 + offset / 1000 for offset in (3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5)]
    lagged = [*map(Fraction, observations[:-1])]
    targets = [*map(Fraction, observations[1:])]
    lagged_mean = sum(lagged) / 10
    target_mean = sum(targets) / 10
    deviations = [value - lagged_mean for value in lagged]
    slope = sum(d * value for d, value in zip(deviations, targets)) / sum(
        d * d for d in deviations
    )
    forecast = target_mean + slope * (targets[-1] - lagged_mean)

    values_df = daily(
        spark, level=observations, constant=[0.1] * 10 + [5.0], short=observations[:8]
    )
    assert collect_sorted_tuples(
        forecast_next_values(values_df), "series_id", "pairs", "slope", "forecast"
    ) == [
        (
            "level",
            10,
            pytest.approx(float(slope), abs=1e-10, rel=0),
            pytest.approx(float(forecast), abs=2e-10, rel=0),
        )
    ]
