"""Tests for batch sliding-window aggregations and the underlying timestamp functions."""

import math
from collections import defaultdict
from datetime import datetime
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airwarden.functions import times
from airwarden.operators.windows import WindowConfig, window_means
from tests.builders import at, readings, table
from tests.comparison import assert_rows_equal


def test_window_end_is_exclusive_and_means_ignore_nulls_per_column(spark):
    rows = [
        (1, 0, 20, 30),
        (None, 29.999999, 24, None),
        (1, 30, None, None),
        (1, None, 99, 99),
    ]
    expected = [
        (at(-30), at(30), 2, 22.0, 30.0),
        (at(0), at(60), 3, 22.0, 30.0),
        (at(30), at(90), 1, None, None),
    ]
    assert_rows_equal(window_means(readings(spark, rows)), expected)


def test_non_finite_values_propagate_to_mean(spark):
    rows = [
        (1, 0, math.nan, math.inf),
        (1, 1, 20, 20),
        (2, 0, math.inf, 1),
        (2, 1, -math.inf, 3),
    ]
    means_df = window_means(readings(spark, rows), ["sensor_id"], WindowConfig(60, 60))
    expected = [(1, math.nan, math.inf), (2, math.nan, 2.0)]
    assert_rows_equal(means_df.select("sensor_id", "t_avg", "h_avg"), expected)


@given(
    st.lists(st.tuples(st.integers(-400, 400), st.integers(15, 85)), min_size=30),
    st.sampled_from(
        [WindowConfig(60, 30), WindowConfig(50, 20), WindowConfig(300, 60)]
    ),
)
def test_reading_is_included_in_every_overlapping_window(spark, points, window_config):
    values_by_window = defaultdict(list)
    for start in range(-900, 900, window_config.slide_s):
        for second, value in points:
            if start <= second < start + window_config.length_s:
                values_by_window[start].append(value)
    readings_df = readings(
        spark, [(1, second, value, None) for second, value in points]
    )
    means_df = window_means(readings_df, windowing=window_config).select(
        "window_start", "n_readings", "t_avg"
    )
    assert_rows_equal(
        means_df,
        [
            (at(start), len(values), fmean(values))
            for start, values in values_by_window.items()
        ],
    )


@pytest.mark.parametrize("spans", [(60, 0), (30, 60), (60, 30, -1)])
def test_window_config_rejects_invalid_durations(spans):
    with pytest.raises(ValueError):
        WindowConfig(*spans)


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    time_col = col("time")
    actual_df = table(spark, "time timestamp_ntz", [[timestamp]]).select(
        times.epoch_micros(time_col),
        times.millis_between(times.utc_literal(datetime(1970, 1, 1)), time_col),
        times.period_number("time", times.DAY),
        times.floor_time(time_col, times.HOUR),
        times.format_timestamp(time_col),
        times.from_instant(times.to_instant(time_col)),
    )
    assert_rows_equal(
        actual_df,
        [(-1, -1, -1, datetime(1969, 12, 31, 23), "1969-12-31 23:59:59", timestamp)],
    )
