"""Tests for streaming window means: late data, clock skew and window updates."""

from functools import partial
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from airwarden import schemas
from airwarden.streaming import means
from airwarden.streaming.replay import replaying
from tests.builders import at, readings, table
from tests.comparison import assert_rows_equal


def test_late_readings_are_included_until_window_is_emitted(spark, rig):
    batches = [[5, 35], [70], [20], [21, 45], [200], [201], [1, 2, None], [400]]
    rows = [
        (batch_id, at(time), time)
        for batch_id, times in enumerate(batches)
        for time in times
    ]
    input_df = table(
        spark, "no int, ts timestamp_ntz, temperature double, humidity double", rows
    )
    with replaying(input_df, col("no")) as replay:
        start_job = partial(means.start_final_means, replay.stream(), rig.output)
        replay.as_batches(start_job, str(rig.checkpoint))
    windows = {
        -30: [5, 20],
        0: [5, 20, 35],
        30: [35, 45, 70],
        60: [70],
        150: [200, 201],
    }
    expected = [
        (at(s), len(times), fmean(times))
        for s, times in {**windows, 180: windows[150]}.items()
    ]
    assert_rows_equal(
        rig.read(means.WINDOW_MEAN_SCHEMA).select(
            "window_start", "n_readings", "t_avg"
        ),
        expected,
    )


def test_closed_windows_are_evicted_from_state(spark, rig):
    readings_df = readings(
        spark, [(1, seconds, 30, 50) for seconds in range(20, 3000, 30)]
    )
    query = rig.run(
        partial(means.start_final_means, rig.stream(), rig.output), readings_df
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    ("job", "starts"),
    [
        (means.start_final_means, [-30, 0]),
        (means.start_guarded_means, [-30, 0, 90, 120]),
    ],
)
def test_future_timestamp_advances_watermark_unless_guarded(spark, rig, job, starts):
    future_reading_df = table(
        spark, schemas.ARCHIVED_READING_SCHEMA, [(2, at(10**8), 9, 9, at(0))]
    )
    start_job = partial(job, rig.stream(), rig.output)
    rig.run(start_job, readings(spark, [(1, 0, 30, 50)]), future_reading_df)
    rig.run(start_job, readings(spark, [(1, 120, 30, 50), (1, 300, 30, 50)]))
    assert_rows_equal(
        rig.read(means.WINDOW_MEAN_SCHEMA).select("window_start"),
        [[at(s)] for s in starts],
    )


def test_rejected_readings_are_quarantined_with_reason(spark, rig):
    rows = [
        (sensor_id, at(time), 9, 9, at(0))
        for sensor_id, time in enumerate([10, 10.000001, None, -(10**8)])
    ]
    start_job = partial(means.start_clock_quarantine, rig.stream(), rig.output)
    rig.run(start_job, table(spark, schemas.ARCHIVED_READING_SCHEMA, rows))
    rejected_df = rig.read(means.REJECTED_READING_SCHEMA).select("sensor_id", "reason")
    assert_rows_equal(rejected_df, [(1, "clock_ahead"), (2, "no_time")])


def test_late_reading_updates_windows_exactly_once_on_batch_replay(spark, rig):
    stream_df = rig.stream().withColumnRenamed("received_at", "appended_at")
    means_table = means.current_means_table(spark, rig.output)
    start_job = partial(means.start_current_means, stream_df, means_table)
    rig.run(start_job, readings(spark, [(1, 0, 30, 50), (1, 9000, 20, 50)]))
    rig.run(start_job, readings(spark, [(1, 40, 50, 50)]))
    rig.forget_last_commit()
    rig.run(start_job)
    expected = {
        -30: (1, 30.0),
        0: (2, 40.0),
        30: (1, 50.0),
        8970: (1, 20.0),
        9000: (1, 20.0),
    }
    actual_df = means_table.read().select("window_start", "n_readings", "t_avg")
    assert_rows_equal(
        actual_df, [(at(start), *values) for start, values in expected.items()]
    )


def test_starting_stream_does_not_modify_session_config(spark, rig):
    original_conf = spark.conf.getAll
    rig.run(partial(means.start_final_means, rig.stream(), rig.output))
    assert spark.conf.getAll == original_conf
