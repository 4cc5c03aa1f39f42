"""Tests for stateful streaming jobs keyed by sensor, record or topic, including crash recovery."""

import math
import random
import time
from functools import partial
from itertools import pairwise

import pytest

from airwarden import schemas
from airwarden.streaming import feed, heat_alarms, intake, sensors, silences
from tests.builders import StreamingJobHarness, at, reading_json, readings, table
from tests.comparison import assert_rows_equal

ALERT_SCHEMA = "topic string, code string, window_start timestamp_ntz"

# Synthetic skewed clocks, in seconds since 2024-01-01: one reset to the Unix epoch, one in 2036.
CLOCK_AT_ZERO = -1_704_067_200
CLOCK_FAR_AHEAD = 380_000_000

HYSTERESIS_WITH_10S_LATENESS = heat_alarms.Hysteresis(lateness_s=10)

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def alerts(spark, topic, code, window_starts):
    return table(
        spark, ALERT_SCHEMA, [(topic, code, at(start)) for start in window_starts]
    )


def create_heartbeats_df(spark, times_by_sensor):
    rows = [
        (sensor_id, t, None, None)
        for sensor_id, times in times_by_sensor.items()
        for t in times
    ]
    return readings(spark, rows)


def test_landing_writes_raw_bytes_exactly_once_after_crash(spark, rig):
    input_rows = [
        (2, 9, at(0), b"\x00key", b"\xff{", None, "t"),
        (2, 11, at(1), None, None, None, "t"),
    ]
    landing_table = intake.landing_table(spark, rig.output)
    start_job = partial(
        intake.start_landing, rig.stream(schemas.RECORD_SCHEMA), landing_table
    )
    for row in input_rows:
        rig.run(start_job, table(spark, schemas.RECORD_SCHEMA, [row]))
        rig.forget_last_commit()
    assert_rows_equal(
        landing_table.read(),
        [(*row, batch_id) for batch_id, row in enumerate(input_rows)],
    )


def test_deduplicates_retries_after_restart(spark, rig):
    payload = reading_json(1, at(0), 30, 50).encode()

    def create_records_df(*messages):
        return table(
            spark,
            schemas.RECORD_SCHEMA,
            [(0, 0, at(0), *message) for message in messages],
        )

    deduplicated_table = intake.unique_readings_table(spark, rig.output)
    start_job = partial(
        intake.start_deduplication,
        rig.stream(schemas.RECORD_SCHEMA),
        deduplicated_table,
    )
    retried_messages = [(b"a", payload), (b"b", None), (None, payload)]
    rig.run(start_job, create_records_df(*retried_messages, (b"a", payload)))
    rig.forget_last_commit()
    rig.run(
        start_job,
        create_records_df(*retried_messages, (b"a", payload + b" "), (b"b", b"")),
    )
    expected = [("a", 1), ("b", None), (None, 1)] * 2
    assert_rows_equal(
        deduplicated_table.read().select("record_key", "sensor_id"), expected
    )


def test_notification_cooldown_persists_across_restart(spark, rig):
    start_job = partial(feed.start_notifications, rig.stream(ALERT_SCHEMA), rig.output)
    rig.run(
        start_job,
        alerts(spark, "t", "104", [30, 0, 30, None]),
        alerts(spark, "t", None, [0]),
    )
    rig.run(
        start_job,
        alerts(spark, "t", "104", [30, 299, 300, 900]),
        alerts(spark, "t", "103", [60]),
    )
    expected = [
        ("104", at(0), 0),
        ("104", at(300), 2),
        ("104", at(900), 0),
        ("103", at(60), 0),
    ]
    assert_rows_equal(rig.read(feed.NOTIFICATION_SCHEMA).drop("topic"), expected)


def test_clock_skew_does_not_suppress_other_notifications(spark, rig):
    start_job = partial(feed.start_notifications, rig.stream(ALERT_SCHEMA), rig.output)
    rig.run(start_job, alerts(spark, "a", "104", [CLOCK_FAR_AHEAD, CLOCK_AT_ZERO]))
    rig.run(
        start_job, alerts(spark, "a", "104", [0]), alerts(spark, "b", "104", [0, 30])
    )
    rig.run(start_job, alerts(spark, "b", "104", [CLOCK_AT_ZERO - 30, 0, 600]))
    starts_by_topic = {
        "a": [CLOCK_AT_ZERO, 0, CLOCK_FAR_AHEAD],
        "b": [CLOCK_AT_ZERO - 30, 0, 600],
    }
    expected = [
        (topic, at(start))
        for topic, starts in starts_by_topic.items()
        for start in starts
    ]
    assert_rows_equal(
        rig.read(feed.NOTIFICATION_SCHEMA).select("topic", "window_start"), expected
    )


def test_notification_cooldown_handles_out_of_order_alerts(spark, rig):
    rng, notified = random.Random(5), []
    start_job = partial(feed.start_notifications, rig.stream(ALERT_SCHEMA), rig.output)
    for _ in range(4):
        batch = rng.choices(range(0, 30_000, 100), k=60)
        rig.run(start_job, alerts(spark, "t", "104", batch * 3))
        for seconds in sorted(batch):
            if all(abs(seconds - other) >= 300 for other in notified):
                notified.append(seconds)
    assert_rows_equal(
        rig.read(feed.NOTIFICATION_SCHEMA).select("window_start"),
        [[at(s)] for s in notified],
    )


def test_compound_alerts_tolerate_clock_skew_and_deduplicate_before_state_store(
    spark, rig
):
    start_job = partial(
        feed.start_compound_alerts, rig.stream(ALERT_SCHEMA), rig.output
    )
    rig.run(start_job, alerts(spark, "a.temperature_alerts", "104", [CLOCK_FAR_AHEAD]))
    rig.run(start_job, alerts(spark, "b.temperature_alerts", "104", [CLOCK_AT_ZERO, 0]))
    query = rig.run(
        start_job, alerts(spark, "b.humidity_alerts", "101", [CLOCK_AT_ZERO, 0] * 2000)
    )
    expected = [
        ("b", at(start), "104", at(start), "101") for start in (CLOCK_AT_ZERO, 0)
    ]
    assert_rows_equal(rig.read(feed.COMPOUND_ALERT_SCHEMA), expected)
    join_operator, *dedup_operators = query.lastProgress.stateOperators
    assert join_operator.operatorName == "symmetricHashJoin"
    assert [op.customMetrics["numDroppedDuplicateRows"] for op in dedup_operators] == [
        0,
        0,
    ]


def test_compound_alert_state_expires_by_processing_time(spark, rig):
    start_job = partial(
        feed.start_compound_alerts,
        rig.stream(ALERT_SCHEMA),
        rig.output,
        forget_after_s=1,
    )

    def create_alert_pair(site):
        return [
            alerts(spark, f"{site}.{topic}", "1", [0]) for topic in feed.ALERT_TOPICS
        ]

    rig.run(start_job, *create_alert_pair("a"))
    time.sleep(2)
    rig.run(start_job, *create_alert_pair("b"))
    rig.run(start_job, alerts(spark, "a.humidity_alerts", "1", [30]))
    joined_df = rig.read(feed.COMPOUND_ALERT_SCHEMA).select("site", "h_start")
    assert_rows_equal(joined_df, [("a", at(0)), ("b", at(0))])


@pytest.mark.parametrize("provider", [None, HDFS_STATE_STORE_PROVIDER])
def test_compound_alerts_join_exactly_once_across_restart(spark, tmp_path, provider):
    harness = StreamingJobHarness(spark.newSession(), tmp_path)
    if provider:
        harness.spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    start_job = partial(
        feed.start_compound_alerts, harness.stream(ALERT_SCHEMA), harness.output
    )
    heat_alerts_df = alerts(spark, "a.b.temperature_alerts", "104", [0, 0])
    harness.run(
        start_job,
        heat_alerts_df,
        alerts(spark, "elsewhere.humidity_alerts", "101", [0]),
    )
    harness.run(
        start_job,
        heat_alerts_df,
        alerts(spark, "a.b.humidity_alerts", "101", [-60, -59.5, 59, 59, 60]),
    )
    expected = [("a.b", at(0), "104", at(start), "101") for start in (-59.5, 59)]
    assert_rows_equal(harness.read(feed.COMPOUND_ALERT_SCHEMA), expected)


def test_stale_and_invalid_values_do_not_overwrite_latest_readings(spark, rig):
    latest_table = sensors.latest_readings_table(spark, rig.output)
    start_job = partial(sensors.start_latest_readings, rig.stream(), latest_table)
    rig.run(
        start_job,
        readings(spark, [(1, 10, 30, 50), (1, 20, 31, None), (2, 5, math.inf, None)]),
    )
    rig.run(
        start_job,
        readings(spark, [(1, 15, 99, 55), (1, 20, 32, None), (1, 30, math.nan, None)]),
    )
    expected = [
        (1, at(30), 32.0, at(20), 55.0, at(15)),
        (2, at(5), None, None, None, None),
    ]
    assert_rows_equal(latest_table.read(), expected)


def test_single_sensor_batch_does_not_rewrite_entire_table(spark, rig):
    latest_table = sensors.latest_readings_table(spark, rig.output, compact_after=3)
    start_job = partial(sensors.start_latest_readings, rig.stream(), latest_table)
    rig.run(
        start_job, readings(spark, [(sensor_id, 0, 30, 50) for sensor_id in range(500)])
    )
    for sensor_id in (1, 2, 3):
        rig.run(
            start_job,
            readings(spark, [(sensor_id, 9, 31, 50), (sensor_id, 10, 32, 50)]),
        )
        rig.forget_last_commit()
        assert latest_table.changes.read_batch(sensor_id).count() == 1
    assert_rows_equal(
        latest_table.read().groupBy("temperature").count(), [(30.0, 497), (32.0, 3)]
    )
    assert latest_table.copies.batch_numbers() == [2]
    assert latest_table.unused_folders() == [
        latest_table.changes.folder_of(i) for i in range(3)
    ]


def test_sensor_run_continues_when_gap_equals_limit(spark, rig):
    start_job = partial(sensors.start_sensor_runs, rig.stream(), rig.output)
    rig.run(start_job, create_heartbeats_df(spark, {1: [0, 60]}))
    rig.run(start_job, create_heartbeats_df(spark, {1: [120, 181], 2: [182], 3: [251]}))
    closed_runs_df = rig.read(sensors.SENSOR_RUN_SCHEMA).drop("t_avg", "h_avg")
    assert_rows_equal(
        closed_runs_df, [(1, at(0), at(120), 3), (1, at(181), at(181), 1)]
    )


def test_silence_is_reported_immediately_and_updated_by_late_readings(spark, rig):
    silence_table = silences.silence_table(spark, rig.output)
    start_job = partial(silences.start_silence_watch, rig.stream(), silence_table)
    rig.run(start_job, create_heartbeats_df(spark, {1: [0], 2: [1], 3: [1801]}))
    assert_rows_equal(silences.read_silences(silence_table), [(1, at(0), None)])
    rig.run(start_job, create_heartbeats_df(spark, {1: [900, 2000], 2: [2000]}))
    assert_rows_equal(silences.read_silences(silence_table), [(2, at(1), at(2000))])


def test_silences_are_independent_of_batch_boundaries(spark, rig):
    rng = random.Random(3)
    times_by_sensor = {
        sensor_id: sorted(rng.sample(range(0, 200_000, 600), 90))
        for sensor_id in range(3)
    }
    silence_table = silences.silence_table(spark, rig.output)
    start_job = partial(silences.start_silence_watch, rig.stream(), silence_table)
    for batch_id in range(4):
        batch = {
            key: [t for t in times if t // 50_000 == batch_id]
            for key, times in times_by_sensor.items()
        }
        rig.run(start_job, create_heartbeats_df(spark, batch))
    max_event_time = max(map(max, times_by_sensor.values()))
    expected = [
        (sensor_id, at(last_seen), at(resumed_at))
        for sensor_id, times in times_by_sensor.items()
        for last_seen, resumed_at in pairwise([*times, None])
        if (resumed_at or max_event_time) - last_seen > 1800
    ]
    assert_rows_equal(silences.read_silences(silence_table), expected)


def compute_reference_alarms(rows):
    max_temperatures = {}
    for sensor_id, seconds, temperature, _ in sorted(rows):
        max_temperatures[sensor_id, seconds] = temperature
    cleared_alarms, active_alarms = [], {}
    for (sensor_id, seconds), temperature in max_temperatures.items():
        if sensor_id in active_alarms and temperature < 38:
            cleared_alarms.append((sensor_id, seconds, active_alarms.pop(sensor_id)))
        elif sensor_id in active_alarms or temperature > 40:
            active_alarms.setdefault(sensor_id, {})[seconds] = temperature
    return [
        (sensor_id, at(min(points)), at(cleared_at), len(points), max(points.values()))
        for sensor_id, cleared_at, points in cleared_alarms
        + [(s, None, p) for s, p in active_alarms.items()]
    ]


@pytest.mark.usefixtures("either_join")
def test_heat_alarms_are_independent_of_batching_and_order_within_allowed_lateness(
    spark, rig
):
    rng = random.Random(4)
    temperatures = [37.0, 38.0, 39.0, 39.0, 40.0, 40.5, 44.0]
    rows = [
        (rng.randrange(3), rng.randrange(-90, 90), rng.choice(temperatures), 50)
        for _ in range(400)
    ]
    batch_ids = [(seconds + rng.randint(0, 10)) // 60 for _, seconds, _, _ in rows]
    alarm_table = heat_alarms.heat_alarm_table(spark, rig.output)
    start_job = partial(
        heat_alarms.start_heat_alarms,
        rig.stream(),
        alarm_table,
        limits=HYSTERESIS_WITH_10S_LATENESS,
    )
    for batch_id in sorted(set(batch_ids)):
        rig.run(
            start_job,
            readings(spark, [row for row, i in zip(rows, batch_ids) if i == batch_id]),
        )
        rig.forget_last_commit()
    assert_rows_equal(
        heat_alarms.read_heat_alarms(alarm_table), compute_reference_alarms(rows)
    )


def test_readings_beyond_per_sensor_allowed_lateness_do_not_change_alarms(spark, rig):
    alarm_table = heat_alarms.heat_alarm_table(spark, rig.output)
    start_job = partial(
        heat_alarms.start_heat_alarms,
        rig.stream(),
        alarm_table,
        limits=HYSTERESIS_WITH_10S_LATENESS,
    )
    rig.run(start_job, readings(spark, [(1, 0, 41, 50), (1, 100, 39, 50)]))
    rig.run(
        start_job, readings(spark, [(1, 0, 99, 50), (1, 89, 20, 50), (2, 0, 45, 50)])
    )
    expected = [(1, at(0), None, 2, 41.0), (2, at(0), None, 1, 45.0)]
    assert_rows_equal(heat_alarms.read_heat_alarms(alarm_table), expected)
    rig.run(start_job, readings(spark, [(2, 1, 45, 50)]))
    expected_late_rows = [(1, at(0), 99.0, 1), (1, at(89), 20.0, 1)]
    assert_rows_equal(heat_alarms.read_late_points(alarm_table), expected_late_rows)


@pytest.mark.parametrize("wrong_time", [7200, CLOCK_FAR_AHEAD, CLOCK_AT_ZERO])
def test_clock_skew_on_shared_sensor_id_does_not_suppress_heat_alarms(
    spark, rig, wrong_time
):
    alarm_table = heat_alarms.heat_alarm_table(spark, rig.output)
    start_job = partial(heat_alarms.start_heat_alarms, rig.stream(), alarm_table)
    rig.run(
        start_job,
        table(
            spark,
            schemas.ARCHIVED_READING_SCHEMA,
            [(1000, at(wrong_time), 39, 50, at(0))],
        ),
    )
    query = rig.run(
        start_job, readings(spark, [(1000, 10, 45, 50), (1000, 20, 46, 50)])
    )
    alarms_df = heat_alarms.read_heat_alarms(alarm_table).select(
        "raised_at", "cleared_at", "peak"
    )
    assert_rows_equal(alarms_df, [(at(10), None, 46.0)])
    assert heat_alarms.read_late_points(alarm_table).isEmpty()
    # Spark adds to numInputRows on every scan of a micro-batch, so this checks for a single scan.
    assert query.lastProgress.numInputRows == 2
