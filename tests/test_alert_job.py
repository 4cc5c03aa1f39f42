"""End-to-end tests for the streaming alert job and its variants."""

from functools import partial

import pytest

from airwarden import schemas
from airwarden.operators.rules import default_rules
from airwarden.operators.wire import decode_alerts, header
from airwarden.sources.topics import FileTopics
from airwarden.streaming import alerts
from airwarden.streaming.feed import FEED_ALERT_SCHEMA, start_alert_feed
from airwarden.streaming.live_rules import RuleFolder, start_reloading_alert_job
from airwarden.streaming.runs import StreamRun, drain, running, await_termination
from tests.builders import RULE_HEADER, at, reading_records, readings, records, table
from tests.comparison import assert_rows_equal

READINGS = [
    (1001, 0, 20, 30),
    (1002, 29, 24, 34),
    (1001, 30, 46, 56),
    (1001, 60, 44, 84),
    (1002, 90, None, 36),
    (1001, 300, 50, 50),
]

# No alerts are expected for the last reading's two windows, which are still open, or for the
# window starting at 0, whose averages fall exactly on two rule thresholds.
EXPECTED_ALERTS = [
    ("humidity_alerts", at(-30), 22.0, 32.0, "101"),
    ("temperature_alerts", at(-30), 22.0, 32.0, "103"),
    ("humidity_alerts", at(30), 45.0, 70.0, "102"),
    ("temperature_alerts", at(30), 45.0, 70.0, "104"),
    ("temperature_alerts", at(60), 44.0, 60.0, "104"),
    ("humidity_alerts", at(90), None, 36.0, "101"),
]


def make_alert_job(rig, rules=None, max_files=None):
    source = FileTopics(rig.inbox, max_files)
    sink = FileTopics(rig.output)
    return partial(alerts.start_alert_job, rig.spark, source, sink, rules=rules)


def published(rig, *columns):
    selected_columns = columns or ("topic", "window_start", "t_avg", "h_avg", "code")
    return decode_alerts(FileTopics(rig.output).read(rig.spark)).select(
        *selected_columns
    )


def hot(*event_times):
    return [(1, seconds, 50, 50) for seconds in event_times]


def make_heat_rule_csv(message):
    return f"{RULE_HEADER}\n1,,,40,300,104,{message}\n"


def test_publishes_closed_windows_and_skips_malformed_payloads(spark, rig):
    # Deliberately corrupted payloads.
    malformed_df = records(
        spark, [None, b"\xff", '{"temperature": 99', '{"temperature": 99}']
    )
    rig.run(make_alert_job(rig), reading_records(spark, READINGS), malformed_df)
    assert_rows_equal(published(rig), EXPECTED_ALERTS)
    assert (
        published(rig, "*")
        .filter("record_key IS NOT NULL OR emitted_at IS NULL")
        .isEmpty()
    )


def test_publishes_alerts_exactly_once_across_restarts_and_crashes(spark, rig):
    rig.run(make_alert_job(rig), reading_records(spark, READINGS[:4]))
    assert_rows_equal(published(rig), EXPECTED_ALERTS[:2])
    resumed_query = rig.run(make_alert_job(rig), reading_records(spark, READINGS[4:]))
    assert sum(batch.numInputRows for batch in resumed_query.recentProgress) == 2
    rig.run(make_alert_job(rig))
    rig.forget_last_commit()
    rig.run(make_alert_job(rig))
    assert_rows_equal(published(rig), EXPECTED_ALERTS)


def test_max_files_changes_batch_sizes_but_not_alerts(spark, rig):
    input_dfs = [
        reading_records(spark, READINGS[start : start + 2]) for start in (0, 2, 4)
    ]
    query = rig.run(make_alert_job(rig, max_files=1), *input_dfs)
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 2, 2, 0]
    assert_rows_equal(published(rig), EXPECTED_ALERTS)


def test_updated_rules_apply_to_open_windows_after_restart(spark, rig, tmp_path):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(make_heat_rule_csv("old"))
    rig.run(make_alert_job(rig, str(rules_path)), reading_records(spark, hot(0, 40)))
    rules_path.write_text(make_heat_rule_csv("new"))
    rig.run(
        make_alert_job(rig, str(rules_path)),
        reading_records(spark, [(1, 50, 80, 50), *hot(70)]),
    )
    expected = [(at(-30), 50.0, "old"), (at(0), 60.0, "new")]
    assert_rows_equal(published(rig, "window_start", "t_avg", "message"), expected)


def test_run_with_empty_rules_preserves_window_state(spark, rig):
    rig.run(
        make_alert_job(rig, table(spark, schemas.RULE_SCHEMA, [])),
        reading_records(spark, READINGS[:4]),
    )
    rig.run(make_alert_job(rig), reading_records(spark, READINGS[4:]))
    assert_rows_equal(published(rig), EXPECTED_ALERTS[2:])


def test_clock_skew_limit_drops_future_timestamps(spark, rig):
    start_job = partial(
        make_alert_job(rig), options=alerts.AlertOptions(max_ahead_s=600)
    )
    rig.run(start_job, reading_records(spark, hot(10**8)))
    rig.run(start_job, reading_records(spark, READINGS))
    assert_rows_equal(published(rig), EXPECTED_ALERTS)


def test_feed_started_before_first_alert_receives_all_alerts(spark, rig, tmp_path):
    alert_query = make_alert_job(rig)(StreamRun(str(rig.checkpoint)))
    with running(alert_query):
        drain(alert_query)
        feed_dir = str(tmp_path / "feed")
        feed_run = StreamRun(str(tmp_path / "feed-checkpoint"))
        feed_query = start_alert_feed(spark, FileTopics(rig.output), feed_dir, feed_run)
        with running(feed_query):
            rig.send(reading_records(spark, READINGS))
            drain(alert_query)
            drain(feed_query)
    feed_df = spark.read.schema(FEED_ALERT_SCHEMA).parquet(feed_dir)
    assert_rows_equal(
        feed_df.select("topic", "window_start", "t_avg", "h_avg", "code"),
        EXPECTED_ALERTS,
    )


def test_running_job_loads_valid_rule_files_and_ignores_invalid_ones(
    spark, rig, tmp_path
):
    rules_dir = tmp_path / "rules"
    rules_dir.mkdir()
    source_and_sink = FileTopics(rig.inbox), FileTopics(rig.output)
    start_job = partial(
        start_reloading_alert_job, spark, *source_and_sink, rule_folder=str(rules_dir)
    )
    revisions = [
        ("1.csv", "a,b", [0, 40]),
        ("2 b.csv", "second", [70]),
        ("3.csv", "c,d", [100]),
    ]
    query = start_job(StreamRun(str(rig.checkpoint)))
    with running(query):
        for filename, message, event_times in revisions:
            (rules_dir / filename).write_text(make_heat_rule_csv(message))
            rig.send(reading_records(spark, hot(*event_times)))
            drain(query)
    rig.forget_last_commit()
    rig.run(start_job)
    expected = [(at(-30), "It's too hot"), (at(0), "second"), (at(30), "second")]
    assert_rows_equal(published(rig, "window_start", "message"), expected)


def test_running_job_reloads_overwritten_rule_file(spark, rig, tmp_path, caplog):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(make_heat_rule_csv("one"))
    source_and_sink = FileTopics(rig.inbox), FileTopics(rig.output)
    query = start_reloading_alert_job(
        spark, *source_and_sink, StreamRun(str(rig.checkpoint)), str(rules_path)
    )
    with running(query):
        for message, event_times in [
            ("one", [0, 40]),
            ("two", [70]),
            ("a,b", [100]),
            ("six", [130]),
        ]:
            rules_path.write_text(make_heat_rule_csv(message))
            rig.send(reading_records(spark, hot(*event_times)))
            drain(query)
    expected = [(at(-30), "one"), (at(0), "two"), (at(30), "two"), (at(60), "six")]
    assert_rows_equal(published(rig, "window_start", "message"), expected)
    assert caplog.text.count("rules.csv, which has 1 bad line(s)") == 1


def test_deleting_latest_rule_file_restores_previous_rules(spark, tmp_path):
    for name in ("old", "young"):
        (tmp_path / f"{name}.csv").write_text(make_heat_rule_csv(name))
    rule_folder = RuleFolder(spark, str(tmp_path))
    assert rule_folder.rules.first().message == "young"
    (tmp_path / "young.csv").unlink()
    rule_folder.refresh()
    assert rule_folder.rules.first().message == "old"


def test_sustained_alert_fires_once_on_fourth_consecutive_window_across_restart(
    spark, rig
):
    start_job = partial(
        alerts.start_sustained_alerts, rig.stream(), default_rules(spark), rig.output
    )
    rig.run(start_job, readings(spark, hot(0, 30, 300, 330, 345)))
    assert rig.read(alerts.SUSTAINED_ALERT_SCHEMA).isEmpty()
    rig.run(start_job, readings(spark, hot(360, 390, 420, 900)))
    assert_rows_equal(
        rig.read(alerts.SUSTAINED_ALERT_SCHEMA), [("104", at(360), 50.0, 50.0)]
    )


def test_sensor_alerts_use_per_sensor_averages(spark, rig):
    sink = FileTopics(rig.output)
    start_job = partial(
        alerts.start_sensor_alerts, rig.stream(), default_rules(spark), sink
    )
    rows = [(1, 0, 42, 50), (2, 0, 32, 50), (2, 40, 32, 50), (None, 900, 99, 99)]
    rig.run(start_job, readings(spark, rows))
    actual_df = published(rig, header("sensor_id"), "window_start", "code")
    assert_rows_equal(actual_df, [("1", at(-30), "104")])


@pytest.mark.usefixtures("either_join")
def test_sensor_without_building_does_not_advance_watermark(spark, rig):
    sensors_df = table(spark, schemas.SENSOR_SCHEMA, [(1, 7), (2, 7), (3, None)])
    rules_df = default_rules(spark)
    start_job = partial(
        alerts.start_building_alerts, rig.stream(), sensors_df, rules_df, rig.output
    )
    rows = [
        (1, 0, 50, 50),
        (2, 0, 32, None),
        (2, 40, 50, 50),
        (3, 900, 99, 99),
        (4, 900, 9, 9),
    ]
    rig.run(start_job, readings(spark, rows))
    assert_rows_equal(
        rig.read(alerts.BUILDING_ALERT_SCHEMA), [(7, at(-30), "104", 2, 41.0, 50.0)]
    )


@pytest.mark.usefixtures("small_tasks")
def test_backlog_increases_state_partitions_and_restart_restores_state(spark, rig):
    sensor_ids = range(spark.sparkContext.defaultParallelism + 9)
    sensors_df = table(spark, schemas.SENSOR_SCHEMA, [(n, n) for n in sensor_ids])
    rules_df = default_rules(spark)
    start_job = partial(
        alerts.start_building_alerts, rig.stream(), sensors_df, rules_df, rig.output
    )
    rows = [(n, seconds, 50, 50) for n in sensor_ids for seconds in (0, 1)]
    rig.send(readings(spark, rows))
    query = start_job(StreamRun(str(rig.checkpoint), catch_up=True, backlog=len(rows)))
    await_termination(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == len(sensor_ids)
    rig.run(start_job, readings(spark, [(0, 900, 35, 50)]))
    expected = [
        (n, at(seconds), "104", 2, 50.0, 50.0)
        for n in sensor_ids
        for seconds in (-30, 0)
    ]
    assert_rows_equal(rig.read(alerts.BUILDING_ALERT_SCHEMA), expected)
