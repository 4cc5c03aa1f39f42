"""Queries that run each variant of the alert job over the tables in a data directory."""

from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airwarden.analytics.rule_tuning import explain_matches
from airwarden.functions.metrics import METRICS
from airwarden.functions.times import utc_literal
from airwarden.jobs import publishing, retirement
from airwarden.operators.revisions import get_latest_revisions
from airwarden.operators.rules import DEFAULT_ROUTES, default_rules, build_routed_alerts
from airwarden.operators.windows import window_means
from airwarden.operators.wire import decode_alerts, decode_readings, header
from airwarden.plans.delivery import (
    Workspace,
    catch_up_limit,
    readings_topic,
    replay_readings_in_halves,
)
from airwarden.sources import storage
from airwarden.sources.numbered_topics import NumberedTopics
from airwarden.sources.rule_files import extract_revision_id, write_rule_files
from airwarden.sources.tables import read_table, stream_table
from airwarden.sources.topics import FileTopics
from airwarden.streaming import alerts
from airwarden.streaming.feed import FEED_ALERT_SCHEMA, start_alert_feed
from airwarden.streaming.live_rules import start_reloading_alert_job
from airwarden.streaming.replay import Replay, replaying
from airwarden.streaming.runs import StreamRun, running, await_termination

# Default event time at which the job is stopped or its rules are changed.
DEFAULT_SPLIT_AT = datetime(2025, 3, 6, 4)

# The reading records table contains only readings, so no topic filter is needed.
_ALL_TOPICS_OPTIONS = alerts.AlertOptions(topics=())

_ALERT_COLUMNS = (
    "topic",
    "window_start",
    "window_end",
    "t_avg",
    "h_avg",
    "code",
    "message",
)


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that the built-in rules raise on the archive's one-minute windows."""
    means = window_means(read_table(spark, data_dir, "readings"))
    return build_routed_alerts(means, default_rules(spark)).select(*_ALERT_COLUMNS)


def temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all alerts for the temperature topic from reading records, including late data."""
    return _alerts_for_topic(spark, data_dir, "temperature_alerts")


def humidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all alerts for the humidity topic from reading records, including late data."""
    return _alerts_for_topic(spark, data_dir, "humidity_alerts")


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule match on the archive's windows, with the matching metric and topic."""
    means = window_means(read_table(spark, data_dir, "readings"))
    return explain_matches(means, read_table(spark, data_dir, "alert_rules"))


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish alerts for every window of the archive, and read them back."""
    sink = FileTopics(Workspace(spark, "backfill").output)
    readings = read_table(spark, data_dir, "readings")
    publishing.backfill_alerts(
        readings, read_table(spark, data_dir, "alert_rules"), sink
    )
    return _read_published_alerts(spark, sink)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job on the readings topic with the latest rule file and return its alerts."""
    workspace = Workspace(spark, "alerts")
    rule_file = workspace.path("rules.csv")
    storage.write_text(
        spark, rule_file, _collect_latest_revisions(spark, data_dir, 1)[0].csv_text
    )
    return _run_alert_job(workspace, data_dir, rule_file)


def stream_alerts_default_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job with the built-in rules instead of a rule file."""
    return _run_alert_job(Workspace(spark, "default-alerts"), data_dir, None)


def stream_alerts_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job on the readings topic's backlog with a record limit per micro-batch."""
    workspace = Workspace(spark, "catch-up")
    source = readings_topic(data_dir)
    sink = FileTopics(workspace.output)
    rules = read_table(spark, data_dir, "alert_rules")
    limit = catch_up_limit(spark, source)
    alerts.run_alert_job(
        spark, source, sink, workspace.catch_up(), rules, _ALL_TOPICS_OPTIONS, limit
    )
    return _read_published_alerts(spark, sink)


def flush_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the alert job, flush its open windows, and return them with their alerts."""
    workspace = Workspace(spark, "flush")
    source = readings_topic(data_dir)
    sink = NumberedTopics(workspace.output)
    rules = read_table(spark, data_dir, "alert_rules")
    await_termination(
        alerts.start_alert_job(
            spark, source, sink, workspace.catch_up(), rules, _ALL_TOPICS_OPTIONS
        )
    )
    flushed = retirement.flush_open_windows(workspace.checkpoint, rules, sink)
    published = _read_published_alerts(spark, sink).select(
        "topic", "window_start", "code", "message"
    )
    return flushed.join(published, "window_start", "left").select(*_ALERT_COLUMNS)


def stream_alerts_restart(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Stop the alert job at `split_at` and resume it, tagging each alert with its run number."""
    workspace = Workspace(spark, "restart")
    sink = FileTopics(workspace.output)
    rules = read_table(spark, data_dir, "alert_rules")
    with _replay_in_two_runs(spark, data_dir, split_at) as replay:
        start_job = partial(
            alerts.start_alert_job,
            spark,
            replay.as_topics(),
            sink,
            workspace.catch_up(),
        )
        for run_no in (1, 2):
            replay.deliver(run_no)
            await_termination(
                start_job(rules, _ALL_TOPICS_OPTIONS, headers={"run_no": run_no})
            )
    return _read_published_alerts(
        spark, sink, header("run_no").cast("int").alias("run_no")
    )


def stream_alerts_rule_change(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Stop the alert job at `split_at` and resume it with the latest rule file revision."""
    workspace = Workspace(spark, "rule-change")
    sink = FileTopics(workspace.output)
    rule_file = workspace.path("rules.csv")
    revisions = _collect_latest_revisions(spark, data_dir, 2)
    with _replay_in_two_runs(spark, data_dir, split_at) as replay:
        start_job = partial(
            alerts.start_alert_job,
            spark,
            replay.as_topics(),
            sink,
            workspace.catch_up(),
        )
        for run_no, revision in ((1, revisions[-1]), (2, revisions[0])):
            storage.write_text(spark, rule_file, revision.csv_text)
            replay.deliver(run_no)
            await_termination(
                start_job(
                    rule_file,
                    _ALL_TOPICS_OPTIONS,
                    headers={"revision_id": revision.revision_id},
                )
            )
    return _read_published_alerts(
        spark, sink, header("revision_id").cast("bigint").alias("revision_id")
    )


def stream_live_rule_reload(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Hot-reload the rules of a running alert job, tagging each alert with its rule revision.

    The job starts with the older half of the revisions in its rule directory. The newer half is
    written there when the readings reach `split_at`. Invalid revisions are never used.
    """
    workspace = Workspace(spark, "rule-reload")
    sink = FileTopics(workspace.output)
    rule_dir = workspace.path("rules")
    revisions = read_table(spark, data_dir, "rule_files")
    is_older = col("version") * 2 <= col("n_versions") + 1
    write_rule_files(revisions, rule_dir, keep=is_older)
    with _replay_in_two_runs(spark, data_dir, split_at) as replay:
        query = start_reloading_alert_job(
            spark,
            replay.as_topics(),
            sink,
            StreamRun(workspace.checkpoint),
            rule_dir,
            _ALL_TOPICS_OPTIONS,
        )
        with running(query):
            replay.deliver_to(query, 1)
            write_rule_files(revisions, rule_dir, keep=~is_older)
            replay.deliver_to(query, 2)
    return _read_published_alerts(
        spark, sink, extract_revision_id(header("rule_file")).alias("revision_id")
    )


def replay_archive_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through the alert job and feed; count alerts by topic, code and day."""
    workspace = Workspace(spark, "archive-replay")
    reading_topics = FileTopics(workspace.path("readings"))
    alert_topics = FileTopics(workspace.path("alerts"))
    rules = read_table(spark, data_dir, "alert_rules")

    publishing.publish_readings(read_table(spark, data_dir, "readings"), reading_topics)
    await_termination(
        alerts.start_alert_job(
            spark, reading_topics, alert_topics, workspace.catch_up(), rules
        )
    )
    await_termination(
        start_alert_feed(
            spark, alert_topics, workspace.output, workspace.catch_up("feed-checkpoint")
        )
    )

    day = col("window_start").cast("date").alias("window_day")
    return (
        workspace.read_output(FEED_ALERT_SCHEMA)
        .groupBy("topic", "code", day)
        .agg(
            F.count("*").alias("n_alerts"),
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
        )
    )


def stream_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job on per-sensor means."""
    workspace = Workspace(spark, "sensor-alerts")
    sink = FileTopics(workspace.output)
    readings = decode_readings(stream_table(spark, data_dir, "reading_records"))
    rules = read_table(spark, data_dir, "alert_rules")
    run = workspace.catch_up(
        backlog=read_table(spark, data_dir, "reading_records").count()
    )
    await_termination(alerts.start_sensor_alerts(readings, rules, sink, run))
    sensor_id = header("sensor_id").cast("int").alias("sensor_id")
    published = decode_alerts(sink.read(spark))
    return published.select(
        sensor_id, "window_start", "code", "topic", "t_avg", "h_avg"
    )


def stream_building_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job on per-building means."""
    workspace = Workspace(spark, "building-alerts")
    readings = stream_table(spark, data_dir, "readings")
    sensors = read_table(spark, data_dir, "sensors")
    rules = read_table(spark, data_dir, "alert_rules")
    run = workspace.catch_up(backlog=read_table(spark, data_dir, "readings").count())
    await_termination(
        alerts.start_building_alerts(readings, sensors, rules, workspace.output, run)
    )
    return workspace.read_output(alerts.BUILDING_ALERT_SCHEMA)


def stream_sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per streak of four firing windows, restarting the job halfway through."""
    workspace = Workspace(spark, "sustained-alerts")
    rules = read_table(spark, data_dir, "alert_rules")
    with replay_readings_in_halves(spark, data_dir, *METRICS) as replay:
        start_job = partial(
            alerts.start_sustained_alerts, replay.stream(), rules, workspace.output
        )
        replay.as_runs(start_job, workspace.checkpoint)
    return workspace.read_output(alerts.SUSTAINED_ALERT_SCHEMA)


def _alerts_for_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    means = window_means(
        decode_readings(read_table(spark, data_dir, "reading_records"))
    )
    rules = read_table(spark, data_dir, "alert_rules")
    return build_routed_alerts(means, rules, {topic: DEFAULT_ROUTES[topic]}).select(
        *_ALERT_COLUMNS
    )


def _run_alert_job(
    workspace: Workspace, data_dir: str, rule_file: str | None
) -> DataFrame:
    source = readings_topic(data_dir)
    sink = FileTopics(workspace.output)
    run = workspace.catch_up()
    await_termination(
        alerts.start_alert_job(
            workspace.spark, source, sink, run, rule_file, _ALL_TOPICS_OPTIONS
        )
    )
    return _read_published_alerts(workspace.spark, sink)


def _read_published_alerts(
    spark: SparkSession, topics: FileTopics, *leading_cols: Column
) -> DataFrame:
    return decode_alerts(topics.read(spark)).select(*leading_cols, *_ALERT_COLUMNS)


def _collect_latest_revisions(
    spark: SparkSession, data_dir: str, count: int
) -> list[Row]:
    revisions = get_latest_revisions(
        read_table(spark, data_dir, "rule_files"), count
    ).collect()
    return revisions or [Row(revision_id=None, csv_text="")]


def _replay_in_two_runs(
    spark: SparkSession, data_dir: str, split_at: datetime
) -> AbstractContextManager[Replay]:
    records = read_table(spark, data_dir, "reading_records")
    run_no = when(col("ts") < utc_literal(split_at), 1).otherwise(2)
    return replaying(decode_readings(records), run_no, records.columns)
