"""Queries that consume and report on the alert topics in a data folder."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, col, from_json, json_object_keys, lit

from airwarden.analytics import alert_history
from airwarden.functions.times import epoch_micros
from airwarden.jobs.alert_table import AlertTable
from airwarden.jobs.publishing import forward_alerts
from airwarden.operators.wire import decode_alerts, header, payload_text
from airwarden.plans.delivery import Workspace, replay_in_halves, mean_time
from airwarden.sources.tables import read_table, stream_table
from airwarden.sources.topics import FileTopics
from airwarden.streaming import feed
from airwarden.streaming.runs import await_termination


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the current contents of all alert topics into one typed table."""
    return feed.decode_alert_feed(read_table(spark, data_dir, "alert_records"))


def stream_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all alert topics into a typed table, restarting halfway through."""
    workspace = Workspace(spark, "feed")
    with replay_in_halves(
        read_table(spark, data_dir, "alert_records"), "appended_at"
    ) as replay:
        start = partial(
            feed.start_alert_feed,
            spark,
            replay.as_topics(),
            workspace.output,
            topics=(),
        )
        replay.as_runs(start, workspace.checkpoint)
    return workspace.read_output(feed.FEED_ALERT_SCHEMA)


def republish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward all sites' alerts to the two central topics and return each new record's JSON."""
    sink = FileTopics(Workspace(spark, "republish").output)
    forward_alerts(read_table(spark, data_dir, "alert_records"), sink)
    raw_time_schema = "window struct<start: string, end: string>, timestamp string"
    records = sink.read(spark).withColumn(
        "texts", from_json(payload_text(), raw_time_schema)
    )
    return records.select(
        *_source_position_columns(),
        "topic",
        payload_text(),
        array_join(json_object_keys(payload_text()), ",").alias("field_names"),
        col("texts.window.start").alias("start_text"),
        col("texts.window.end").alias("end_text"),
        col("texts.timestamp").alias("emitted_text"),
    )


def stream_forward_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sites' alerts to the two central topics and decode the forwarded records."""
    workspace = Workspace(spark, "forward")
    sink = FileTopics(workspace.output)
    records = stream_table(spark, data_dir, "alert_records")
    await_termination(feed.start_forwarding(records, sink, workspace.catch_up()))
    fields = [
        "topic",
        "window_start",
        "t_avg",
        "h_avg",
        "code",
        "message",
        "emitted_at",
    ]
    return decode_alerts(sink.read(spark)).select(*_source_position_columns(), *fields)


def upsert_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert topics in two chronological loads and return one row per alert."""
    records = read_table(spark, data_dir, "alert_records")
    arrival_micros = epoch_micros(col("appended_at"))
    is_early = arrival_micros <= lit(records.agg(avg(arrival_micros)).first()[0])
    table = AlertTable(spark, Workspace(spark, "alert-table").output)
    table.load(records.filter(is_early), "earlier")
    table.load(records.filter(~is_early), "later")
    return table.read()


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one per topic and code every five minutes, restarting halfway."""
    workspace = Workspace(spark, "cooldown")
    records = read_table(spark, data_dir, "alert_records")
    alerts = decode_alerts(records).select("topic", "code", "window_start")
    with replay_in_halves(
        alerts, "window_start", mean_time(records, "appended_at")
    ) as replay:
        start = partial(feed.start_notifications, replay.stream(), workspace.output)
        replay.as_runs(start, workspace.checkpoint)
    return workspace.read_output(feed.NOTIFICATION_SCHEMA)


def stream_compound_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites and times with concurrent temperature and humidity alerts."""
    workspace = Workspace(spark, "compound-alerts")
    alerts = decode_alerts(stream_table(spark, data_dir, "alert_records"))
    run = workspace.catch_up(
        backlog=read_table(spark, data_dir, "alert_records").count()
    )
    await_termination(feed.start_compound_alerts(alerts, workspace.output, run))
    return workspace.read_output(feed.COMPOUND_ALERT_SCHEMA)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts that repeat every 30 seconds into episodes."""
    n_alerts = read_table(spark, data_dir, "alert_records").count()
    return alert_history.aggregate_alert_episodes(
        _read_decoded_alerts(spark, data_dir), n_alerts=n_alerts
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from window end to alert emission for each topic."""
    return alert_history.compute_latency_by_topic(_read_decoded_alerts(spark, data_dir))


def alert_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up alert volume by day and code, with subtotals and the highest-volume topic."""
    return alert_history.compute_daily_volume(_read_decoded_alerts(spark, data_dir))


def misrouted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert codes that sites publish to the wrong topic or that have no assigned topic."""
    return alert_history.find_misrouted_alerts(_read_decoded_alerts(spark, data_dir))


def reconcile_site_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site alerts that are missing or that match no central rule."""
    rules = read_table(spark, data_dir, "alert_rules")
    return alert_history.disagreements(_read_decoded_alerts(spark, data_dir), rules)


def _source_position_columns() -> list[Column]:
    return [
        header("source_topic").alias("source_topic"),
        header("source_partition").cast("bigint").alias("partition_id"),
        header("source_offset").cast("bigint").alias("record_offset"),
    ]


def _read_decoded_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_alerts(read_table(spark, data_dir, "alert_records"))
