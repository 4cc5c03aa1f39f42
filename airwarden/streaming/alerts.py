"""Streaming jobs that aggregate readings and emit alerts for closed windows.

Each window is evaluated once, when the watermark closes it, and is never updated. The last windows
of an idle stream therefore stay open, and empty windows produce no alerts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, unix_seconds, window_time
from pyspark.sql.streaming import StreamingQuery

from airwarden.functions.metrics import MEAN_COLUMN_BY_METRIC, has
from airwarden.functions.times import from_instant, seconds
from airwarden.operators.joins import lookup_join
from airwarden.operators.rules import (
    DEFAULT_ROUTES,
    Routes,
    match_codes,
    route,
    build_routed_alerts,
)
from airwarden.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    group_stream_by_window,
    mean_measures,
    window_means,
)
from airwarden.operators.wire import READINGS_TOPIC, decode_readings, encode_alerts
from airwarden.sources.rule_files import load_rules
from airwarden.sources.storage import snapshot
from airwarden.sources.topics import Topics
from airwarden.streaming.backlog import RECORDS_PER_BATCH, run_rate_limited
from airwarden.streaming.means import clock_fault_reason
from airwarden.streaming.outputs import append_to_table
from airwarden.streaming.runs import StateSize, StreamRun

BUILDING_ALERT_SCHEMA = """
    building_id bigint, window_start timestamp_ntz, code string,
    n_readings bigint, t_avg double, h_avg double
"""

SUSTAINED_ALERT_SCHEMA = (
    "code string, window_start timestamp_ntz, t_avg double, h_avg double"
)


@dataclass(frozen=True)
class AlertOptions:
    """Input topics, alert routing and window settings for the alert job.

    If `max_ahead_s` is set, readings whose event time exceeds their append time by more than that
    are dropped. Otherwise one fast sensor clock can advance the watermark and close windows early.
    """

    topics: Sequence[str] = (READINGS_TOPIC,)
    routes: Routes = field(default_factory=lambda: DEFAULT_ROUTES)
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
    max_ahead_s: int | None = None


DEFAULT_OPTIONS = AlertOptions()


def stream_closed_windows(
    spark: SparkSession, source: Topics, options: AlertOptions
) -> DataFrame:
    """Return a stream of final window means across all sensors."""
    readings = decode_readings(source.stream(spark, options.topics))
    if options.max_ahead_s is not None:
        readings = readings.filter(
            clock_fault_reason(options.max_ahead_s, "appended_at").isNull()
        )
    return window_means(readings, windowing=options.windowing)


def start_alert_job(
    spark: SparkSession,
    source: Topics,
    sink: Topics,
    run: StreamRun,
    rules: DataFrame | str | None = None,
    options: AlertOptions = DEFAULT_OPTIONS,
    headers: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Average the readings in `source` across all sensors and publish one alert per rule match.

    `rules` is a rule table, the path of a rule file, or None for the built-in rules. Rules are
    fixed for the whole run; to change them, restart the job from the same checkpoint, which
    preserves the open windows. `headers` are added to every alert of this run.

    A single query writes to all alert topics, so the input is read and aggregated once.
    """
    static_rules = (
        snapshot(rules) if isinstance(rules, DataFrame) else load_rules(spark, rules)
    )
    alerts = build_routed_alerts(
        stream_closed_windows(spark, source, options), static_rules, options.routes
    )
    header_cols = {key: lit(value) for key, value in (headers or {}).items()}
    return run.start(
        spark, sink.stream_writer(encode_alerts(alerts, **header_cols)), StateSize.SMALL
    )


def run_alert_job(
    spark: SparkSession,
    source: Topics,
    sink: Topics,
    run: StreamRun,
    rules: DataFrame | str | None = None,
    options: AlertOptions = DEFAULT_OPTIONS,
    max_records: int = RECORDS_PER_BATCH,
) -> None:
    """Run `start_alert_job` until it terminates, with at most `max_records` per micro-batch.

    The limit is split across partitions in proportion to their backlog. Pass 0 to disable it.
    """

    def start_query(job_source: Topics, job_run: StreamRun) -> StreamingQuery:
        return start_alert_job(spark, job_source, sink, job_run, rules, options)

    run_rate_limited(spark, source, options.topics, start_query, run, max_records)


def start_sensor_alerts(
    readings: DataFrame,
    rules: DataFrame,
    sink: Topics,
    run: StreamRun,
    *,
    routes: Routes = DEFAULT_ROUTES,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Alert on per-sensor means, so that the global average cannot mask a local anomaly.

    Emits one alert per sensor, window and code, with a null message since several rules may
    share a code. The record's `sensor_id` header identifies the sensor.
    """
    means = window_means(readings.filter(has("sensor_id")), ["sensor_id"], windowing)
    matches = match_codes(
        means, snapshot(route(rules, routes)), label=("code", "topic")
    )
    alerts = matches.withColumn("message", lit(None).cast("string"))
    records = encode_alerts(alerts, sensor_id=col("sensor_id"))
    return run.start(
        readings.sparkSession, sink.stream_writer(records), StateSize.LARGE
    )


def start_building_alerts(
    readings: DataFrame,
    sensors: DataFrame,
    rules: DataFrame,
    output: str,
    run: StreamRun,
    *,
    routes: Routes = DEFAULT_ROUTES,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Alert on per-building means, appending `BUILDING_ALERT_SCHEMA` rows to `output`.

    Sensors without a building are dropped before the watermark is applied, so their event times
    cannot advance it.
    """
    sensor_buildings = sensors.filter(has("building_id")).select(
        "sensor_id", "building_id"
    )
    enriched_readings = lookup_join(readings, snapshot(sensor_buildings), ["sensor_id"])
    means = window_means(enriched_readings, ["building_id"], windowing)
    alerts = match_codes(means, snapshot(route(rules, routes)))
    return append_to_table(alerts, BUILDING_ALERT_SCHEMA, output, run, StateSize.LARGE)


def start_sustained_alerts(
    readings: DataFrame,
    rules: DataFrame,
    output: str,
    run: StreamRun,
    *,
    streak: int = 4,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Alert once when a code has fired in `streak` consecutive windows.

    A second sliding window looks back over `streak` + 1 windows. The threshold has just been
    reached if the code fired in all but the oldest. Both aggregations use the same watermark,
    so this adds no latency. Appends `SUSTAINED_ALERT_SCHEMA` rows to `output`.
    """
    if windowing.length_s % windowing.slide_s:
        raise ValueError("streaks need a window length that is a multiple of the slide")
    means = group_stream_by_window(readings, windowing).agg(*mean_measures())
    matches = match_codes(means, snapshot(rules)).select(
        "code",
        *MEAN_COLUMN_BY_METRIC.values(),
        window_time("window").alias("last_instant"),
        unix_seconds(col("window.end")).alias("end_s"),
    )
    lookback = WindowConfig((streak + 1) * windowing.slide_s, windowing.slide_s)
    lookback_stats = matches.groupBy(lookback.over("last_instant"), "code").agg(
        count("*").alias("n_fired"),
        F.min("end_s").alias("first_end_s"),
        *[
            max_by(column, "end_s").alias(column)
            for column in MEAN_COLUMN_BY_METRIC.values()
        ],
    )
    oldest_end_s = unix_seconds(col("window.start")) + windowing.slide_s
    new_streaks = lookback_stats.filter(
        (col("n_fired") == streak) & (col("first_end_s") > oldest_end_s)
    )
    latest_window_start = from_instant(col("window.end")) - seconds(windowing.length_s)
    alerts = new_streaks.withColumn("window_start", latest_window_start)
    return append_to_table(alerts, SUSTAINED_ALERT_SCHEMA, output, run, StateSize.SMALL)
