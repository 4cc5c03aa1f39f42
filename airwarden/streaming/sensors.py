"""Per-sensor streams: latest readings, sessionization and anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, session_window, struct, when
from pyspark.sql.streaming import StreamingQuery

from airwarden.functions.metrics import METRICS, has, is_finite
from airwarden.models.anomalies import ANOMALY_THRESHOLD, score_readings
from airwarden.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    mean_measures,
    with_event_time,
)
from airwarden.sources.storage import snapshot
from airwarden.sources.stored import ChangeTable
from airwarden.streaming.outputs import append_to_table
from airwarden.streaming.runs import StateSize, StreamRun

LATEST_READING_SCHEMA = """
    sensor_id int, last_seen timestamp_ntz, temperature double, temperature_at timestamp_ntz,
    humidity double, humidity_at timestamp_ntz
"""

SENSOR_RUN_SCHEMA = """
    sensor_id int, run_start timestamp_ntz, run_end timestamp_ntz,
    n_readings bigint, t_avg double, h_avg double
"""

ANOMALY_SCHEMA = """
    topic string, partition_id bigint, record_offset bigint,
    sensor_id int, temperature double, humidity double, score double
"""

_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def latest_readings_table(
    spark: SparkSession, path: str, compact_after: int = 100
) -> ChangeTable:
    """Return the output table for `start_latest_readings`; a batch writes only its own sensors."""
    return ChangeTable(
        spark, path, LATEST_READING_SCHEMA, _get_latest_per_sensor, compact_after
    )


def _get_latest_per_sensor(candidates: DataFrame) -> DataFrame:
    def get_latest_finite(metric: str) -> Column:
        return F.max(when(is_finite(metric), struct(f"{metric}_at", metric)))

    latest = candidates.groupBy("sensor_id").agg(
        F.max("last_seen").alias("last_seen"),
        *[get_latest_finite(metric).alias(f"newest_{metric}") for metric in METRICS],
    )
    return latest.select(
        "sensor_id", "last_seen", *[f"newest_{metric}.*" for metric in METRICS]
    )


def start_latest_readings(
    readings: DataFrame, table: ChangeTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each sensor's latest finite temperature and, independently, humidity into `table`.

    Every column is a maximum by event time and then by value, so late, duplicate or replayed
    readings cannot overwrite newer data.
    """
    time_columns = ["last_seen", *[f"{metric}_at" for metric in METRICS]]
    candidates = readings.filter(has("sensor_id", "ts")).select(
        "sensor_id", *METRICS, *[col("ts").alias(name) for name in time_columns]
    )
    return run.start(
        readings.sparkSession, candidates.writeStream.foreachBatch(table.upsert)
    )


def start_sensor_runs(
    readings: DataFrame,
    output: str,
    run: StreamRun,
    max_gap_s: int = 60,
    lateness_s: int = DEFAULT_WINDOW_CONFIG.lateness_s,
) -> StreamingQuery:
    """Append a `SENSOR_RUN_SCHEMA` row per closed session of readings at most `max_gap_s` apart.

    Sessions are merged within each partition before the shuffle, so a high-volume sensor's
    readings are not all sent to the task that holds its state.
    """
    events = with_event_time(readings.filter(has("sensor_id", "ts")), "ts", lateness_s)
    sessions = events.groupBy(
        "sensor_id", session_window("event_time", f"{max_gap_s} seconds")
    ).agg(
        F.min("ts").alias("run_start"), F.max("ts").alias("run_end"), *mean_measures()
    )
    return append_to_table(
        sessions,
        SENSOR_RUN_SCHEMA,
        output,
        run,
        StateSize.LARGE,
        _LOCAL_SESSION_MERGE_CONF,
    )


def start_anomaly_detection(
    readings: DataFrame,
    profiles: DataFrame,
    output: str,
    run: StreamRun,
    threshold: float = ANOMALY_THRESHOLD,
) -> StreamingQuery:
    """Append an `ANOMALY_SCHEMA` row for each reading that scores above `threshold`.

    `profiles` come from `fit_profiles` and are snapshotted for the duration of the run.
    """
    scored = score_readings(readings, snapshot(profiles))
    return append_to_table(
        scored.filter(col("score") > threshold), ANOMALY_SCHEMA, output, run
    )
