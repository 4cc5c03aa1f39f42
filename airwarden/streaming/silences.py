"""Detect sensors that have stopped reporting, which threshold rules cannot do."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from airwarden.functions.metrics import has
from airwarden.functions.times import HOUR, floor_time, seconds
from airwarden.sources.stored import BatchTable
from airwarden.sources.tables import conform_to_schema
from airwarden.streaming.carry import (
    state_table,
    read_current_rows,
    start_with_state_table,
)
from airwarden.streaming.runs import StreamRun

SILENCE_SCHEMA = "sensor_id int, last_seen timestamp_ntz, resumed_at timestamp_ntz"

# A state row is an activity span, from `active_from` to `last_seen`, and the gap that follows it.
_STATE_SCHEMA = f"{SILENCE_SCHEMA}, active_from timestamp_ntz, is_silence boolean"


def silence_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the state table for `start_silence_watch`. Read it with `read_silences`."""
    return state_table(spark, path, _STATE_SCHEMA)


def read_silences(table: BatchTable) -> DataFrame:
    """Return one `SILENCE_SCHEMA` row per gap; `resumed_at` is null while the sensor is silent."""
    return conform_to_schema(
        read_current_rows(table).filter("is_silence"), SILENCE_SCHEMA
    )


def start_silence_watch(
    readings: DataFrame,
    table: BatchTable,
    run: StreamRun,
    longer_than_s: int = 1800,
    lateness_s: int = 6 * HOUR,
) -> StreamingQuery:
    """Record every gap of more than `longer_than_s` between a sensor's event times in `table`.

    A gap is reported as soon as other sensors' readings advance event time past the threshold.
    Late readings can still shorten, split or retract it, until the sensor has been active
    again for `lateness_s`.
    """
    max_gap = seconds(longer_than_s)
    last_seen = col("last_seen")
    resumed_at = col("resumed_at")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        # A reportable gap cannot fit inside one bucket, so only its min and max times are needed.
        return batch.groupBy("sensor_id", floor_time("ts", longer_than_s)).agg(
            F.min("ts").alias("active_from"), F.max("ts").alias("last_seen")
        )

    def update_state(state: DataFrame, new_spans: DataFrame) -> DataFrame:
        span_columns = ["sensor_id", "active_from", "last_seen"]
        all_spans = state.select(*span_columns, lit(True).alias("is_carried")).union(
            new_spans.select(*span_columns, lit(False))
        )
        max_event_time = all_spans.agg(F.max(last_seen)).scalar()
        is_final = col("sensor_last_seen") > resumed_at + seconds(lateness_s)
        return _merge_activity_spans(all_spans, longer_than_s).withColumns(
            {
                "is_silence": coalesce(resumed_at, max_event_time)
                > last_seen + max_gap,
                "settled": coalesce(is_final, lit(False)),
            }
        )

    heartbeats = readings.filter(has("sensor_id", "ts")).select("sensor_id", "ts")
    return start_with_state_table(heartbeats, table, aggregate_batch, update_state, run)


def _merge_activity_spans(spans: DataFrame, max_gap_s: int) -> DataFrame:
    """Merge each sensor's activity spans at most `max_gap_s` apart, excluding finalized ones."""
    ordered_window = Window.partitionBy("sensor_id").orderBy("active_from", "last_seen")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_max_end = F.max("last_seen").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = col("active_from") > prev_max_end + seconds(max_gap_s)
    pending_from = F.min(when(col("is_carried"), col("last_seen"))).over(full_window)

    flagged = spans.withColumns(
        {"after_gap": after_gap, "unsettled_from": pending_from}
    )
    numbered = flagged.withColumn(
        "span_no", count(when(col("after_gap"), 1)).over(ordered_window)
    )
    merged = numbered.groupBy("sensor_id", "unsettled_from", "span_no").agg(
        F.min("active_from").alias("active_from"), F.max("last_seen").alias("last_seen")
    )
    pending_spans = merged.filter(
        col("last_seen") >= coalesce("unsettled_from", "last_seen")
    )
    return pending_spans.withColumns(
        {
            "resumed_at": lead("active_from").over(ordered_window),
            "sensor_last_seen": F.max("last_seen").over(full_window),
        }
    )
