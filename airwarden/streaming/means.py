"""Streaming window means, with different strategies for late and future-dated readings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate, when
from pyspark.sql.streaming import StreamingQuery

from airwarden import schemas
from airwarden.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
)
from airwarden.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    aggregate_windows,
    mean_measures,
    window_means,
)
from airwarden.sources.stored import UpsertTable
from airwarden.streaming.outputs import append_to_table
from airwarden.streaming.runs import StateSize, StreamRun

WINDOW_MEAN_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz,
    n_readings bigint, t_avg double, h_avg double
"""

CURRENT_MEAN_SCHEMA = f"{WINDOW_MEAN_SCHEMA}, last_appended_at timestamp_ntz"

REJECTED_READING_SCHEMA = f"{schemas.ARCHIVED_READING_SCHEMA}, reason string"

ACTIVE_SENSORS_SCHEMA = (
    "window_start timestamp_ntz, n_readings bigint, approx_sensors bigint"
)

# 2^12 registers: about 2 KB per window, and a standard error of 1.6 percent.
_SKETCH_BITS = 12


def start_final_means(
    readings: DataFrame,
    output: str,
    run: StreamRun,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Append a `WINDOW_MEAN_SCHEMA` row to `output` as each window closes, and evict its state.

    A late reading still counts toward any of its windows that are open. A micro-batch drops
    late input using the previous batch's watermark, so a window accepts readings up to and
    including the batch that emits it.
    """
    means = window_means(readings, windowing=windowing)
    return append_to_table(means, WINDOW_MEAN_SCHEMA, output, run, StateSize.SMALL)


def clock_fault_reason(tolerance_s: int, arrival: str = "received_at") -> Column:
    """Return why a reading's timestamp is invalid given its `arrival` time, or null if valid."""
    is_ahead = micros_between(col(arrival), col("ts")) > tolerance_s * MICROS_PER_SECOND
    return when(col("ts").isNull(), "no_time").when(is_ahead, "clock_ahead")


def start_guarded_means(
    readings: DataFrame,
    output: str,
    run: StreamRun,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Run `start_final_means` on the readings whose `clock_fault_reason` is null.

    The watermark tracks the maximum event time. Without this filter, one future-dated reading
    would close every window up to its timestamp, and all subsequent readings would count as late.
    """
    valid_readings = readings.filter(clock_fault_reason(windowing.lateness_s).isNull())
    return start_final_means(valid_readings, output, run, windowing)


def start_clock_quarantine(
    readings: DataFrame,
    output: str,
    run: StreamRun,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Append the readings that `start_guarded_means` rejects to `output`, with the reason."""
    flagged = readings.withColumn("reason", clock_fault_reason(windowing.lateness_s))
    return append_to_table(
        flagged.filter(col("reason").isNotNull()), REJECTED_READING_SCHEMA, output, run
    )


def current_means_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `start_current_means`, partitioned by day."""
    return UpsertTable(
        spark, path, CURRENT_MEAN_SCHEMA, period_number("window_start", DAY)
    )


def start_current_means(
    readings: DataFrame,
    table: UpsertTable,
    run: StreamRun,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Upsert each window's current means into `table`, however late its readings arrive.

    Windows never close, so each keeps one small state row on disk, regardless of input volume.
    A micro-batch writes the new totals of the windows it changed, so replays are idempotent.
    """
    means = aggregate_windows(
        readings,
        *mean_measures(),
        F.max("appended_at").alias("last_appended_at"),
        windowing=replace(windowing, lateness_s=None),
    )

    def upsert_batch(updated_means: DataFrame, _batch_id: int) -> None:
        table.replace(updated_means, ["window_start"])

    writer = means.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return run.start(readings.sparkSession, writer, StateSize.LARGE)


def start_active_sensor_counts(
    readings: DataFrame,
    output: str,
    run: StreamRun,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Append the approximate distinct sensor count of each closed window to `output`.

    A HyperLogLog sketch keeps the state size per window fixed, however many sensors report.
    """
    sketch = hll_sketch_agg("sensor_id", _SKETCH_BITS)
    counts = aggregate_windows(
        readings,
        count("*").alias("n_readings"),
        hll_sketch_estimate(sketch).alias("approx_sensors"),
        windowing=windowing,
    )
    return append_to_table(counts, ACTIVE_SENSORS_SCHEMA, output, run, StateSize.SMALL)
