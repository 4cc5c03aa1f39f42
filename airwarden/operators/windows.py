"""Sliding event-time windows over readings, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import avg, col, count, window

from airwarden.functions.metrics import MEAN_COLUMN_BY_METRIC
from airwarden.functions.times import from_instant, seconds, to_instant


@dataclass(frozen=True)
class WindowConfig:
    """Epoch-aligned windows of `length_s` seconds that slide every `slide_s` seconds.

    The window end is exclusive. On a stream, a window is finalized once a reading arrives with
    an event time at least `lateness_s` past its end. With None, windows stay open indefinitely.
    """

    length_s: int = 60
    slide_s: int = 30
    lateness_s: int | None = 10

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.length_s:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.lateness_s is not None and self.lateness_s < 0:
            raise ValueError("the lateness must not be negative")

    def over(self, time_col: Column | str) -> Column:
        """Return the windows containing `time_col`: one row each, and none for a null time."""
        return window(time_col, f"{self.length_s} seconds", f"{self.slide_s} seconds")


DEFAULT_WINDOW_CONFIG = WindowConfig()


def with_event_time(stream: DataFrame, time_col: str, lateness_s: int) -> DataFrame:
    """Add `event_time`, a watermarked copy of `time_col`."""
    timestamped = stream.withColumn("event_time", to_instant(col(time_col)))
    return timestamped.withWatermark("event_time", f"{lateness_s} seconds")


def group_stream_by_window(
    readings: DataFrame, windowing: WindowConfig, by: Sequence[str] = ()
) -> GroupedData:
    """Group a stream by a watermarked `window` column, usable by downstream stateful operators."""
    watermarked = with_event_time(readings, "ts", windowing.lateness_s)
    return watermarked.groupBy(windowing.over("event_time"), *by)


def aggregate_windows(
    readings: DataFrame,
    *measures: Column,
    by: Sequence[str] = (),
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Return `window_start`, `window_end`, `by` and `measures` per non-empty window and group.

    Partial aggregation reduces each task's readings to one row per group before the shuffle,
    so skewed windows or sensors put no extra load on the reducers.
    """
    if readings.isStreaming and windowing.lateness_s is not None:
        grouped = group_stream_by_window(readings, windowing, by)
        start = from_instant(col("window.start"))
    else:
        # Group by a timestamp instead of a struct so the aggregation can use its fast hash map.
        grouped = readings.groupBy(windowing.over("ts")["start"].alias("window"), *by)
        start = col("window")
    end = start + seconds(windowing.length_s)
    aggregated = grouped.agg(*measures)
    return aggregated.select(
        start.alias("window_start"), end.alias("window_end"), "*"
    ).drop("window")


def mean_measures() -> list[Column]:
    """Return `n_readings`, `t_avg` and `h_avg`. Means skip nulls; NaN and infinity propagate."""
    means = [avg(metric).alias(mean) for metric, mean in MEAN_COLUMN_BY_METRIC.items()]
    return [count("*").alias("n_readings"), *means]


def window_means(
    readings: DataFrame,
    by: Sequence[str] = (),
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Count and average readings per window, over all sensors or per value of `by`.

    Readings are weighted equally and not deduplicated, so sensors that report more often
    contribute more to the mean.
    """
    return aggregate_windows(readings, *mean_measures(), by=by, windowing=windowing)
