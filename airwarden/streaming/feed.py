"""Alert topic consumers: the decoded feed, forwarding, notifications and compound alerts."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, explode, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airwarden.functions.metrics import has
from airwarden.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    seconds,
)
from airwarden.jobs.publishing import reroute_alerts
from airwarden.operators.rules import DEFAULT_ROUTES, Routes
from airwarden.operators.windows import DEFAULT_WINDOW_CONFIG
from airwarden.operators.wire import decode_alerts, site_of
from airwarden.sources.tables import conform_to_schema
from airwarden.sources.topics import Topics
from airwarden.streaming.outputs import append_to_table
from airwarden.streaming.runs import StateSize, StreamRun

FEED_ALERT_SCHEMA = """
    topic string, partition_id bigint, record_offset bigint,
    window_start timestamp_ntz, window_end timestamp_ntz, t_avg double, h_avg double,
    code string, message string, emitted_at timestamp_ntz
"""

NOTIFICATION_SCHEMA = (
    "topic string, code string, window_start timestamp_ntz, n_suppressed bigint"
)

COMPOUND_ALERT_SCHEMA = """
    site string, t_start timestamp_ntz, t_code string, h_start timestamp_ntz, h_code string
"""

ALERT_TOPICS = tuple(DEFAULT_ROUTES)

# Wider buckets mean fewer copies of an alert in the join state, but more candidate pairs.
_JOIN_RANGES_PER_BUCKET = 4


def decode_alert_feed(records: DataFrame) -> DataFrame:
    """Decode batch or streaming records to `FEED_ALERT_SCHEMA`; malformed ones get null fields."""
    return conform_to_schema(decode_alerts(records), FEED_ALERT_SCHEMA)


def start_alert_feed(
    spark: SparkSession,
    source: Topics,
    output: str,
    run: StreamRun,
    topics: Sequence[str] = ALERT_TOPICS,
) -> StreamingQuery:
    """Read the alert `topics` as one stream and append the decoded alerts to `output`."""
    return append_to_table(
        decode_alert_feed(source.stream(spark, topics)), FEED_ALERT_SCHEMA, output, run
    )


def start_forwarding(
    records: DataFrame, sink: Topics, run: StreamRun, routes: Routes = DEFAULT_ROUTES
) -> StreamingQuery:
    """Forward a stream of other sites' alert records to the central topics via `reroute_alerts`."""
    return run.start(
        records.sparkSession, sink.stream_writer(reroute_alerts(records, routes))
    )


def _deduplicate_within_batches(alerts: DataFrame) -> DataFrame:
    """Return `topic`, `code` and `start` (in microseconds), deduplicated per Arrow batch.

    This needs no state or shuffle, and prevents a heavily duplicated alert from skewing one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    start = epoch_micros(col("window_start")).alias("start")
    valid_alerts = alerts.where(has("window_start", "code")).select(
        "topic", "code", start
    )
    return valid_alerts.mapInArrow(
        deduplicate, "topic string, code string, start bigint"
    )


def _build_cooldown_function(wait_us: int) -> Callable:
    """Build the state function for `start_notifications` as a closure, so it is pickled by value.

    The state stores the merged cooldown intervals of sent notifications as a sorted list of
    boundaries (`borders`). It also stores the last notification sent and the distinct start
    times that it suppressed.
    """

    def add_cooldown(bounds: list[int], start: int) -> None:
        low = bisect_left(bounds, start - wait_us + 1)
        high = bisect_right(bounds, start + wait_us)
        needs_start = low % 2 == 0
        needs_end = high % 2 == 0
        bounds[low:high] = [start - wait_us + 1] * needs_start + [
            start + wait_us
        ] * needs_end

    def emit_notifications(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ):
        bounds, last_sent, suppressed = state.get if state.exists else ([], None, [])
        bounds = list(bounds)
        suppressed = np.array(suppressed, np.int64)
        starts = reduce(
            np.union1d, (batch["start"].to_numpy() for batch in batches), suppressed
        )

        def get_suppressed_starts(start: int | None) -> np.ndarray:
            low, high = (
                (0, 0)
                if start is None
                else starts.searchsorted([start + 1, start + wait_us])
            )
            return starts[low:high]

        notifications, index = [], 0
        while index < len(starts):
            start = int(starts[index])
            if bisect_right(bounds, start) % 2 == 0:
                notifications.append(
                    (*key, start, len(get_suppressed_starts(last_sent)))
                )
                add_cooldown(bounds, last_sent := start)
            index = starts.searchsorted(bounds[bisect_right(bounds, start)])
        state.update((bounds, last_sent, get_suppressed_starts(last_sent).tolist()))
        if notifications:
            yield pd.DataFrame(
                notifications, columns=["topic", "code", "start", "n_suppressed"]
            )

    return emit_notifications


def start_notifications(
    alerts: DataFrame, output: str, run: StreamRun, wait_s: int = 300
) -> StreamingQuery:
    """Append at most one notification per topic and code for every `wait_s` of event time.

    An alert is suppressed if it starts less than `wait_s` before or after one that has already
    triggered a notification. This holds for any arrival order, so no alert is dropped as late, and
    clock skew only suppresses alerts around the reported time. Suppressed alerts do not extend the
    cooldown. Those that follow a notification are counted in the next one if they arrive before it.
    """
    grouped_alerts = _deduplicate_within_batches(alerts).groupBy("topic", "code")
    throttled_alerts = grouped_alerts.applyInPandasWithState(
        _build_cooldown_function(wait_s * MICROS_PER_SECOND),
        outputStructType="topic string, code string, start bigint, n_suppressed bigint",
        stateStructType="borders array<bigint>, last_sent bigint, suppressed array<bigint>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    notifications = throttled_alerts.withColumn(
        "window_start", from_epoch_micros(col("start"))
    )
    return append_to_table(
        notifications, NOTIFICATION_SCHEMA, output, run, StateSize.LARGE
    )


def start_compound_alerts(
    alerts: DataFrame,
    output: str,
    run: StreamRun,
    within_s: int = DEFAULT_WINDOW_CONFIG.length_s,
    forget_after_s: int | None = None,
) -> StreamingQuery:
    """Join a site's temperature and humidity alerts that start less than `within_s` apart.

    Topics are named `<site>.temperature_alerts` and `<site>.humidity_alerts`. Each pair is
    appended once, as a `COMPOUND_ALERT_SCHEMA` row. The join key is the site and a time bucket,
    which spreads a high-volume site over all tasks and only compares alerts close in time.

    No alert is dropped as late, and one site's clock never affects another site. Each distinct
    alert stays in the on-disk state store, expiring `forget_after_s` after it is read, if set.
    """
    within_us = within_s * MICROS_PER_SECOND

    def build_join_side(prefix: str, topic: str) -> DataFrame:
        topic_alerts = _deduplicate_within_batches(
            alerts.where(site_of(topic).isNotNull())
        ).select(
            site_of(topic).alias(f"{prefix}_site"),
            col("start").alias(f"{prefix}_start"),
            col("code").alias(f"{prefix}_code"),
        )
        if forget_after_s is None:
            return topic_alerts.dropDuplicates()
        timestamped = topic_alerts.withColumn(f"{prefix}_read", current_timestamp())
        watermarked = timestamped.withWatermark(
            f"{prefix}_read", f"{forget_after_s} seconds"
        )
        return watermarked.dropDuplicatesWithinWatermark(topic_alerts.columns)

    def get_bucket(start: Column) -> Column:
        return floor_div(start, _JOIN_RANGES_PER_BUCKET * within_us)

    t_start = col("t_start")
    h_start = col("h_start")
    buckets = sequence(get_bucket(t_start - within_us), get_bucket(t_start + within_us))
    temperature = build_join_side("t", "temperature_alerts").withColumn(
        "slot", explode(buckets)
    )
    join_conditions = [
        col("t_site") == col("h_site"),
        col("slot") == get_bucket(h_start),
        F.abs(h_start - t_start) < within_us,
    ]
    if forget_after_s is not None:
        t_read = col("t_read")
        state_ttl = seconds(forget_after_s)
        join_conditions.append(
            col("h_read").between(t_read - state_ttl, t_read + state_ttl)
        )
    time_columns = {
        "t_start": from_epoch_micros(t_start),
        "h_start": from_epoch_micros(h_start),
    }
    pairs = temperature.join(
        build_join_side("h", "humidity_alerts"), join_conditions
    ).withColumns(time_columns)
    compound_alerts = pairs.withColumnRenamed("t_site", "site")
    return append_to_table(
        compound_alerts, COMPOUND_ALERT_SCHEMA, output, run, StateSize.LARGE
    )
