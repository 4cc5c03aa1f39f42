"""Batch jobs that publish to topics: replayed readings, backfilled alerts and forwarded alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    row_number,
    struct,
)

from airwarden.functions.metrics import has
from airwarden.functions.times import DAY, from_instant, period_number
from airwarden.operators.joins import lookup_join
from airwarden.operators.rules import DEFAULT_ROUTES, Routes, route, build_routed_alerts
from airwarden.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    window_means,
)
from airwarden.operators.wire import (
    READINGS_TOPIC,
    decode_alerts,
    encode_alerts,
    encode_readings,
    pack_readings,
)
from airwarden.sources.numbered_topics import NumberedTopics
from airwarden.sources.storage import snapshot
from airwarden.sources.topics import Topics

# If the alerts span more days than this, skip the day filter and scan the whole topic.
_MAX_FILTER_DAYS = 1000


def publish_readings(
    readings: DataFrame, sink: Topics, topic: str = READINGS_TOPIC
) -> None:
    """Publish one record per reading, to bootstrap a new deployment or to replay an incident."""
    sink.publish(encode_readings(readings, topic))


def publish_load(
    readings: DataFrame, sink: NumberedTopics, load_id: str, topic: str = READINGS_TOPIC
) -> None:
    """Publish archived readings once per `load_id`, using arrival time as the append time."""
    appended_at = coalesce("received_at", from_instant(current_timestamp())).alias(
        "appended_at"
    )
    records, encoding_args = pack_readings(readings, topic, appended_at)
    sink.publish(records, load_id, **encoding_args)


def find_unpublished_alerts(
    alerts: DataFrame, sink: Topics, routes: Routes = DEFAULT_ROUTES
) -> DataFrame:
    """Return the alerts that have not yet been published to `sink`.

    Reads only the days and shuffles only the windows that occur in `alerts`. Duplicate rules
    legitimately produce identical alerts, so this compares counts rather than just existence.
    Means are not compared, because their last digit depends on the summation order.
    """
    spark = alerts.sparkSession
    sink.prepare(spark)
    if sink.read(spark, list(routes)).isEmpty():
        return alerts
    alerts = snapshot(alerts)
    days = (
        alerts.select(period_number("window_start", DAY))
        .distinct()
        .take(_MAX_FILTER_DAYS + 1)
    )
    day_filter = [day for (day,) in days] if len(days) <= _MAX_FILTER_DAYS else None
    published = decode_alerts(sink.read(spark, list(routes), day_filter))
    candidates = lookup_join(
        published,
        alerts.select("window_start").distinct(),
        ["window_start"],
        "left_semi",
    )

    alert_key = struct("topic", "window_start", "window_end", "code", "message")
    published_counts = candidates.groupBy(alert_key.alias("identity")).agg(
        count("*").alias("n_held")
    )
    key_window = Window.partitionBy("identity").orderBy("identity")
    numbered = alerts.withColumn("identity", alert_key).withColumn(
        "copy_no", row_number().over(key_window)
    )
    joined = numbered.join(published_counts, "identity", "left")
    return joined.filter(col("copy_no") > coalesce("n_held", lit(0))).select(
        alerts.columns
    )


def backfill_alerts(
    readings: DataFrame,
    rules: DataFrame,
    sink: Topics,
    routes: Routes = DEFAULT_ROUTES,
    window_config: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> None:
    """Publish alerts for every window of `readings`, including the final windows.

    Topics are append-only, so only missing alerts are published. This makes the job idempotent:
    rerunning it, even after a partial failure, creates no duplicates.
    """
    alerts = build_routed_alerts(
        window_means(readings, windowing=window_config), rules, routes
    )
    sink.publish(encode_alerts(find_unpublished_alerts(alerts, sink, routes)))


def reroute_alerts(records: DataFrame, routes: Routes = DEFAULT_ROUTES) -> DataFrame:
    """Route batch or streaming alert records to the topic configured for their code.

    Values and emission times are preserved. Records that lack a window bound or a routable code
    are dropped. The `source_topic`, `source_partition` and `source_offset` headers record each
    alert's origin.
    """
    alerts = decode_alerts(records).filter(has("window_start", "window_end"))
    return encode_alerts(
        route(alerts.withColumnRenamed("topic", "source_topic"), routes),
        emitted_at=col("emitted_at"),
        source_topic=col("source_topic"),
        source_partition=col("partition_id"),
        source_offset=col("record_offset"),
    )


def forward_alerts(
    records: DataFrame, sink: Topics, routes: Routes = DEFAULT_ROUTES
) -> None:
    """Publish other sites' alert records to the central topics using `reroute_alerts`."""
    sink.publish(reroute_alerts(records, routes))
