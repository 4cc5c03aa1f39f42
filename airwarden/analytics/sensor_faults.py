"""Sensor fault detection: missing or unregistered sensors, clock skew, flatlines and spikes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from airwarden.functions.metrics import METRICS, has, is_finite, is_valid
from airwarden.functions.times import HOUR, millis_between
from airwarden.operators.ordered import collapse_runs, repeat_rows, with_block
from airwarden.operators.ranks import percentile_rank, values_at_ranks
from airwarden.operators.trailing import trailing_means
from airwarden.operators.windows import DEFAULT_WINDOW_CONFIG

_LAG_BUCKET_MS = 256


def build_health_report(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return one row of fault counts for each sensor that is registered or has sent readings."""
    deduplicated = (
        readings.filter(has("sensor_id"))
        .groupBy("sensor_id", "ts", *METRICS)
        .agg(F.count("*").alias("copies"), F.max("received_at").alias("last_received"))
    )

    def count_readings(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")))

    counts = {
        "n_readings": F.sum("copies"),
        "n_untimed": count_readings(~has("ts")),
        "n_incomplete": count_readings(~has(*METRICS)),
        "n_invalid": count_readings(~is_valid("temperature") | ~is_valid("humidity")),
        "n_repeats": F.sum(col("copies") - 1),
    }
    sensor_stats = deduplicated.groupBy("sensor_id").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.max("last_received").alias("last_received"),
    )
    registry = sensors.select(
        "sensor_id", "building_id", lit(True).alias("is_registered")
    )
    status = (
        when(~has("is_registered"), "unregistered")
        .when(~has("n_readings"), "never_seen")
        .otherwise("active")
    )
    return (
        sensor_stats.join(registry, "sensor_id", "full")
        .select(
            "sensor_id", status.alias("status"), "building_id", *counts, "last_received"
        )
        .fillna(0, list(counts))
    )


def estimate_clock_skew(
    readings: DataFrame, tolerance_s: int = DEFAULT_WINDOW_CONFIG.lateness_s
) -> DataFrame:
    """Estimate each sensor's clock skew relative to the archive, using its exact median lag.

    A sensor that is `behind` has readings dropped as late; one that is `ahead` advances the
    watermark and causes other sensors' readings to be dropped. A lag of whole hours suggests
    that local time is being sent as UTC.
    """
    lag = millis_between(col("ts"), col("received_at")).alias("value")
    limit_ms = tolerance_s * 1000
    summary = values_at_ranks(
        readings.filter(has("sensor_id", "ts")).select(
            "sensor_id", lag, lit(1).alias("n")
        ),
        ["sensor_id"],
        _LAG_BUCKET_MS,
        ranks={"median_lag_ms": percentile_rank(50)},
        tallies={
            "n_ahead": col("value") < -limit_ms,
            "n_behind": col("value") > limit_ms,
        },
    )
    median = col("median_lag_ms")
    verdict = (
        when(median < -limit_ms, "ahead")
        .when(median > limit_ms, "behind")
        .otherwise("ok")
    )
    return summary.select(
        "sensor_id",
        col("n_values").alias("n_readings"),
        col("min_value").alias("min_lag_ms"),
        median,
        col("max_value").alias("max_lag_ms"),
        "n_ahead",
        "n_behind",
        verdict.alias("verdict"),
    )


def detect_flatlines(readings: DataFrame, min_points: int = 10) -> DataFrame:
    """Find runs of at least `min_points` timestamps over which a sensor's values did not change.

    Readings without two finite values are ignored and do not break a run. Readings with the same
    sensor and timestamp are deduplicated by highest temperature, then highest humidity.
    """
    is_usable = (
        has("sensor_id", "ts") & is_finite("temperature") & is_finite("humidity")
    )
    points = (
        readings.filter(is_usable)
        .groupBy("sensor_id", "ts")
        .agg(F.max(struct(*METRICS)).alias("values"))
        .select("sensor_id", "ts", "values.*", lit(1).alias("n_points"))
    )
    runs = collapse_runs(
        with_block(points, readings, ["sensor_id"], "ts"),
        ["sensor_id"],
        "ts",
        {"n_points": F.sum},
        constant=METRICS,
        keep=col("n_points") >= min_points,
        n_rows=readings.count(),
    )
    renamed = runs.withColumnsRenamed(
        {"run_start": "stuck_from", "run_end": "stuck_until"}
    )
    return renamed.select(
        "sensor_id", "stuck_from", "stuck_until", "n_points", *METRICS
    )


def detect_spikes(
    readings: DataFrame,
    threshold: float = 8.0,
    lookback_s: int = HOUR,
    min_history: int = 3,
) -> DataFrame:
    """Find valid temperatures that differ from the sensor's trailing mean by more than `threshold`.

    The trailing window spans `lookback_s`, excludes the current timestamp and must contain at
    least `min_history` readings. The comparison uses exact decimal arithmetic, so a deviation
    equal to `threshold` is never flagged.
    """
    valid_readings = readings.filter(has("sensor_id", "ts") & is_valid("temperature"))
    spikes = (
        trailing_means(
            valid_readings.withColumnRenamed("temperature", "value"), lookback_s
        )
        .withColumnRenamed("value", "temperature")
        .filter(col("n_history") >= min_history)
        .filter(F.abs("excess") > col("n_history") * lit(Decimal(str(threshold))))
        .select("sensor_id", "ts", "temperature", "baseline", "n_history", "copies")
    )
    return repeat_rows(spikes, "copies")
