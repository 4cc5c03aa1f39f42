"""Fleet-wide reports: climate by building, value distributions and high-volume sensors."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from airwarden.functions.metrics import (
    MEAN_COLUMN_BY_METRIC,
    METRICS,
    finite_or_null,
    has,
    unpivot_metrics,
    valid,
)
from airwarden.functions.times import DAY, HOUR, floor_time

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def aggregate_climate_by_building(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute daily means and maxima of valid values per floor, per building and overall.

    Unregistered sensors are grouped under a null building. All readings are pre-aggregated to
    one row per sensor and day before the sensor registry join and grouping set expansion.
    """
    per_sensor = (
        readings.filter(has("ts"))
        .groupBy("sensor_id", floor_time("ts", DAY).alias("day_start"))
        .agg(
            count("*").alias("n_readings"),
            *[
                agg_fn(valid(metric)).alias(f"{metric}_{name}")
                for metric in METRICS
                for name, agg_fn in (("sum", F.sum), ("count", count), ("max", F.max))
            ],
        )
        .withColumn("reading_day", col("day_start").cast("date"))
    )
    registry = sensors.select("sensor_id", "building_id", "floor_no")
    enriched = per_sensor.join(registry, "sensor_id", "left")
    measures = {"n_readings": F.sum("n_readings"), "n_sensors": count("sensor_id")}
    for metric, max_col in {"temperature": "t_max", "humidity": "h_max"}.items():
        measures[MEAN_COLUMN_BY_METRIC[metric]] = try_divide(
            F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")
        )
        measures[max_col] = F.max(f"{metric}_max")

    group_cols = ["reading_day", "building_id", "floor_no"]
    grain = (
        when(grouping("floor_no") == 0, "floor")
        .when(grouping("building_id") == 0, "building")
        .otherwise("all")
    )
    report = enriched.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        grain.alias("grain"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return report.select("grain", *group_cols, *measures)


def compute_hourly_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the hourly count, min, max and approximate quantiles of each metric's finite values.

    Quantiles use mergeable sketches, so an hour's raw values are never shuffled to a single task.
    """

    def summarize_metric(metric: str) -> Column:
        value = finite_or_null(metric)
        estimates = percentile_approx(
            value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return struct(
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            estimates.alias("quantiles"),
        ).alias(metric)

    hourly = readings.groupBy(floor_time("ts", HOUR).alias("hour_start")).agg(
        *map(summarize_metric, METRICS)
    )
    quantiles = {name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)}
    return (
        hourly.select(
            "hour_start", unpivot_metrics(col("temperature"), col("humidity"))
        )
        .select("hour_start", "metric", "value.*")
        .filter(col("n_values") > 0)
        .withColumns(quantiles)
        .drop("quantiles")
    )


def find_high_volume_sensors(readings: DataFrame, share: float = 0.015) -> DataFrame:
    """Find sensors whose estimated fraction of the readings received in an hour exceeds `share`.

    Uses a frequent-items sketch instead of exact per-sensor counts. The sketch is sized so that
    the estimation error is less than `share / 4` times the hourly total.
    """
    top_k = math.ceil(2 / share)
    sketch = call_function("approx_top_k", col("sensor_id"), lit(top_k), lit(8 * top_k))
    hourly = (
        readings.filter(has("sensor_id"))
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(count("*").alias("n_total"), sketch.alias("top"))
    )
    return (
        hourly.select(
            "hour_start", "n_total", inline("top").alias("sensor_id", "approx_readings")
        )
        .filter(col("approx_readings") > share * col("n_total"))
        .select("hour_start", "sensor_id", "n_total", "approx_readings")
    )
