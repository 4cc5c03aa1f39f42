"""Separate sensor error (constant bias and slow drift) from the ambient temperature."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, regr_slope

from airwarden.models.cells import (
    epoch_hour,
    aggregate_hourly,
    get_sensors_with_building,
    filter_by_clock_skew,
)
from airwarden.operators.joins import fits_broadcast, lookup_join
from airwarden.operators.ranks import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from airwarden.sources.storage import snapshot

# About 32 MB of cells.
MAX_CELLS_PER_TASK = 1_000_000

_MEDIAN_BUCKET_WIDTH = 1 / 16


def calibrate_bias(
    readings: DataFrame,
    sensors: DataFrame,
    iterations: int = 10,
    max_cells_per_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Return each sensor's mean temperature before and after within-building bias correction.

    Each cell is modelled as the building's hourly level plus the sensor's bias. Raw means are
    not comparable because sensors report in different hours. Levels and biases are fitted
    alternately for `iterations` rounds, starting from zero bias.

    Buildings with at most `max_cells_per_task` cells are each fitted in a single task, with one
    shuffle in total. Larger buildings use joins and aggregations, which give the same result.
    """
    cells = snapshot(
        aggregate_hourly(filter_by_clock_skew(readings))
        .join(get_sensors_with_building(sensors), "sensor_id")
        .select("building_id", "sensor_id", epoch_hour().alias("hour"), "cell")
    )
    cell_counts = cells.groupBy("building_id").count()
    large_buildings = snapshot(
        cell_counts.where(col("count") > max_cells_per_task).select("building_id")
    )
    if large_buildings.isEmpty():
        biases = _fit_per_building(cells, iterations)
    else:
        small_building_cells = lookup_join(
            cells, large_buildings, ["building_id"], "left_anti"
        )
        large_building_cells = lookup_join(
            cells, large_buildings, ["building_id"], "left_semi"
        )
        biases = _fit_per_building(small_building_cells, iterations).union(
            _fit_distributed(snapshot(large_building_cells), iterations)
        )
    means = cells.groupBy("sensor_id", "building_id").agg(
        count("*").alias("n_hours"), avg("cell").alias("raw_mean")
    )
    calibrated = col("raw_mean") - col("bias")
    return (
        means.join(biases, "sensor_id")
        .withColumn("calibrated_mean", calibrated)
        .drop("bias")
    )


def _fit_per_building(cells: DataFrame, iterations: int) -> DataFrame:
    def fit_building(pdf: pd.DataFrame) -> pd.DataFrame:
        sensor_idx, sensor_ids = pd.factorize(pdf["sensor_id"])
        hour_idx, _ = pd.factorize(pdf["hour"])
        temperatures = pdf["cell"].to_numpy()
        bias = np.zeros(len(sensor_ids))
        for _ in range(iterations):
            level = np.bincount(
                hour_idx, temperatures - bias[sensor_idx]
            ) / np.bincount(hour_idx)
            bias = np.bincount(
                sensor_idx, temperatures - level[hour_idx]
            ) / np.bincount(sensor_idx)
        return pd.DataFrame({"sensor_id": sensor_ids, "bias": bias})

    return cells.groupBy("building_id").applyInPandas(
        fit_building, "sensor_id bigint, bias double"
    )


def _fit_distributed(cells: DataFrame, iterations: int) -> DataFrame:
    hour_keys = ["building_id", "hour"]
    biases = snapshot(cells.select("sensor_id").distinct().withColumn("bias", lit(0.0)))
    can_broadcast_biases = fits_broadcast(biases)
    can_broadcast_levels = fits_broadcast(cells.groupBy(*hour_keys).count())
    for _ in range(iterations):
        with_bias = lookup_join(
            cells, biases, ["sensor_id"], small=can_broadcast_biases
        )
        levels = with_bias.groupBy(*hour_keys).agg(
            avg(col("cell") - col("bias")).alias("level")
        )
        with_level = lookup_join(cells, levels, hour_keys, small=can_broadcast_levels)
        biases = snapshot(
            with_level.groupBy("sensor_id").agg(
                avg(col("cell") - col("level")).alias("bias")
            )
        )
    return biases


def fit_drift(
    readings: DataFrame, min_hours: int = 12, limit_per_day: float = 0.75
) -> DataFrame:
    """Estimate each sensor's drift relative to the fleet, in degrees per day.

    Drift is the least-squares slope of a sensor's cells minus the exact hourly fleet median.
    Weather also shifts the median and so cancels out, and the median is robust to a few faulty
    sensors.
    """
    cells = snapshot(aggregate_hourly(filter_by_clock_skew(readings)))
    median_bounds = values_at_ranks(
        cells.select("hour_start", col("cell").alias("value"), lit(1).alias("n")),
        ["hour_start"],
        _MEDIAN_BUCKET_WIDTH,
        {"lower": percentile_rank(50), "upper": upper_middle_rank},
    )
    medians = median_bounds.select(
        "hour_start", ((col("lower") + col("upper")) / 2).alias("median")
    )
    slope = regr_slope(col("cell") - col("median"), epoch_hour()) * 24
    return (
        lookup_join(cells, snapshot(medians), ["hour_start"])
        .groupBy("sensor_id")
        .agg(count("*").alias("n_hours"), slope.alias("drift_per_day"))
        .where(col("n_hours") >= min_hours)
        .withColumn("drifting", F.abs("drift_per_day") > limit_per_day)
    )
