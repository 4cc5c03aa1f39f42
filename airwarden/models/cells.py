"""Hourly cells, the common input of the temperature models.

A cell is one sensor's mean valid temperature in one UTC hour. A sensor has at most one cell per
hour regardless of its reporting rate, so downstream models are not skewed by high-volume sensors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airwarden.functions.metrics import clamped_mean, has, is_valid
from airwarden.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    period_number,
)


def filter_by_clock_skew(readings: DataFrame, tolerance_s: int = HOUR) -> DataFrame:
    """Keep readings whose event time and arrival time differ by at most `tolerance_s`."""
    lag = micros_between(col("ts"), col("received_at"))
    return readings.filter(F.abs(lag) <= tolerance_s * MICROS_PER_SECOND)


def aggregate_hourly(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean temperature `cell` and any `extra_aggs` per `sensor_id` and `hour_start`."""
    return (
        readings.filter(has("sensor_id") & is_valid("temperature"))
        .groupBy("sensor_id", floor_time("ts", HOUR).alias("hour_start"))
        .agg(clamped_mean("temperature").alias("cell"), *extra_aggs)
    )


def get_sensors_with_building(sensors: DataFrame) -> DataFrame:
    """Return `sensor_id` and `building_id` for registered sensors that have a building."""
    return sensors.filter(has("building_id")).select("sensor_id", "building_id")


def epoch_hour() -> Column:
    """Return `hour_start` as hours since the epoch."""
    return period_number("hour_start", HOUR)
