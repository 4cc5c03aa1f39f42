"""Detect anomalies against each sensor's joint distribution of temperature and humidity.

A reading can be anomalous even if neither value breaches a threshold, such as a hot, humid reading
in a room where high temperatures normally coincide with low humidity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, var_pop

from airwarden.functions.metrics import METRICS, has, is_valid
from airwarden.operators.joins import lookup_join

# The 99.9th percentile of the score for normally distributed readings.
ANOMALY_THRESHOLD = 13.8

_PROFILE_COLUMNS = ("t_mean", "h_mean", "t_variance", "h_variance", "covariance")


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a sensor id and valid temperature and humidity; no timestamp is needed."""
    return readings.filter(
        has("sensor_id") & is_valid("temperature") & is_valid("humidity")
    )


def fit_profiles(
    readings: DataFrame, min_readings: int = 30, max_squared_correlation: float = 0.999
) -> DataFrame:
    """Compute means and population covariance for sensors with an invertible covariance matrix."""
    by_sensor = filter_complete_readings(readings).groupBy("sensor_id")
    # Compare min and max, since rounding error can give a constant metric a tiny nonzero variance.
    t_varies, h_varies = (F.min(metric) < F.max(metric) for metric in METRICS)
    moments = by_sensor.agg(
        ((count("*") >= min_readings) & t_varies & h_varies).alias("has_enough"),
        avg("temperature").alias("t_mean"),
        avg("humidity").alias("h_mean"),
        var_pop("temperature").alias("t_variance"),
        var_pop("humidity").alias("h_variance"),
        covar_pop("temperature", "humidity").alias("covariance"),
    )
    is_invertible = col("covariance") ** 2 < (
        max_squared_correlation * col("t_variance") * col("h_variance")
    )
    valid_profiles = moments.filter(col("has_enough") & is_invertible)
    return valid_profiles.select("sensor_id", *_PROFILE_COLUMNS)


def score_readings(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `score`, the squared Mahalanobis distance, to batch or streaming readings.

    Incomplete readings and readings from sensors without a profile are dropped.
    """
    t_mean, h_mean, t_variance, h_variance, covariance = map(col, _PROFILE_COLUMNS)
    dt = col("temperature") - t_mean
    dh = col("humidity") - h_mean
    score = (dt * dt * h_variance - 2 * dt * dh * covariance + dh * dh * t_variance) / (
        t_variance * h_variance - covariance * covariance
    )
    joined = lookup_join(filter_complete_readings(readings), profiles, ["sensor_id"])
    return joined.withColumn("score", score).drop(*_PROFILE_COLUMNS)
