"""Queries that fit models to the archive in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airwarden.models import (
    anomalies,
    calibration,
    climates,
    forecasting,
    limits,
    zones,
)
from airwarden.operators.wire import decode_readings
from airwarden.plans.delivery import Workspace
from airwarden.sources.tables import read_table, stream_table
from airwarden.streaming.runs import await_termination
from airwarden.streaming.sensors import ANOMALY_SCHEMA, start_anomaly_detection

# Default train/test split: models are trained on data before this time and evaluated on the rest.
TEST_FROM = datetime(2025, 3, 5)


def sensor_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each building's sensors into zones with correlated temperatures."""
    sensors = read_table(spark, data_dir, "sensors")
    return zones.find_zones(read_table(spark, data_dir, "readings"), sensors)


def sensor_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each sensor's mean temperature for its constant bias relative to its building."""
    sensors = read_table(spark, data_dir, "sensors")
    return calibration.calibrate_bias(read_table(spark, data_dir, "readings"), sensors)


def sensor_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's drift relative to the others and flag those that need recalibration."""
    return calibration.fit_drift(read_table(spark, data_dir, "readings"))


def learn_thresholds(
    spark: SparkSession, data_dir: str, split_at: datetime = TEST_FROM
) -> DataFrame:
    """Fit per-sensor alert thresholds and report how often later readings breach them."""
    return limits.fit_limits(read_table(spark, data_dir, "readings"), split_at)


def forecast_sensor_temperature(
    spark: SparkSession, data_dir: str, split_at: datetime = TEST_FROM
) -> DataFrame:
    """Forecast each sensor's mean temperature one hour ahead."""
    return forecasting.forecast_temperature(
        read_table(spark, data_dir, "readings"), split_at
    )


def predict_heat_alerts(
    spark: SparkSession, data_dir: str, split_at: datetime = TEST_FROM
) -> DataFrame:
    """Predict the probability that a sensor within the heat threshold exceeds it next hour."""
    return forecasting.predict_heat(read_table(spark, data_dir, "readings"), split_at)


def cluster_sensor_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sensors into four climate types, each of which could have its own rules."""
    return climates.cluster_climates(read_table(spark, data_dir, "readings"))


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous readings in the topic using per-sensor profiles fitted to the archive."""
    workspace = Workspace(spark, "anomalies")
    profiles = anomalies.fit_profiles(read_table(spark, data_dir, "readings"))
    readings = decode_readings(stream_table(spark, data_dir, "reading_records"))
    await_termination(
        start_anomaly_detection(
            readings, profiles, workspace.output, workspace.catch_up()
        )
    )
    return workspace.read_output(ANOMALY_SCHEMA)
