"""Queries on sensor and fleet state and health, using the tables in a data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airwarden.analytics import fleet, sensor_faults, series
from airwarden.functions.metrics import METRICS
from airwarden.operators.wire import decode_readings
from airwarden.plans.delivery import (
    Workspace,
    replay_in_halves,
    mean_time,
    replay_readings_in_halves,
)
from airwarden.sources.tables import read_table
from airwarden.streaming import heat_alarms, sensors, silences


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's latest temperature and humidity, restarting halfway through the topic."""
    workspace = Workspace(spark, "latest-readings")
    table = sensors.latest_readings_table(spark, workspace.output)
    records = read_table(spark, data_dir, "reading_records").select(
        "appended_at", "payload"
    )
    with replay_in_halves(records, "appended_at") as replay:
        start = partial(
            sensors.start_latest_readings, decode_readings(replay.stream()), table
        )
        replay.as_runs(start, workspace.checkpoint)
    return table.read()


def stream_hysteresis_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise heat alarms above 40 degrees and clear them below 38, restarting halfway through."""
    workspace = Workspace(spark, "heat-alarms")
    table = heat_alarms.heat_alarm_table(spark, workspace.output)
    readings = read_table(spark, data_dir, "readings")
    temperatures = readings.drop("humidity")
    with replay_in_halves(
        temperatures, "ts", mean_time(readings, "received_at")
    ) as replay:
        start = partial(heat_alarms.start_heat_alarms, replay.stream(), table)
        replay.as_runs(start, workspace.checkpoint)
    return heat_alarms.read_heat_alarms(table)


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor reporting gaps of over 30 minutes in the topic, restarting halfway through."""
    workspace = Workspace(spark, "silences")
    table = silences.silence_table(spark, workspace.output)
    with replay_readings_in_halves(spark, data_dir, "sensor_id") as replay:
        start = partial(silences.start_silence_watch, replay.stream(), table)
        replay.as_runs(start, workspace.checkpoint)
    return silences.read_silences(table)


def stream_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in two batches and return each sensor's completed reporting sessions."""
    workspace = Workspace(spark, "sensor-runs")
    with replay_readings_in_halves(spark, data_dir, "sensor_id", *METRICS) as replay:
        start = partial(sensors.start_sensor_runs, replay.stream(), workspace.output)
        replay.as_batches(start, workspace.checkpoint)
    return workspace.read_output(sensors.SENSOR_RUN_SCHEMA)


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per sensor, including inactive and unregistered sensors."""
    registry = read_table(spark, data_dir, "sensors")
    return sensor_faults.build_health_report(
        read_table(spark, data_dir, "readings"), registry
    )


def sensor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sensors whose clock skew exceeds the watermark delay."""
    return sensor_faults.estimate_clock_skew(read_table(spark, data_dir, "readings"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a sensor repeatedly reported identical values."""
    return sensor_faults.detect_flatlines(read_table(spark, data_dir, "readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that deviate sharply from their sensor's trailing one-hour mean."""
    return sensor_faults.detect_spikes(read_table(spark, data_dir, "readings"))


def time_in_alert_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each sensor spent in each alert condition."""
    rules = read_table(spark, data_dir, "alert_rules")
    return series.compute_time_in_range(read_table(spark, data_dir, "readings"), rules)


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all sensors to a common five-minute grid, linearly interpolating short gaps."""
    return series.resample(read_table(spark, data_dir, "readings"))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each sensor's temperature."""
    return series.smooth_temperature(read_table(spark, data_dir, "readings"))


def building_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily temperature and humidity per floor, per building and overall."""
    registry = read_table(spark, data_dir, "sensors")
    return fleet.aggregate_climate_by_building(
        read_table(spark, data_dir, "readings"), registry
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly temperature and humidity quantiles across all sensors."""
    return fleet.compute_hourly_quantiles(read_table(spark, data_dir, "readings"))


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-volume sensors that dominate the fleet-wide means in each hour."""
    return fleet.find_high_volume_sensors(read_table(spark, data_dir, "readings"))
