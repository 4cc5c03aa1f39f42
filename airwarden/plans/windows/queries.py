"""Batch and streaming queries that compute window means from the tables in a data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airwarden.analytics import shared_means
from airwarden.functions.times import HOUR, period_number
from airwarden.operators import windows
from airwarden.operators.wire import decode_readings
from airwarden.plans.delivery import Workspace
from airwarden.sources.tables import read_table, stream_table
from airwarden.streaming import means
from airwarden.streaming.replay import replaying
from airwarden.streaming.runs import await_termination


def window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's fleet-wide means in one-minute windows that slide every 30 seconds."""
    return windows.window_means(read_table(spark, data_dir, "readings"))


def stream_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic at once, so no readings are late, and return the finalized windows."""
    workspace = Workspace(spark, "final-means")
    readings = decode_readings(stream_table(spark, data_dir, "reading_records"))
    await_termination(
        means.start_final_means(readings, workspace.output, workspace.catch_up())
    )
    return workspace.read_output(means.WINDOW_MEAN_SCHEMA)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in hourly batches, dropping late readings, and return finalized windows."""
    workspace = Workspace(spark, "late-data")
    records = read_table(spark, data_dir, "reading_records")
    with replaying(records, period_number("appended_at", HOUR), ["payload"]) as replay:
        start = partial(
            means.start_final_means, decode_readings(replay.stream()), workspace.output
        )
        replay.as_batches(start, workspace.checkpoint)
    return workspace.read_output(means.WINDOW_MEAN_SCHEMA)


def stream_guarded_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's window means in six-hour batches, quarantining future-dated rows."""
    workspace = Workspace(spark, "guarded-means")
    archive = read_table(spark, data_dir, "readings")
    with replaying(archive, period_number("received_at", 6 * HOUR)) as replay:
        readings = replay.stream()
        start = partial(means.start_guarded_means, readings, workspace.output)
        replay.as_batches(start, workspace.checkpoint)
        run = workspace.catch_up("quarantine-checkpoint")
        await_termination(
            means.start_clock_quarantine(readings, workspace.path("quarantine"), run)
        )
    return workspace.read_output(means.WINDOW_MEAN_SCHEMA)


def stream_upsert_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in six-hour batches, upserting window means to include late readings."""
    workspace = Workspace(spark, "current-means")
    table = means.current_means_table(spark, workspace.output)
    records = read_table(spark, data_dir, "reading_records").select(
        "appended_at", "payload"
    )
    with replaying(records, period_number("appended_at", 6 * HOUR)) as replay:
        start = partial(
            means.start_current_means, decode_readings(replay.stream()), table
        )
        replay.as_batches(start, workspace.checkpoint)
    return table.read()


def stream_approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct sensor count for each finalized window of the topic."""
    workspace = Workspace(spark, "active-sensors")
    readings = decode_readings(stream_table(spark, data_dir, "reading_records"))
    await_termination(
        means.start_active_sensor_counts(
            readings, workspace.output, workspace.catch_up()
        )
    )
    return workspace.read_output(means.ACTIVE_SENSORS_SCHEMA)


def sensor_balanced_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window means that weight each sensor equally, alongside the unweighted means."""
    return shared_means.compute_sensor_balanced_means(
        read_table(spark, data_dir, "readings")
    )


def masked_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each sensor breached a rule while the fleet-wide mean did not."""
    rules = read_table(spark, data_dir, "alert_rules")
    return shared_means.find_masked_alerts(
        read_table(spark, data_dir, "readings"), rules
    )


def alert_top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three sensors contributing to each alert raised by the built-in rules."""
    return shared_means.find_top_contributors(read_table(spark, data_dir, "readings"))


def blind_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps: consecutive windows in which no alert could fire for a metric."""
    return shared_means.find_coverage_gaps(read_table(spark, data_dir, "readings"))


def clipped_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per window after up to five sigma-clipping iterations."""
    return shared_means.compute_sigma_clipped_means(
        read_table(spark, data_dir, "readings")
    )
