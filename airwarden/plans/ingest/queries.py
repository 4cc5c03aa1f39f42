"""Queries that move data between a data folder's readings topic and its archive."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    octet_length,
)
from pyspark.sql.streaming import StreamingQuery

from airwarden.analytics import job_tuning, topic_audit
from airwarden.functions.times import utc_literal
from airwarden.jobs import publishing, validation
from airwarden.jobs.archive import ArchiveRollups, ReadingArchive
from airwarden.operators import wire
from airwarden.plans.delivery import (
    Workspace,
    catch_up_limit,
    replay_in_halves,
    readings_topic,
)
from airwarden.schemas import POSITION_COLUMNS
from airwarden.sources.numbered_topics import NumberedTopics
from airwarden.sources.tables import read_table
from airwarden.sources.topics import FileTopics, Topics
from airwarden.streaming import intake
from airwarden.streaming.backlog import run_rate_limited
from airwarden.streaming.runs import StreamRun

# The archive is published in two loads: readings received before this cutoff, then the rest.
SECOND_LOAD_FROM = datetime(2025, 3, 5)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to the readings topic and return the records with parsed payloads."""
    sink = FileTopics(Workspace(spark, "publish").output)
    publishing.publish_readings(read_table(spark, data_dir, "readings"), sink)
    key = col("record_key").cast("string")
    return sink.read(spark).select(
        "topic", key, wire.payload_text(), _published_reading_fields()
    )


def publish_with_offsets(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Publish the archive in two loads and return the records with their partitions and offsets."""
    sink = NumberedTopics(Workspace(spark, "publish-loads").output)
    readings = read_table(spark, data_dir, "readings")
    is_early = col("received_at") < utc_literal(split_at)
    publishing.publish_load(readings.filter(is_early), sink, "earlier")
    publishing.publish_load(readings.filter(~is_early), sink, "later")
    key = col("record_key").cast("string")
    return (
        sink.read(spark)
        .select(*POSITION_COLUMNS, "appended_at", key, _published_reading_fields())
        .withColumn("time_text", col("time_text").cast("timestamp_ntz"))
        .withColumnRenamed("time_text", "ts")
    )


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a typed reading, with nulls for unparseable fields."""
    readings = wire.decode_readings(read_table(spark, data_dir, "reading_records"))
    return readings.select(
        *POSITION_COLUMNS, "sensor_id", "ts", "temperature", "humidity"
    )


def stream_topic_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in rate-limited micro-batches and return each record's batch number."""
    workspace = Workspace(spark, "intake")
    source = readings_topic(data_dir)
    table = intake.landing_table(spark, workspace.output)

    def start(limited_source: Topics, run: StreamRun) -> StreamingQuery:
        return intake.start_landing(limited_source.stream(spark, ()), table, run)

    run_rate_limited(
        spark, source, (), start, workspace.catch_up(), catch_up_limit(spark, source)
    )
    size = octet_length("payload").alias("payload_bytes")
    return table.read().select(*POSITION_COLUMNS, size, "batch_no")


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries in the readings topic, restarting halfway through."""
    workspace = Workspace(spark, "dedupe")
    table = intake.unique_readings_table(spark, workspace.output)
    with replay_in_halves(
        read_table(spark, data_dir, "reading_records"), "appended_at"
    ) as replay:
        start = partial(intake.start_deduplication, replay.stream(), table)
        replay.as_runs(start, workspace.checkpoint)
    return table.read().drop("batch_no")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid and quarantined records, and return the latter with reasons."""
    output = Workspace(spark, "quarantine").output
    validation.validate_and_split_records(
        read_table(spark, data_dir, "reading_records"), output
    )
    size = coalesce(octet_length("payload"), lit(0)).alias("payload_bytes")
    return validation.read_quarantine(spark, output).select(
        *POSITION_COLUMNS, "reason", "sensor_id", size
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, and when each was first seen."""
    return topic_audit.profile_payload_fields(
        read_table(spark, data_dir, "reading_records")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return topic_audit.find_missing_offsets(
        read_table(spark, data_dir, "reading_records")
    )


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the worst-case number of readings dropped by each candidate watermark delay."""
    readings = wire.decode_readings(read_table(spark, data_dir, "reading_records"))
    return job_tuning.estimate_watermark_losses(readings)


def intake_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the alert job's backlog under each candidate rate limit."""
    return job_tuning.estimate_backlog_by_limit(
        read_table(spark, data_dir, "reading_records")
    )


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive, merge the topic into it, and return one reading per sensor and time."""
    archive = ReadingArchive(spark, Workspace(spark, "archive").output)
    archive.merge_readings(read_table(spark, data_dir, "readings"), load_no=0)
    archive.merge_records(read_table(spark, data_dir, "reading_records"), load_no=1)
    return archive.table.read()


def downsample_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily per-sensor rollups of the archive, and return both."""
    rollups = ArchiveRollups(spark, Workspace(spark, "tiers").output)
    rollups.condense(read_table(spark, data_dir, "readings"))
    return rollups.read()


def _published_reading_fields() -> Column:
    """Parse the four fields of a published reading, preserving the archive's 64-bit sensor ids."""
    schema = "sensor_id bigint, timestamp string, temperature double, humidity double"
    fields = inline(array(from_json(wire.payload_text(), schema)))
    return fields.alias("sensor_id", "time_text", "temperature", "humidity")
