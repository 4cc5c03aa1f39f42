"""Topic ingestion: landing raw records and deduplicating producer retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, make_valid_utf8, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from airwarden import schemas
from airwarden.operators.wire import decode_readings
from airwarden.sources.stored import BatchTable
from airwarden.streaming.runs import StateSize, StreamRun

UNIQUE_READING_SCHEMA = """
    record_key string, sensor_id int, ts timestamp_ntz, temperature double, humidity double
"""


def landing_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table for `start_landing`."""
    return BatchTable(spark, path, schemas.RECORD_SCHEMA)


def start_landing(
    records: DataFrame, table: BatchTable, run: StreamRun
) -> StreamingQuery:
    """Write every record to `table` exactly once, unmodified, under its micro-batch ID."""
    return run.start(
        records.sparkSession, records.writeStream.foreachBatch(table.append)
    )


def unique_readings_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table for `start_deduplication`."""
    return BatchTable(spark, path, UNIQUE_READING_SCHEMA)


def start_deduplication(
    records: DataFrame, table: BatchTable, run: StreamRun
) -> StreamingQuery:
    """Deduplicate records by key and payload bytes, and append the readings to `table`.

    Records without a key are never deduplicated. A duplicate may arrive at any time, so every keyed
    record leaves a small state row on disk, with a SHA-256 digest in place of its payload.

    This uses an aggregation instead of `dropDuplicates` because partial aggregation combines
    duplicates before the shuffle, so a producer stuck in a retry loop cannot overload one task.
    A group is new if and only if all its records belong to the current micro-batch.
    """
    columns = ["record_key", "sensor_id", "ts", "temperature", "humidity"]
    has_key = col("record_key").isNotNull()
    keyed = decode_readings(records.filter(has_key)).select(
        *columns,
        unhex(sha2("payload", 256)).alias("digest"),
        current_timestamp().alias("batch_time"),
    )
    groups = keyed.groupBy(*columns, "digest").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    unkeyed = decode_readings(records.filter(~has_key))
    deduplicated = (
        groups.filter("is_new").select(*columns).union(unkeyed.select(*columns))
    )
    with_string_keys = deduplicated.withColumn(
        "record_key", make_valid_utf8(col("record_key").cast("string"))
    )
    writer = with_string_keys.writeStream.outputMode("update").foreachBatch(
        table.append
    )
    return run.start(records.sparkSession, writer, StateSize.LARGE)
