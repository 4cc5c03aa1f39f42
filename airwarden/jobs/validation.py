"""Validation jobs that quarantine invalid reading records and rule lines with a reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from airwarden.functions.metrics import is_finite
from airwarden.operators.rule_csv import find_invalid_rule_lines, check_rule_files
from airwarden.operators.wire import decode_readings
from airwarden.sources import storage
from airwarden.sources.tables import conform_to_schema, empty_table

CLEAN_READING_SCHEMA = """
    topic string, partition_id bigint, record_offset bigint, appended_at timestamp_ntz,
    sensor_id int, ts timestamp_ntz, temperature double, humidity double
"""

QUARANTINED_RECORD_SCHEMA = (
    f"{CLEAN_READING_SCHEMA}, reason string, record_key binary, payload binary"
)


def get_quarantine_reason() -> Column:
    """Return the first validation failure for a decoded record, or null if it is valid.

    The checks catch records that the alert job would drop or that would corrupt its results.
    """
    return (
        when(coalesce(octet_length("payload"), lit(0)) == 0, "empty")
        .when(~col("is_json"), "not_json")
        .when(col("ts").isNull(), "no_time")
        .when(coalesce("temperature", "humidity").isNull(), "no_metric")
        .when(~is_finite("temperature") | ~is_finite("humidity"), "not_finite")
    )


def validate_and_split_records(records: DataFrame, output_dir: str) -> None:
    """Decode reading records once and split them into two tables under a new `output_dir`.

    `table=clean` holds the typed readings. `table=quarantine` holds the records flagged by
    `get_quarantine_reason`, with their raw bytes, so that they can be repaired and republished.
    """
    validated = decode_readings(records).withColumn("reason", get_quarantine_reason())
    is_invalid = col("reason").isNotNull()
    raw_columns = {
        name: when(is_invalid, col(name)) for name in ("record_key", "payload")
    }
    conformed = conform_to_schema(
        validated.withColumns(raw_columns), QUARANTINED_RECORD_SCHEMA
    )
    output = conformed.withColumn(
        "table", when(is_invalid, "quarantine").otherwise("clean")
    )
    output.write.partitionBy("table").parquet(output_dir)


def read_clean_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `CLEAN_READING_SCHEMA` rows written by `validate_and_split_records`."""
    return _read_output_table(spark, f"{output_dir}/table=clean", CLEAN_READING_SCHEMA)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `QUARANTINED_RECORD_SCHEMA` rows written by `validate_and_split_records`."""
    return _read_output_table(
        spark, f"{output_dir}/table=quarantine", QUARANTINED_RECORD_SCHEMA
    )


def _read_output_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def vet_rule_files(files: DataFrame, rejects_path: str) -> DataFrame:
    """Write invalid rule lines to a new table at `rejects_path` and return per-file results."""
    find_invalid_rule_lines(files).write.parquet(rejects_path)
    return check_rule_files(files)
