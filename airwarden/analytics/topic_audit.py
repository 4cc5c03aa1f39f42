"""Audits of a readings topic: payload field profiling and missing offset detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    reverse,
    shiftright,
    size,
    struct,
    when,
)

from airwarden.functions.json_fields import extract_field_types
from airwarden.operators.joins import lookup_join
from airwarden.operators.wire import is_canonical_reading, payload_text
from airwarden.sources.storage import snapshot
from airwarden.sources.topics import require_positions

# The fields of a canonical reading payload and their JSON types.
DECLARED_FIELDS = {
    "sensor_id": "number",
    "timestamp": "string",
    "temperature": "number",
    "humidity": "number",
}

_OFFSET_BLOCK_BITS = 16


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count records per top-level payload field and JSON type, with first and last seen times.

    This exposes schema drift, such as a renamed or quoted metric, that decoding silently turns
    into nulls. If an object has duplicate keys, the last value is used.
    """
    # Canonical payloads all have the same fields, so they are counted without being parsed.
    is_canonical = col("is_plain")
    parsed = records.withColumn("is_plain", is_canonical_reading()).withColumn(
        "fields", when(~is_canonical, extract_field_types(payload_text()))
    )
    schema_counts = parsed.groupBy("is_plain", "fields").agg(
        count("*").alias("n_records"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )
    canonical_fields = [
        struct(lit(name).alias("field_name"), lit(json_type).alias("json_kind"))
        for name, json_type in DECLARED_FIELDS.items()
    ]
    unique_fields = when(is_canonical, array(*canonical_fields)).otherwise(
        _deduplicate_fields(col("fields"))
    )
    return (
        schema_counts.select("*", inline(unique_fields))
        .groupBy("field_name", "json_kind")
        .agg(
            col("field_name").isin(*DECLARED_FIELDS).alias("declared"),
            F.sum("n_records").alias("n_records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["field_name"]

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return (
            array_position(reverse(names), field["field_name"]) == size(names) - index
        )

    has_duplicates = size(array_distinct(names)) < size(names)
    return when(has_duplicates, F.filter(fields, is_last_occurrence)).otherwise(fields)


def find_missing_offsets(
    records: DataFrame, block_bits: int = _OFFSET_BLOCK_BITS
) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival times of the adjacent records.

    Offsets are aggregated into blocks of 2^`block_bits`. The aggregates alone give the gaps
    between blocks, and their counts identify blocks with internal gaps. Only the records in
    those blocks are shuffled and sorted. A record without a position raises an error.
    """
    require_positions(records)
    partition_keys = ["topic", "partition_id"]
    block_keys = [*partition_keys, "block"]
    offsets = records.select(
        *partition_keys,
        shiftright("record_offset", block_bits).alias("block"),
        *[col("record_offset").alias(name) for name in ("lowest", "highest")],
        *[col("appended_at").alias(name) for name in ("lowest_at", "highest_at")],
    )
    blocks = snapshot(
        offsets.groupBy(*block_keys).agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            min_by("lowest_at", "lowest").alias("lowest_at"),
            max_by("highest_at", "highest").alias("highest_at"),
            count("*").alias("n_records"),
        )
    )
    blocks_with_gaps = blocks.filter(col("n_records") <= col("highest") - col("lowest"))
    candidate_offsets = lookup_join(
        offsets, blocks_with_gaps.select(*block_keys), block_keys, "left_semi"
    )
    return _find_gaps(blocks, partition_keys).union(
        _find_gaps(candidate_offsets, block_keys)
    )


def _find_gaps(ranges: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    offset_window = Window.partitionBy(*partition_keys).orderBy("lowest")
    first_missing = lag("highest").over(offset_window) + 1
    gaps = ranges.select(
        "topic",
        "partition_id",
        first_missing.alias("first_missing"),
        (col("lowest") - 1).alias("last_missing"),
        (col("lowest") - first_missing).alias("n_missing"),
        lag("highest_at").over(offset_window).alias("before_at"),
        col("lowest_at").alias("after_at"),
    )
    return gaps.filter(col("n_missing") > 0)
