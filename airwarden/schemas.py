"""Explicit schemas for all inputs. Schema inference is never used.

All timestamp columns are UTC, stored without a time zone.
"""

# `topic` comes last so that unpartitioned and topic-partitioned tables have the same column order.
RECORD_SCHEMA = """
    partition_id bigint, record_offset bigint, appended_at timestamp_ntz,
    record_key binary, payload binary, headers array<struct<key: string, value: binary>>,
    topic string
"""

# The columns that identify a record.
POSITION_COLUMNS = ("topic", "partition_id", "record_offset")

ARCHIVED_READING_SCHEMA = """
    sensor_id bigint, ts timestamp_ntz, temperature double, humidity double,
    received_at timestamp_ntz
"""

# Rule file columns and their types, in CSV order.
RULE_COLUMNS = {
    "id": "int",
    "humidity_min": "double",
    "humidity_max": "double",
    "temperature_min": "double",
    "temperature_max": "double",
    "code": "string",
    "message": "string",
}

RULE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in {**RULE_COLUMNS, "id": "bigint"}.items()
)

RULE_REVISION_SCHEMA = "revision_id bigint, saved_at timestamp_ntz, csv_text string"

SENSOR_SCHEMA = "sensor_id bigint, building_id bigint, floor_no int, place string"
