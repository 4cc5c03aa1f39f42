"""Tests for file-backed topics and Kafka options. All hosts and credentials are fake."""

from datetime import UTC

import pytest

from airwarden import schemas
from airwarden.operators.wire import encode_readings
from airwarden.sources.topics import (
    FileTopics,
    KafkaTopics,
    from_kafka_columns,
    to_kafka_columns,
)
from tests.builders import at, readings, records, table
from tests.comparison import assert_rows_equal

# Schema returned by Spark's Kafka source.
KAFKA_RECORD_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    timestampType int, headers array<struct<key: string, value: binary>>
"""


def test_published_records_are_read_back_by_topic(spark, tmp_path):
    topics = FileTopics(str(tmp_path / "topics"))
    topics.prepare(spark)
    assert topics.read(spark).isEmpty()
    for topic in ("a", "b/c=d", "a"):
        topics.publish(records(spark, [b"\xff"], topic))
    assert_rows_equal(
        topics.read(spark, ["b/c=d"]).select("topic", "payload"), [("b/c=d", b"\xff")]
    )
    assert topics.read(spark).count() == 3


def test_streaming_and_batch_jobs_cannot_share_output_dir(spark, rig):
    sink = FileTopics(rig.output)
    stream_df = rig.stream(schemas.RECORD_SCHEMA)
    rig.run(
        lambda run: run.start(spark, sink.stream_writer(stream_df)),
        records(spark, ["x"]),
    )
    with pytest.raises(ValueError, match="belongs to a stream"):
        sink.publish(records(spark, ["y"]))
    with pytest.raises(ValueError, match="would hide"):
        FileTopics(rig.inbox).stream_writer(stream_df)


def test_kafka_reader_starts_at_earliest_offset_and_limits_micro_batch_size():
    kafka = KafkaTopics("a.example:9092,b.example:9092")
    assert kafka.reader_options(["x", "y"], streaming=True) == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "x,y",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "100",
    }
    assert "maxOffsetsPerTrigger" not in kafka.reader_options(["x"], streaming=False)
    with pytest.raises(ValueError):
        kafka.reader_options([], streaming=True)


def test_kafka_password_is_escaped_and_excluded_from_repr():
    security_options = {"kafka.security.protocol": "SASL_PLAINTEXT"}
    kafka = KafkaTopics("a.example:9092", "ann", 'made"up\\', options=security_options)
    options = kafka.client_options()
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="ann" password="made\"up\\";'
    )
    assert options["kafka.sasl.mechanism"] == "PLAIN"
    assert options["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert "made" not in repr(kafka)


def test_converted_kafka_rows_match_file_record_schema(spark):
    row = (b"k", b"v", "t", 3, 2**40, at(5).replace(tzinfo=UTC), 0)
    converted_df = from_kafka_columns(table(spark, KAFKA_RECORD_SCHEMA, [row]))
    assert converted_df.dtypes == records(spark, []).dtypes
    assert_rows_equal(converted_df, [(3, 2**40, at(5), b"k", b"v", None, "t")])
    output_df = to_kafka_columns(encode_readings(readings(spark, [])))
    assert output_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
