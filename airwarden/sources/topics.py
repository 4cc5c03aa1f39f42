"""Topics backed by a Kafka cluster or a folder of Parquet files.

Both backends return records with the columns of `schemas.RECORD_SCHEMA` and accept `topic`,
`record_key`, `payload` and optionally `headers`, so the same job code runs on either. A record may
also include its event time as `event_at`, which lets the file backend skip files by day on read.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from airwarden import schemas
from airwarden.functions.metrics import has
from airwarden.functions.times import DAY, from_instant, period_number
from airwarden.sources import storage
from airwarden.sources.tables import stream_parquet

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

# Stored records may also include their event day, which is used for file skipping.
_STORED_RECORD_SCHEMA = f"event_day bigint, {schemas.RECORD_SCHEMA}"


class Topics(Protocol):
    """The interface for reading from and publishing to a topic backend."""

    def read(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Read all records currently in `topics`.

        If `days` is given, records published with an `event_at` on other days may be skipped.
        """

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read `topics` as a single stream, starting from the earliest available record."""

    def prepare(self, spark: SparkSession) -> None:
        """Initialise the backend so that it can be read before anything is published."""

    def publish(self, records: DataFrame) -> None:
        """Publish a batch of records, routing each by its `topic` column."""

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that routes each record by its `topic` column."""


@dataclass(frozen=True)
class FileTopics:
    """Topics stored as Parquet under `path`, one subfolder each. Streaming writes are exactly-once.

    An unpartitioned table with a `topic` column, such as a broker export, can also be read.
    An empty topic list reads all topics. Writes need no shuffle and do not assign partitions or
    offsets; use `NumberedTopics` to assign both.
    """

    path: str
    max_files_per_batch: int | None = None

    def read(
        self,
        spark: SparkSession,
        topics: Sequence[str] = (),
        days: Collection[int] | None = None,
    ) -> DataFrame:
        stored_df = spark.read.schema(_STORED_RECORD_SCHEMA).parquet(self.path)
        event_day = col("event_day")
        if days is not None:
            stored_df = stored_df.filter(event_day.isNull() | event_day.isin(*days))
        return self._only(stored_df, topics)

    def stream(self, spark: SparkSession, topics: Sequence[str] = ()) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return self._only(
            stream_parquet(spark, self.path, _STORED_RECORD_SCHEMA, options), topics
        )

    def prepare(self, spark: SparkSession) -> None:
        storage.make_folder(spark, self.path)

    def publish(self, records: DataFrame) -> None:
        self._refuse_stream_output(records.sparkSession)
        writer = self._filed(self._stamped(records)).write
        writer.mode("append").partitionBy("topic").parquet(self.path)

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        spark = records.sparkSession
        if not self._is_stream_output(spark) and storage.list_names(spark, self.path):
            raise ValueError(
                f"{self.path} holds files that a stream's file log would hide"
            )
        writer = self._filed(self._stamped(records)).writeStream.format("parquet")
        return (
            writer.outputMode("append").partitionBy("topic").option("path", self.path)
        )

    def _refuse_stream_output(self, spark: SparkSession) -> None:
        if self._is_stream_output(spark):
            raise ValueError(
                f"{self.path} belongs to a stream; readers would not see other files"
            )

    def _is_stream_output(self, spark: SparkSession) -> bool:
        return storage.exists(spark, f"{self.path}/_spark_metadata")

    @staticmethod
    def _only(stored_df: DataFrame, topics: Sequence[str]) -> DataFrame:
        records = stored_df.drop("event_day")
        return records.filter(col("topic").isin(*topics)) if topics else records

    @staticmethod
    def _stamped(records: DataFrame) -> DataFrame:
        return records.withColumn("appended_at", from_instant(current_timestamp()))

    @staticmethod
    def _filed(records: DataFrame) -> DataFrame:
        if "event_at" not in records.columns:
            return records
        return records.withColumn("event_day", period_number("event_at", DAY)).drop(
            "event_at"
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster, with at-least-once writes. Requires Spark's Kafka connector.

    If `username` is set, the client authenticates with SASL/PLAIN. Offsets deleted by retention
    are skipped. `options` are passed to the connector and override all other settings.
    """

    bootstrap_servers: str
    username: str | None = None
    password: str = field(default="", repr=False)
    security_protocol: str = "SASL_SSL"
    max_records_per_batch: int | None = 100
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def client_options(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        options = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options |= {
                "kafka.security.protocol": self.security_protocol,
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": f"{_PLAIN_LOGIN_MODULE} required {credentials};",
            }
        return {**options, **self.options}

    def reader_options(self, topics: Sequence[str], streaming: bool) -> dict[str, str]:
        """Return the connector options for reading `topics`."""
        if not topics:
            raise ValueError("name at least one topic to subscribe to")
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
        }
        if streaming and self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options | self.client_options()

    def read(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        days: Collection[int] | None = None,
    ) -> DataFrame:
        options = self.reader_options(topics, streaming=False)
        return from_kafka_columns(spark.read.load(format="kafka", **options))

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        options = self.reader_options(topics, streaming=True)
        return from_kafka_columns(spark.readStream.load(format="kafka", **options))

    def prepare(self, spark: SparkSession) -> None:
        """Do nothing, as topics are created by the cluster's administrators."""

    def publish(self, records: DataFrame) -> None:
        writer = to_kafka_columns(records).write.format("kafka").mode("append")
        writer.options(**self.client_options()).save()

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        writer = (
            to_kafka_columns(records).writeStream.format("kafka").outputMode("append")
        )
        return writer.options(**self.client_options())


def require_positions(records: DataFrame) -> None:
    """Raise `ValueError` if any record lacks its topic, partition or offset."""
    if n_missing := records.filter(~has(*schemas.POSITION_COLUMNS)).count():
        raise ValueError(f"{n_missing} record(s) have no partition or offset")


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map Kafka source columns to the record schema."""
    return messages.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        from_instant(col("timestamp")).alias("appended_at"),
        col("key").alias("record_key"),
        col("value").alias("payload"),
        "headers",
        "topic",
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Map records to Kafka sink columns. The sink routes each row by its `topic` column."""
    renamed_df = records.withColumnsRenamed({"record_key": "key", "payload": "value"})
    return renamed_df.drop("event_at", "appended_at")


def _quote_jaas_value(text: str) -> str:
    """Escape `text` as a JAAS string literal, so quotes in a password cannot terminate it early."""
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
