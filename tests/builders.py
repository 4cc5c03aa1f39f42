"""Builders for test timestamps, payloads and DataFrames, plus a streaming job harness."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airwarden import schemas
from airwarden.sources.tables import stream_parquet
from airwarden.streaming.runs import StreamRun, await_termination

RULE_HEADER = (
    "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message"
)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after the start of 2024, or None if `seconds` is None."""
    return (
        None if seconds is None else datetime(2024, 1, 1) + timedelta(seconds=seconds)
    )


def _encode_json_number(value: float | None) -> float | str | None:
    return value if value is None or math.isfinite(value) else json.dumps(value)


def reading_json(
    sensor_id: int | None,
    ts: datetime | None,
    temperature: float | None,
    humidity: float | None,
) -> str:
    """Serialize a sensor reading as a well-formed JSON payload."""
    body = {
        "sensor_id": sensor_id,
        "timestamp": ts and ts.isoformat(sep=" "),
        "temperature": _encode_json_number(temperature),
        "humidity": _encode_json_number(humidity),
    }
    return json.dumps(body)


def alert_json(
    start: datetime,
    code: str | None,
    t_avg: float | None = 45.0,
    h_avg: float | None = 50.0,
    emitted_at: datetime | None = None,
) -> str:
    """Serialize an alert in the JSON format produced by the alert job."""
    body = {
        "window": {
            "start": start.isoformat(),
            "end": (start + timedelta(minutes=1)).isoformat(),
        },
        "t_avg": _encode_json_number(t_avg),
        "h_avg": _encode_json_number(h_avg),
        "code": code,
        "message": "check the room",
        "timestamp": emitted_at and emitted_at.isoformat(timespec="milliseconds") + "Z",
    }
    non_null_fields = {name: value for name, value in body.items() if value is not None}
    return json.dumps(non_null_fields, separators=(",", ":"))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing trailing fields with nulls."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Archived readings from (sensor, seconds, temperature, humidity), received without delay."""
    timestamped_rows = [
        (sensor, at(seconds), t, h, at(seconds or 0)) for sensor, seconds, t, h in rows
    ]
    return table(spark, schemas.ARCHIVED_READING_SCHEMA, timestamped_rows)


def records(
    spark: SparkSession,
    payloads: Iterable[str | bytes | None],
    topic: str = "climate_readings",
    first_offset: int = 0,
) -> DataFrame:
    """Create topic records with null keys, consecutive offsets and timestamps one second apart."""
    encoded_payloads = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    rows = [
        (0, offset, at(offset), None, payload, None, topic)
        for offset, payload in enumerate(encoded_payloads, first_offset)
    ]
    return table(spark, schemas.RECORD_SCHEMA, rows)


def reading_records(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Records of the readings topic from (sensor, seconds, temperature, humidity)."""
    return records(
        spark, [reading_json(s, at(seconds), t, h) for s, seconds, t, h in rows]
    )


class StreamingJobHarness:
    """Manage the input, output and checkpoint directories of a streaming job across restarts."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark = spark
        self.inbox = str(base_dir / "inbox")
        self.output = str(base_dir / "output")
        self.checkpoint = base_dir / "checkpoint"
        Path(self.inbox).mkdir(parents=True)

    def stream(self, schema: str = schemas.ARCHIVED_READING_SCHEMA) -> DataFrame:
        """Read the input directory as a streaming DataFrame."""
        return stream_parquet(self.spark, self.inbox, schema)

    def send(self, df: DataFrame) -> None:
        """Append `df` to the input directory as a single Parquet file."""
        df.coalesce(1).write.mode("append").parquet(self.inbox)

    def run(
        self, start_query: Callable[[StreamRun], StreamingQuery], *input_dfs: DataFrame
    ) -> StreamingQuery:
        """Write `input_dfs`, start the query and wait for it to process all available data."""
        for df in input_dfs:
            self.send(df)
        query = start_query(StreamRun(str(self.checkpoint), catch_up=True))
        await_termination(query)
        return query

    def forget_last_commit(self) -> None:
        """Delete the latest commit log entry to simulate a crash just before the batch commits."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def read(self, schema: str) -> DataFrame:
        """Read the Parquet table at `output`."""
        return self.spark.read.schema(schema).parquet(self.output)
