"""File-backed topics that assign partitions and offsets to records, as a broker would.

A topic is a sequence of loads. Each load is staged and then committed with a single rename, along
with a receipt that records every partition's end offset. A failed load therefore leaves no records
or offset gaps, and streaming and batch jobs can alternate writes to the same topic.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from itertools import groupby
from operator import attrgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from airwarden.functions.times import epoch_micros, from_epoch_micros
from airwarden.sources import storage
from airwarden.sources.stored import LoadMarkers, list_folder_numbers
from airwarden.sources.topics import FileTopics

_RECEIPT_FILE = "_receipt.json"
_RANGE_KEYS = ("topic", "partition_id", "task")
_SORT_COLUMNS = ("topic", "partition_id", "appended_at", "event_at", "turn")
_MIN_LONG = -(2**63)

# Enough bits to spread records with equal timestamps over all tasks. More only adds shuffle data.
_HASH_BITS = 24

# Spark sets this for each micro-batch. It is stable across runs that share a checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class _Receipt:
    """Commit metadata for a load: each partition's next offset and last append time in micros."""

    load_no: int = -1
    load_id: str | None = None
    ends: dict[str, list[int]] = field(default_factory=dict)

    def successor(self, load_id: str) -> "_Receipt":
        """Return the next load's receipt, initialized with the current end offsets."""
        return _Receipt(self.load_no + 1, load_id, dict(self.ends))

    def admit(self, task_range: Row) -> dict:
        """Reserve the next offsets for a range; return its offset shift and minimum append time."""
        partition = str(task_range.partition_id)
        offset, last_at = self.ends.get(partition, (0, _MIN_LONG))
        self.ends[partition] = [
            offset + task_range.n_records,
            max(last_at, task_range.last_at),
        ]
        keys = {name: task_range[name] for name in _RANGE_KEYS}
        return keys | {"shift": offset - task_range.first_turn, "since": last_at}


@dataclass(frozen=True)
class _TopicLog:
    """The commit log of one topic's loads."""

    spark: SparkSession
    folder: str

    def last_receipt(self) -> _Receipt:
        names = storage.list_names(self.spark, self.folder)
        if not all(name.startswith("load_") for name in names):
            raise ValueError(
                f"{self.folder} holds records that were not published in loads"
            )
        return self._receipt(
            max(list_folder_numbers(self.spark, self.folder), default=-1)
        )

    def has(self, load_id: str) -> bool:
        load_no = self._markers.attempt_of(load_id)
        return load_no is not None and self._receipt(load_no).load_id == load_id

    def commit(self, staging_dir: str, receipt: _Receipt) -> None:
        storage.write_text(
            self.spark, f"{staging_dir}/{_RECEIPT_FILE}", json.dumps(asdict(receipt))
        )
        self._markers.mark(receipt.load_id, receipt.load_no)
        storage.move(self.spark, staging_dir, f"{self.folder}/load_{receipt.load_no}")

    def _receipt(self, load_no: int) -> _Receipt:
        path = f"{self.folder}/load_{load_no}/{_RECEIPT_FILE}"
        if not storage.exists(self.spark, path):
            return _Receipt()
        return _Receipt(**json.loads(storage.read_text(self.spark, path)))

    @property
    def _markers(self) -> LoadMarkers:
        return LoadMarkers(self.spark, f"{self.folder}/_loads")


@dataclass(frozen=True)
class NumberedTopics(FileTopics):
    """`FileTopics` with `n_partitions` per topic and zero-based offsets, contiguous across loads.

    Records are partitioned by key, or by payload if the key is null. A record's append time is its
    `appended_at` if provided, otherwise the current time, but is never earlier than the preceding
    record's. Records with the same append time are ordered by `event_at`. If two writers race for
    the same topic, the second fails.
    """

    n_partitions: int = 8

    def __post_init__(self) -> None:
        if self.n_partitions < 1:
            raise ValueError("a topic needs at least one partition")

    def publish(
        self, records: DataFrame, load_id: str | None = None, **serializers: Column
    ) -> None:
        """Append `records` as one load, skipping topics that have already committed `load_id`.

        `record_key` and `payload` may be passed in a more compact form, with an expression in
        `serializers` that converts them to bytes. They stay compact during the sort and are
        serialized on write.
        """
        spark = records.sparkSession
        load_id = load_id or uuid.uuid4().hex
        self._refuse_stream_output(spark)
        if not all(
            name.startswith("topic=") for name in storage.list_names(spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds records that were not published in loads"
            )
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        key = coalesce(
            *[serializers.get(name, name) for name in ("record_key", "payload")]
        )
        with storage.scratch_folder(spark, "load") as scratch:
            sorted_df = storage.written_table(
                self._filed(self._queued(records, key)), scratch
            )
            receipts, offset_shifts = {}, []
            for name, ranges in groupby(
                _collect_task_ranges(sorted_df), attrgetter("topic")
            ):
                if not (log := self._log(spark, name)).has(load_id):
                    receipts[name] = receipt = log.last_receipt().successor(load_id)
                    offset_shifts += map(receipt.admit, ranges)
            if offset_shifts:
                output_df = _assign_offsets(sorted_df, offset_shifts).withColumns(
                    serializers
                )
                output_df.write.partitionBy("topic").parquet(
                    staging_dir, compression="zstd"
                )
        for folder in storage.list_names(spark, staging_dir):
            log = _TopicLog(spark, f"{self.path}/{folder}")
            log.commit(f"{staging_dir}/{folder}", receipts[_parse_topic_name(folder)])
        self.prepare(spark)

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        def publish_batch(batch: DataFrame, batch_no: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            # count() materializes the batch once and commits the state of every partition.
            with storage.held(batch):
                if batch.count():
                    self.publish(batch, f"{query_id}/{batch_no}")

        self.prepare(records.sparkSession)
        return records.writeStream.foreachBatch(publish_batch)

    def _log(self, spark: SparkSession, topic: str) -> _TopicLog:
        folders = {
            _parse_topic_name(folder): folder
            for folder in storage.list_names(spark, self.path)
        }
        return _TopicLog(spark, f"{self.path}/{folders.get(topic, '_new')}")

    def _queued(self, records: DataFrame, key: Column) -> DataFrame:
        """Range-partition and sort the records, numbering them consecutively per task in `turn`."""
        if "appended_at" not in records.columns:
            records = self._stamped(records)
        partition = pmod(xxhash64(key), lit(self.n_partitions))
        # The input partition id spreads even identical records and is stable across task retries.
        salt = shiftright(
            xxhash64(key, "payload", spark_partition_id()), 64 - _HASH_BITS
        )
        salted_df = records.withColumns({"partition_id": partition, "turn": salt})
        sort_cols = [name for name in _SORT_COLUMNS if name in salted_df.columns]
        sequence_cols = {
            "turn": monotonically_increasing_id(),
            "task": spark_partition_id(),
        }
        return (
            salted_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(sequence_cols)
        )


def _parse_topic_name(folder: str) -> str:
    return unquote(folder.removeprefix("topic="))


def _collect_task_ranges(sorted_df: DataFrame) -> list[Row]:
    """Collect sorted record ranges per partition and task (fewer rows than tasks + partitions)."""
    ranges = sorted_df.groupBy(*_RANGE_KEYS).agg(
        count("*").alias("n_records"),
        F.min("turn").alias("first_turn"),
        epoch_micros(F.max("appended_at")).alias("last_at"),
    )
    return sorted(ranges.collect())


def _assign_offsets(sorted_df: DataFrame, offset_shifts: list[dict]) -> DataFrame:
    shifts_df = sorted_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offset_shifts)
    )
    positions = {
        "record_offset": col("turn") + col("shift"),
        "appended_at": greatest("appended_at", from_epoch_micros(col("since"))),
    }
    joined_df = sorted_df.join(broadcast(shifts_df), list(_RANGE_KEYS))
    return joined_df.withColumns(positions).drop("turn", "task", "shift", "since")
