"""Run configuration for streaming jobs: checkpoint, trigger and state store sizing."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airwarden.settings import get_task_count
from airwarden.sources import storage

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STATE_PROVIDER_KEY = f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass"
_CHANGELOG_KEY = (
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    _CHANGELOG_KEY: "true",
    # Tracking the state row count would cost a lookup before every write.
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a join uses one RocksDB instance per partition instead of four.
    f"{_STREAMING_CONF_PREFIX}.join.stateFormatVersion": "3",
}

# With a changelog, every state store would keep its latest writes in memory after its task ends.
_BULK_BATCH_CONF = {_CHANGELOG_KEY: "false"}

# On a mounted file system the default checkpoint file manager spawns a process for every rename.
_MOUNTED_CHECKPOINT_CONF = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_CORES_PER_SMALL_STORE = 16

_settings_lock = threading.Lock()


class StateSize(Enum):
    """The expected size of a job's state."""

    NONE = auto()
    SMALL = auto()
    """A few rows per open window, regardless of input volume. Kept in memory, in few partitions."""
    LARGE = auto()
    """Grows with sensors or records. Kept on disk, with at least the shuffle partition count."""


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job. A run resumes from the previous one with the same `checkpoint`.

    With `catch_up`, the run processes the available input and terminates; otherwise it runs until
    stopped, triggering a micro-batch every `interval` or as soon as possible. `settings` are
    Spark settings for this run only, and override the job's own.

    `backlog` is the expected number of input rows in the largest micro-batch, and determines the
    partition count for large state. That count is fixed by the first run on a checkpoint.
    """

    checkpoint: str
    catch_up: bool = False
    interval: str = "0 seconds"
    settings: Mapping[str, str] = field(default_factory=dict)
    backlog: int = 0

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        state_size: StateSize = StateSize.NONE,
        default_settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start `writer`. `default_settings` apply only to keys that the session has not set."""
        cores = spark.sparkContext.defaultParallelism
        num_tasks = get_task_count(spark, self.backlog)
        is_bulk = state_size is StateSize.LARGE and num_tasks > cores
        defaults = {_SHUFFLE_PARTITIONS_KEY: str(cores), **(default_settings or {})}
        if (
            state_size is StateSize.LARGE
            and spark.conf.get(_STATE_PROVIDER_KEY, None) is None
        ):
            defaults |= _ROCKSDB_STATE_CONF
        if is_bulk:
            defaults |= _BULK_BATCH_CONF
        if storage.is_mounted(spark, self.checkpoint):
            defaults |= _MOUNTED_CHECKPOINT_CONF
        settings = {
            key: spark.conf.get(key, None) or value for key, value in defaults.items()
        }
        if state_size is StateSize.SMALL:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(
                max(2, cores // _CORES_PER_SMALL_STORE)
            )
        elif is_bulk:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(
                max(num_tasks, int(settings[_SHUFFLE_PARTITIONS_KEY]))
            )
        trigger = (
            {"availableNow": True}
            if self.catch_up
            else {"processingTime": self.interval}
        )
        # A query copies the session's settings on start, so they can be restored immediately.
        with _temporary_settings(spark, {**settings, **self.settings}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries on exit, even if the block raises."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call may return after a poll that listed the folder just before a file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise its exception if it failed."""
    with running(query):
        query.awaitTermination()
