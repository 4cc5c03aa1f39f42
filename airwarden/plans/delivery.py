"""Helpers that the built-in queries use to feed stored tables to streaming jobs."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from airwarden.functions.times import epoch_micros, from_epoch_micros
from airwarden.operators.wire import decode_readings
from airwarden.sources.storage import create_run_folder
from airwarden.sources.tables import read_table, get_table_path
from airwarden.sources.topics import FileTopics
from airwarden.streaming.backlog import RECORDS_PER_BATCH
from airwarden.streaming.replay import Replay, replaying
from airwarden.streaming.runs import StreamRun

_CATCH_UP_BATCHES = 10


class Workspace:
    """A new folder on shared storage for one query's output and checkpoint."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.folder = create_run_folder(spark, label)
        self.output = self.path("output")
        self.checkpoint = self.path("checkpoint")

    def path(self, name: str) -> str:
        """Return the path of `name` inside the workspace."""
        return f"{self.folder}/{name}"

    def catch_up(self, checkpoint: str = "checkpoint", backlog: int = 0) -> StreamRun:
        """Configure a run that processes all available data (`backlog` rows, if known) and stops."""
        return StreamRun(self.path(checkpoint), catch_up=True, backlog=backlog)

    def read_output(self, schema: str) -> DataFrame:
        """Read the Parquet table that a job wrote to `output`."""
        return self.spark.read.schema(schema).parquet(self.output)


def readings_topic(data_dir: str) -> FileTopics:
    """Return a data folder's `reading_records` table as file-backed topics."""
    return FileTopics(get_table_path(data_dir, "reading_records"))


def catch_up_limit(spark: SparkSession, source: FileTopics) -> int:
    """Return a rate limit that drains the backlog in ten batches, or the default if higher."""
    return max(
        RECORDS_PER_BATCH, math.ceil(source.read(spark).count() / _CATCH_UP_BATCHES)
    )


def mean_time(df: DataFrame, time_col: str) -> Column:
    """Return the mean of `time_col` over `df` as a scalar subquery."""
    mean_micros = avg(epoch_micros(col(time_col))).cast("bigint")
    return df.agg(from_epoch_micros(mean_micros)).scalar()


def replay_in_halves(
    df: DataFrame, time_col: str, split_at: Column | None = None
) -> AbstractContextManager[Replay]:
    """Stage `df` for a job that is stopped and restarted halfway through.

    The second half contains the rows whose `time_col` is after `split_at` (default: its mean).
    """
    is_later = col(time_col) > (
        mean_time(df, time_col) if split_at is None else split_at
    )
    return replaying(df, when(is_later, 2).otherwise(1))


def replay_readings_in_halves(
    spark: SparkSession, data_dir: str, *columns: str
) -> AbstractContextManager[Replay]:
    """Stage `ts` and `columns` of the decoded readings topic, split on `ts` to avoid late data."""
    records = read_table(spark, data_dir, "reading_records")
    readings = decode_readings(records).select("ts", *columns)
    return replay_in_halves(readings, "ts", mean_time(records, "appended_at"))
