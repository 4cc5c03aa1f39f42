"""Spark settings that tune partitioning and joins. None of them affects results."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size in bytes of the broadcast side of a join.
BROADCAST_LIMIT = Setting("spark.airwarden.broadcastLimitBytes", 16 * 2**20)

# Rows per salt bucket for a table's hot keys when falling back to a shuffle join.
ROWS_PER_SALT = Setting("spark.airwarden.rowsPerSalt", 1_000_000)

# Number of salt buckets for every key of a stream when falling back to a shuffle join.
STREAM_SALTS = Setting("spark.airwarden.streamSalts", 32)

# A block of one sensor's history is subdivided if it has more sub-second timestamps than this.
BLOCK_ROWS = Setting("spark.airwarden.blockRows", 100_000)

# Target rows per task for steps that hold their rows in memory.
ROWS_PER_TASK = Setting("spark.airwarden.rowsPerTask", 1_000_000)


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and averages at most `ROWS_PER_TASK` rows each."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK.of(spark)),
    )
