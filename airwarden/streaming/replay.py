"""Replay a stored table into a streaming job with explicit micro-batch boundaries.

The rows a watermark drops depend on the micro-batch boundaries. To reproduce an incident,
or to process a backlog incrementally, a table is staged in numbered slices. Each slice is
then moved atomically into a watched folder, so it becomes exactly one micro-batch, however
many files it has and however many tasks read it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airwarden.sources import storage
from airwarden.sources.stored import list_folder_numbers
from airwarden.sources.tables import empty_table, stream_parquet
from airwarden.sources.topics import FileTopics
from airwarden.streaming.runs import StreamRun, drain, running, await_termination

QueryStarter = Callable[[StreamRun], StreamingQuery]

# An empty batch between two slices would advance the watermark one batch early.
DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


@dataclass
class Replay:
    """A staged table with slices pending delivery. Created by `replaying`.

    `backlog` is the number of rows in its largest slice.
    """

    spark: SparkSession
    folder: str
    schema: str
    pending: list[int]
    backlog: int

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        return stream_parquet(self.spark, f"{self.folder}/inbox/*", self.schema)

    def as_topics(self) -> FileTopics:
        """Expose the delivered rows as topics. The rows must be topic records."""
        return FileTopics(f"{self.folder}/inbox/*")

    def deliver(self, slice_no: int) -> None:
        """Move a slice into the watched folder. No-op if it is empty or already delivered."""
        if slice_no in self.pending:
            staged_path = f"{self.folder}/staged/slice_no={slice_no}"
            storage.move(
                self.spark, staged_path, f"{self.folder}/inbox/slice{slice_no}"
            )
            self.pending.remove(slice_no)

    def as_batches(self, start_query: QueryStarter, checkpoint: str) -> None:
        """Replay the pending slices in order in a single run, one per micro-batch.

        A final empty micro-batch then emits the windows closed by the last slice.
        """
        query = start_query(
            StreamRun(
                checkpoint, settings=DISABLE_NO_DATA_BATCHES_CONF, backlog=self.backlog
            )
        )
        with running(query):
            for slice_no in list(self.pending):
                self.deliver_to(query, slice_no)
            empty_table(self.spark, self.schema).write.parquet(
                f"{self.folder}/inbox/end"
            )
            drain(query)

    def as_runs(self, start_query: QueryStarter, checkpoint: str) -> None:
        """Replay each pending slice in a separate run that resumes from the checkpoint."""
        for slice_no in list(self.pending) or [0]:
            self.deliver(slice_no)
            await_termination(
                start_query(StreamRun(checkpoint, catch_up=True, backlog=self.backlog))
            )

    def deliver_to(self, query: StreamingQuery, slice_no: int) -> None:
        """Deliver one slice and wait until the running `query` has processed it."""
        self.deliver(slice_no)
        drain(query)


@contextmanager
def replaying(
    rows: DataFrame, slice_no: Column, columns: Sequence[str] = ("*",)
) -> Iterator[Replay]:
    """Stage `columns` of `rows` in the shared folder, partitioned by non-null integer `slice_no`.

    Staging is a single pass without a shuffle. The staged copy is removed on exit.
    The shared folder must support atomic directory renames, as HDFS and mounted file systems do.
    """
    spark = rows.sparkSession
    with storage.scratch_folder(spark, "replay") as folder:
        sliced = rows.select(*columns, slice_no.cast("bigint").alias("slice_no"))
        sliced.write.partitionBy("slice_no").parquet(f"{folder}/staged")
        storage.make_folder(spark, f"{folder}/inbox")
        pending = list_folder_numbers(spark, f"{folder}/staged")
        staged = spark.read.schema("slice_no bigint").parquet(f"{folder}/staged")
        max_slice_rows = (
            staged.groupBy("slice_no").count().agg(F.max("count")).first()[0] or 0
        )
        yield Replay(
            spark,
            folder,
            sliced.drop("slice_no").schema.toDDL(),
            pending,
            max_slice_rows,
        )
