"""Rate limiting by records per micro-batch for jobs that read file-backed topics.

Spark can limit only the number of files, and a file may contain any number of records. Unconsumed
records are therefore staged as micro-batches and moved into a watched folder one at a time.
Staged batches and their end offsets are stored in the job's checkpoint folder. Each step is a
single rename, so a job stopped at any point resumes without data loss or duplicates.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright, struct
from pyspark.sql.streaming import StreamingQuery

from airwarden import schemas
from airwarden.functions.times import truncating_div
from airwarden.operators.joins import lookup_join
from airwarden.operators.ordered import with_running_aggregates
from airwarden.sources import storage
from airwarden.sources.stored import list_folder_numbers
from airwarden.sources.tables import empty_table
from airwarden.sources.topics import FileTopics, KafkaTopics, Topics, require_positions
from airwarden.streaming.replay import DISABLE_NO_DATA_BATCHES_CONF
from airwarden.streaming.runs import StreamRun, drain, running, await_termination

Job = Callable[[Topics, StreamRun], StreamingQuery]

RECORDS_PER_BATCH = 100

_PARTITION_KEYS = ["topic", "partition_id"]
_CONSUMED_OFFSETS_SCHEMA = "topic string, partition_id bigint, taken_until bigint"
_POLL_INTERVAL_S = 1

# Each task ranks at most 2^18 consecutive offsets, or about as many records of the global queue.
_BLOCK_BITS = 18

# Two digits in this base distinguish all fractions whose denominators are smaller than the base.
_FRACTION_BASE = 10**12


def assign_micro_batches(records: DataFrame, max_records: int) -> DataFrame:
    """Add a `portion` column that assigns records to micro-batches of at most `max_records`.

    The k-th of a partition's n records, by offset, has sort key k / n, with ties broken by topic
    and partition. Each partition's share of a batch is thus proportional to its backlog, and offset
    gaps do not count towards the limit. Only positions are sorted; the full records get their
    batch from a range join on offset.
    """
    offset = col("record_offset")
    n_before = coalesce("n_before", lit(0))
    offset_block = shiftright(offset, _BLOCK_BITS).alias("stretch")
    positions = records.select(*schemas.POSITION_COLUMNS)
    partition_sizes = storage.snapshot(
        positions.groupBy(*_PARTITION_KEYS).agg(count("*").alias("size"))
    )
    n_blocks = ((partition_sizes.agg(F.sum("size")).first()[0] or 0) >> _BLOCK_BITS) + 1

    one = lit(1)
    ranked_df = with_running_aggregates(
        positions, _PARTITION_KEYS, "record_offset", offset_block, F.sum, n_before=one
    )
    sort_key = struct(
        *_fraction_sort_keys(n_before + 1, col("size")), *_PARTITION_KEYS
    ).alias("turn")
    queue_df = lookup_join(ranked_df, partition_sizes, _PARTITION_KEYS).select(
        sort_key, offset
    )
    queue_block = truncating_div(col("turn.first"), _FRACTION_BASE // n_blocks)
    offset_ranges = storage.snapshot(
        with_running_aggregates(queue_df, [], "turn", queue_block, F.sum, n_before=one)
        .select(
            "turn.*",
            offset,
            offset_block,
            truncating_div(n_before, max_records).alias("portion"),
        )
        .groupBy(*_PARTITION_KEYS, "stretch", "portion")
        .agg(F.min(offset).alias("lowest"), F.max(offset).alias("highest"))
    )
    in_range = offset.between(col("lowest"), col("highest"))
    join_keys = [*_PARTITION_KEYS, "stretch"]
    batched_df = lookup_join(
        records.select("*", offset_block), offset_ranges, join_keys, condition=in_range
    )
    return batched_df.select(*records.columns, "portion")


def _fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Encode a fraction as two integer sort keys that preserve its exact ordering."""
    scaled = numerator.cast("decimal(20, 0)") * _FRACTION_BASE
    return [
        truncating_div(scaled, denominator).alias("first"),
        truncating_div(scaled % denominator * _FRACTION_BASE, denominator).alias(
            "second"
        ),
    ]


@dataclass(frozen=True)
class _Backlogs:
    """Pending records staged as micro-batches, with a new backlog each time the job catches up."""

    spark: SparkSession
    folder: str

    @property
    def inbox(self) -> str:
        return f"{self.folder}/inbox"

    def stage(self, records: DataFrame, max_records: int) -> bool:
        """Stage records after the last backlog as micro-batches. Return whether there were any."""
        require_positions(records)
        backlog_no, backlog_path = self._last()
        consumed_offsets = empty_table(self.spark, _CONSUMED_OFFSETS_SCHEMA)
        if backlog_path:
            consumed_offsets = self.spark.read.schema(_CONSUMED_OFFSETS_SCHEMA).parquet(
                f"{backlog_path}/taken"
            )
            is_consumed = col("record_offset") <= col("taken_until")
            records = lookup_join(
                records, consumed_offsets, _PARTITION_KEYS, "left_anti", is_consumed
            )
        if records.isEmpty():
            return False
        staging_path = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        assign_micro_batches(records, max_records).write.partitionBy("portion").parquet(
            f"{staging_path}/portions"
        )
        offsets = consumed_offsets.union(
            records.select(*schemas.POSITION_COLUMNS)
        ).groupBy(*_PARTITION_KEYS)
        offsets.agg(F.max("taken_until").alias("taken_until")).write.parquet(
            f"{staging_path}/taken"
        )
        # A final empty micro-batch emits the windows closed by the last data batch.
        empty_table(self.spark, schemas.RECORD_SCHEMA).write.parquet(
            f"{staging_path}/portions/portion={2**62}"
        )
        storage.move(
            self.spark,
            staging_path,
            f"{self.folder}/backlogs/backlog_no={backlog_no + 1}",
        )
        return True

    def deliver_to(self, query: StreamingQuery) -> None:
        """Feed staged micro-batches to a running query, waiting for each to be processed."""
        backlog_no, backlog_path = self._last()
        drain(query)
        for batch_no in (
            list_folder_numbers(self.spark, f"{backlog_path}/portions")
            if backlog_path
            else ()
        ):
            if not query.isActive:
                return
            batch_path = f"{backlog_path}/portions/portion={batch_no}"
            storage.move(
                self.spark, batch_path, f"{self.inbox}/{backlog_no}-{batch_no}"
            )
            drain(query)

    def _last(self) -> tuple[int, str | None]:
        backlog_numbers = list_folder_numbers(self.spark, f"{self.folder}/backlogs")
        if not backlog_numbers:
            return -1, None
        return (
            backlog_numbers[-1],
            f"{self.folder}/backlogs/backlog_no={backlog_numbers[-1]}",
        )


def run_rate_limited(
    spark: SparkSession,
    source: Topics,
    topics: Sequence[str],
    start_query: Job,
    run: StreamRun,
    max_records: int = RECORDS_PER_BATCH,
) -> None:
    """Run the query from `start_query` on `topics`, with at most `max_records` per micro-batch.

    A `catch_up` run returns after processing the available records; other runs keep polling for
    new ones. The Kafka source applies the limit itself. Rate-limited file sources need positions
    to resume, so a record without one is an error. A limit of 0 disables rate limiting.
    """
    if max_records < 0:
        raise ValueError("the limit must not be negative")
    if isinstance(source, KafkaTopics):
        return await_termination(
            start_query(replace(source, max_records_per_batch=max_records), run)
        )
    backlogs = _Backlogs(spark, f"{run.checkpoint}/intake")
    was_limited = storage.exists(spark, backlogs.inbox)
    if storage.list_names(spark, f"{run.checkpoint}/offsets") and was_limited != bool(
        max_records
    ):
        raise ValueError(f"{run.checkpoint} cannot switch its limit on or off")
    if not max_records:
        return await_termination(start_query(source, run))
    storage.make_folder(spark, backlogs.inbox)
    live_run = replace(
        run, catch_up=False, settings={**DISABLE_NO_DATA_BATCHES_CONF, **run.settings}
    )
    query = start_query(FileTopics(f"{backlogs.inbox}/*"), live_run)
    with running(query):
        backlogs.deliver_to(query)
        while query.isActive:
            if backlogs.stage(source.read(spark, topics), max_records):
                backlogs.deliver_to(query)
            elif not run.catch_up:
                query.awaitTermination(_POLL_INTERVAL_S)
            if run.catch_up:
                return
        query.awaitTermination()
