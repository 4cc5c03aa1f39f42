"""Streaming jobs with table-backed state, for logic that processes each sensor's rows in order.

A per-key state function processes all of a key's new rows in one task, so a hot key bottlenecks
the whole job. Here each micro-batch runs as an ordinary batch job instead, which can pre-aggregate
and split a sensor across tasks. It receives the previous batch's pending rows and returns rows
with a `settled` flag. Settled rows are final; the rest are pending and serve as both provisional
results and state. Results and state are committed together in a single rename.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airwarden.sources.storage import held
from airwarden.sources.stored import BatchTable
from airwarden.streaming.runs import StreamRun

Step = Callable[[DataFrame, DataFrame], DataFrame]


def state_table(spark: SparkSession, path: str, schema: str) -> BatchTable:
    """Return a table with `schema` plus a `settled` partition column for pruning old state."""
    return BatchTable(spark, path, f"{schema}, settled boolean", ["settled"])


def start_with_state_table(
    stream: DataFrame,
    table: BatchTable,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    update_state: Step,
    run: StreamRun,
) -> StreamingQuery:
    """Append `update_state(state_df, pre_aggregate(batch_df))` to `table` for each micro-batch.

    The pre-aggregated rows are cached, so the source is read once even if they are reused.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        state_df = table.read_batch(batch_no - 1).filter(~col("settled"))
        with held(pre_aggregate(batch_df)) as aggregated_df:
            table.append(update_state(state_df, aggregated_df), batch_no)

    return run.start(
        stream.sparkSession, stream.writeStream.foreachBatch(process_batch)
    )


def read_current_rows(table: BatchTable) -> DataFrame:
    """Read the final rows from all batches and the pending rows from the latest batch."""
    batch_no = col("batch_no")
    last_batch_no = table.last_batch_no()
    return table.read().filter(
        (col("settled") & (batch_no < last_batch_no)) | (batch_no == last_batch_no)
    )
