"""Table sinks for streaming queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airwarden.sources.tables import conform_to_schema
from airwarden.streaming.runs import StateSize, StreamRun


def append_to_table(
    df: DataFrame,
    schema: str,
    output: str,
    run: StreamRun,
    state_size: StateSize = StateSize.NONE,
    default_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append the columns of `schema` to the Parquet table at `output`, exactly once."""
    writer = (
        conform_to_schema(df, schema)
        .writeStream.format("parquet")
        .option("path", output)
    )
    return run.start(
        df.sparkSession, writer.outputMode("append"), state_size, default_settings
    )
