"""Retire an alert job by flushing the final windows, which no later reading will close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from airwarden.functions.times import from_instant
from airwarden.jobs.publishing import find_unpublished_alerts
from airwarden.operators.rules import DEFAULT_ROUTES, Routes, build_routed_alerts
from airwarden.operators.wire import encode_alerts
from airwarden.sources import storage
from airwarden.sources.tables import empty_table
from airwarden.sources.topics import Topics

OPEN_WINDOW_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, t_avg double, h_avg double"
)

# Trailing fields of a window's aggregation state: the sum and count for each of its two means.
_MEAN_STATE_FIELDS = {
    "t_sum": "double",
    "t_count": "bigint",
    "h_sum": "double",
    "h_count": "bigint",
}


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read `OPEN_WINDOW_SCHEMA` rows from a stopped alert job's checkpoint without modifying it."""
    if not storage.exists(spark, f"{checkpoint}/metadata"):
        raise FileNotFoundError(f"{checkpoint} is not a checkpoint")
    if not storage.list_names(spark, f"{checkpoint}/commits"):
        return empty_table(spark, OPEN_WINDOW_SCHEMA)
    state = spark.read.format("statestore").load(checkpoint)
    dtypes = [field.dataType.simpleString() for field in state.schema["value"].dataType]
    if state.schema["key"].dataType.names != ["window"] or dtypes[-4:] != [
        *_MEAN_STATE_FIELDS.values()
    ]:
        raise ValueError(f"{checkpoint} is not the checkpoint of an alert job")
    # Spark uses the same field names for both means, so rename the fields by position.
    names = [*(f"other{i}" for i in range(len(dtypes) - 4)), *_MEAN_STATE_FIELDS]
    value_schema = ", ".join(
        f"{name}: {dtype}" for name, dtype in zip(names, dtypes, strict=True)
    )
    totals = col("value").cast(f"struct<{value_schema}>")
    return state.select(
        from_instant(col("key.window.start")).alias("window_start"),
        from_instant(col("key.window.end")).alias("window_end"),
        try_divide(totals["t_sum"], totals["t_count"]).alias("t_avg"),
        try_divide(totals["h_sum"], totals["h_count"]).alias("h_avg"),
    )


def flush_open_windows(
    checkpoint: str, rules: DataFrame, sink: Topics, routes: Routes = DEFAULT_ROUTES
) -> DataFrame:
    """Publish alerts for a stopped job's open windows to its `sink`, and return the windows.

    Flushing is idempotent and does not reprocess input records. Do not resume the job afterwards:
    it would close the same windows and emit duplicate alerts.
    """
    windows = storage.snapshot(read_open_windows(rules.sparkSession, checkpoint))
    sink.publish(
        encode_alerts(
            find_unpublished_alerts(
                build_routed_alerts(windows, rules, routes), sink, routes
            )
        )
    )
    return windows
