"""Exact trailing means per sensor, for windows with any number of readings.

Spark recomputes a sliding frame for every row, so running totals are used instead. The totals
are decimals, which add and subtract without rounding. Expired values therefore leave no residual
error, and the result does not depend on how the readings are partitioned into blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, try_divide

from airwarden.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from airwarden.operators.joins import lookup_join
from airwarden.operators.ordered import (
    find_oversized_blocks,
    with_overlapping_blocks,
    with_block,
    with_running_aggregates,
)

# Types for a value below 1,000 with 15 decimal places, a reading count, and their product.
_VALUE = "decimal(18, 15)"
_COUNT = "decimal(15, 0)"
_TOTAL = "decimal(34, 15)"

_OUTPUT_COLUMNS = ("sensor_id", "ts", "value", "copies", "n_history", "total")


def trailing_means(readings: DataFrame, history_s: int) -> DataFrame:
    """Compute trailing statistics for each distinct `sensor_id`, `ts` and `value`.

    `copies` is the row's occurrence count. The trailing window covers the sensor's values in
    [`ts` - `history_s`, `ts`); `n_history` is their count and `baseline` is their mean. `excess`
    is `n_history * (value - baseline)` as an exact decimal. Values must be smaller than 1,000.
    """
    oversized_blocks = find_oversized_blocks(readings, ["sensor_id"], "ts")
    if oversized_blocks is None:
        totals = _trailing_sums_within_blocks(readings, history_s)
    else:
        non_skewed = lookup_join(readings, oversized_blocks, ["sensor_id"], "left_anti")
        skewed = lookup_join(readings, oversized_blocks, ["sensor_id"], "left_semi")
        totals = _trailing_sums_within_blocks(non_skewed, history_s).union(
            _trailing_sums_across_blocks(skewed, history_s)
        )
    measures = {
        "baseline": try_divide(col("total").cast("double"), "n_history"),
        "excess": _weighted_value("n_history") - col("total"),
    }
    return totals.withColumns(measures).drop("total")


def _weighted_value(count_col: str) -> Column:
    return col("value").cast(_VALUE) * col(count_col).cast(_COUNT)


def _deduplicate_with_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor_id", "ts", "value").agg(
        F.count("*").alias("copies")
    )


def _trailing_sums_within_blocks(readings: DataFrame, history_s: int) -> DataFrame:
    """Replicate the lookback rows into each block, then subtract two running totals."""
    block_window = Window.partitionBy("sensor_id", "block").orderBy("micros")
    preceding_frame = block_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = block_window.rangeBetween(
        Window.unboundedPreceding, -history_s * MICROS_PER_SECOND - 1
    )

    def trailing_sum(amount: Column, data_type: str) -> Column:
        running_sum, expired_sum = (
            F.sum(amount).over(frame).cast(data_type)
            for frame in (preceding_frame, expired_frame)
        )
        return running_sum - coalesce(expired_sum, lit(0))

    totals = {
        "n_history": trailing_sum(col("copies"), "bigint"),
        "total": trailing_sum(_weighted_value("copies"), _TOTAL),
    }
    block_rows = with_overlapping_blocks(
        _deduplicate_with_counts(readings), "ts", history_s
    )
    return block_rows.withColumns(totals).filter("owned").select(*_OUTPUT_COLUMNS)


def _trailing_sums_across_blocks(readings: DataFrame, history_s: int) -> DataFrame:
    """Compute trailing sums for windows too large for one task.

    Each value is added to a single running total and subtracted when it expires.
    """
    value, copies = col("value"), col("copies")

    def to_delta_events(df: DataFrame, count: Column) -> DataFrame:
        start_micros = epoch_micros(col("ts"))
        deltas = stack(
            lit(2),
            start_micros,
            count,
            start_micros + history_s * MICROS_PER_SECOND,
            -count,
        )
        events = df.select("sensor_id", value, deltas.alias("micros", "copies"))
        return events.withColumn("ts", from_epoch_micros(col("micros")))

    events = to_delta_events(_deduplicate_with_counts(readings), copies)
    totals = with_running_aggregates(
        with_block(events, to_delta_events(readings, lit(1)), ["sensor_id"], "ts"),
        ["sensor_id"],
        "micros",
        col("block"),
        F.sum,
        n_history=copies,
        total=_weighted_value("copies"),
    )
    total = col("total").cast(_TOTAL)
    return totals.filter(copies > 0).withColumn("total", total).select(*_OUTPUT_COLUMNS)
