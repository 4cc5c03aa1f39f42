"""Exponential smoothing of series that are too long for one task.

A point's weight in the average decays with every later point and soon falls far below double
precision. A series can therefore be split into equal-length segments that are smoothed in
parallel, each with a warm-up over the preceding points.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, sequence, when

from airwarden.functions.times import truncating_div
from airwarden.operators.ordered import with_running_aggregates

# Points before the warm-up have a combined weight of e^-60; double precision is about e^-36.
_WARMUP_LOG_DECAY = 60

# Within a segment, values are divided by their decay factor; a double overflows at about e^709.
_SEGMENT_LOG_DECAY = 500


def with_ewma(
    points: DataFrame, key_col: str, time_col: str, value_col: str, weight: float
) -> DataFrame:
    """Add `smoothed`, the exponentially weighted moving average of `value_col` per key.

    `points` must have a `block` column and unique times per key. The average is initialized
    to the first value, and `weight` is the smoothing factor applied to each new value.
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    log_decay = -math.log(1 - weight)
    warmup_size = math.ceil(_WARMUP_LOG_DECAY / log_decay)
    segment_size = math.ceil(_SEGMENT_LOG_DECAY / log_decay)

    indexed = with_running_aggregates(
        points, [key_col], time_col, col("block"), F.sum, n_before=lit(1)
    )
    index = coalesce("n_before", lit(0))
    output_segment = truncating_div(index, segment_size)
    segments = sequence(
        output_segment, truncating_div(index + warmup_size, segment_size)
    )

    offset = index - greatest(col("stretch") * segment_size - warmup_size, lit(0))
    point_weight = when(offset == 0, 1.0).otherwise(weight)
    segment_window = Window.partitionBy(key_col, "stretch").orderBy(time_col)
    scaled_sum = F.sum(point_weight * col(value_col) / col("faded")).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        indexed.withColumn("stretch", explode(segments))
        .withColumn("faded", F.pow(1 - weight, offset))
        .withColumn("smoothed", col("faded") * scaled_sum)
        .filter(col("stretch") == output_segment)
        .drop("n_before", "stretch", "faded")
    )
