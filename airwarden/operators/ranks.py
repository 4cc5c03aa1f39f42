"""Exact medians and percentiles of groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from airwarden.functions.times import truncating_div
from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot

# Maps a group's size to a 1-based position in ascending order.
Rank = Callable[[Column], Column]


def percentile_rank(percent: int) -> Rank:
    """Return the nearest-rank function ceil(`percent` * n / 100); 50 gives the lower median."""
    return lambda size: truncating_div(size * percent + 99, 100)


def upper_middle_rank(size: Column) -> Column:
    """Return the rank of the median, or of the upper median if `size` is even."""
    return truncating_div(size, 2) + 1


def values_at_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    bucket_width: float,
    ranks: Mapping[str, Rank],
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact order statistics per group from a `histogram` of `value` and frequency `n`.

    The result has `keys`, `n_values`, `min_value`, `max_value`, the value at each of `ranks`,
    and the number of values matching each condition in `tallies`.

    The first pass counts values in buckets of `bucket_width` to find the bucket containing each
    rank. The second pass shuffles and sorts the distinct values of only those buckets.
    """
    tallies = tallies or {}
    bucketed = histogram.withColumn("bucket", floor(col("value") / bucket_width))
    buckets = bucketed.groupBy(*keys, "bucket").agg(
        F.sum("n").alias("n_inside"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *[
            F.sum(col("n") * cond.cast("int")).alias(name)
            for name, cond in tallies.items()
        ],
    )

    running_window = Window.partitionBy(*keys).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "n_values": F.sum("n_inside").over(group_window),
        "min_value": F.min("min_value").over(group_window),
        "max_value": F.max("max_value").over(group_window),
        **{name: F.sum(name).over(group_window) for name in tallies},
    }
    n_below = col("n_below")
    n_inside = col("n_inside")
    positions = {name: rank(col("n_values")) for name, rank in ranks.items()}
    contains_rank = [
        pos.between(n_below + 1, n_below + n_inside) for pos in positions.values()
    ]
    cumulative = buckets.withColumns(
        {"n_below": F.sum(n_inside).over(running_window) - n_inside, **totals}
    )
    target_buckets = snapshot(cumulative.filter(reduce(or_, contains_rank)))

    candidates = (
        lookup_join(
            bucketed,
            target_buckets.select(*keys, "bucket"),
            [*keys, "bucket"],
            "left_semi",
        )
        .groupBy(*keys, "bucket", "value")
        .agg(F.sum("n").alias("n"))
        .join(target_buckets, [*keys, "bucket"])
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    ranked = candidates.withColumn("n_up_to", n_below + F.sum("n").over(bucket_window))
    rank_aggs = [
        F.min(when(col("n_up_to") >= pos, col("value"))).alias(name)
        for name, pos in positions.items()
    ]
    return ranked.groupBy(*keys, *totals).agg(*rank_aggs)
