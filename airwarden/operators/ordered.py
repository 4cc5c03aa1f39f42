"""Skew-resistant operators for order-dependent processing within a key.

A window partitioned only by sensor sends the busiest sensor's entire history to one task.
These operators split each key's rows into blocks, process the blocks in parallel, and exchange
only the state that crosses block boundaries. The results are exact.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import NumericType

from airwarden.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    period_number,
    seconds,
    truncating_div,
)
from airwarden.operators.joins import lookup_join
from airwarden.settings import BLOCK_ROWS, get_task_count

Aggregate = Callable[[str], Column]

# Time span of one key's history that a task handles, unless the block is oversized.
BLOCK_S = 6 * HOUR

_SMALL_BLOCK_COUNT = 10_000
_COPIES_PER_CHUNK = 10_000


def find_oversized_blocks(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame | None:
    """Return `keys`, `block` and row count `crowd` of oversized blocks, or None if there are none.

    Only rows with fractional-second timestamps are counted, since `BLOCK_S` already bounds the
    number of distinct whole seconds in a block.
    """
    spark = df.sparkSession
    oversized = (
        df.filter(epoch_micros(col(time_col)) % MICROS_PER_SECOND != 0)
        .groupBy(*keys, _coarse_block(time_col).alias("block"))
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > BLOCK_ROWS.of(spark))
    )
    collected = oversized.limit(_SMALL_BLOCK_COUNT).toArrow()
    if collected.num_rows == _SMALL_BLOCK_COUNT:
        return oversized
    # The collected result is complete, so reuse it to avoid rescanning the input.
    return spark.createDataFrame(collected) if collected.num_rows else None


def with_block(
    points: DataFrame, source: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a time-ordered `block` ID that covers a bounded number of distinct timestamps per key.

    Oversized blocks are split into one-second blocks. `find_oversized_blocks` runs on `source`,
    the rows that `points` was aggregated from, because that needs only a scan.
    """
    blocked = points.withColumn("block", _coarse_block(time_col))
    oversized = find_oversized_blocks(source, keys, time_col)
    if oversized is None:
        return blocked
    block = when(col("crowd").isNull(), col("block")).otherwise(
        period_number(time_col, 1)
    )
    joined = lookup_join(blocked, oversized, [*keys, "block"], "left")
    return joined.withColumn("block", block).drop("crowd")


def _coarse_block(time_col: str) -> Column:
    return period_number(time_col, BLOCK_S) * BLOCK_S


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    agg_func: Aggregate,
    **values: Column,
) -> DataFrame:
    """Add each of `values` aggregated over the key's preceding rows, or null if there are none.

    `agg_func` is `F.max`, `F.min` or `F.sum`. Rows are ordered by `block` and then by `order_col`,
    which must not be null. Only a numeric `order_col` may have ties, and tied rows do not precede
    one another. Each block gets a seed row holding the aggregate of all preceding blocks, so it
    can be processed independently.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.partitionBy(*keys).orderBy("block").rowsBetween(*frame)
    window = Window.partitionBy(*keys, "block").orderBy(order_col)
    preceding_rows = (
        window.rangeBetween(*frame)
        if order_col in numeric_cols
        else window.rowsBetween(*frame)
    )

    # Referencing the same measures in both passes lets Spark reuse the shuffle that produces them.
    measures = [
        name
        for name in numeric_cols
        if name not in (*keys, order_col, "block", *values)
    ]
    blocked = df.withColumn("block", block).withColumns(values)
    totals = blocked.groupBy(*keys, "block").agg(
        *[agg_func(name).alias(name) for name in values],
        *[F.max(name).alias(name) for name in measures],
    )
    seed_rows = totals.withColumns(
        {name: agg_func(name).over(preceding_blocks) for name in values}
    )
    seeded = blocked.unionByName(seed_rows, allowMissingColumns=True)
    result = seeded.withColumns(
        {name: agg_func(name).over(preceding_rows) for name in values}
    )
    return result.filter(col(order_col).isNotNull()).drop("block")


def with_overlapping_blocks(
    df: DataFrame, time_col: str, back_s: int, block_s: int = BLOCK_S
) -> DataFrame:
    """Assign rows to overlapping blocks for a window with a lookback of at most `back_s`.

    Assumes that no block is oversized. Adds `micros` (epoch microseconds), `block` and `owned`.
    Rows near a boundary are replicated into the next block with `owned` set to false: partition
    the window by key and `block`, then filter on `owned`.
    """

    def block_at(shift_s: int) -> Column:
        shifted = col("micros") + shift_s * MICROS_PER_SECOND
        return floor_div(shifted, block_s * MICROS_PER_SECOND)

    with_micros = df.withColumn("micros", epoch_micros(col(time_col)))
    exploded = with_micros.withColumn(
        "block", explode(sequence(block_at(0), block_at(back_s)))
    )
    return exploded.withColumn("owned", col("block") == block_at(0))


def collapse_runs(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Aggregate],
    *,
    constant: Sequence[str] = (),
    max_gap_s: int | None = None,
    keep: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Collapse each key's points into maximal runs (gaps and islands).

    `points` must have a `block` column and distinct `time_col` values per key. A run ends when a
    `constant` column changes or the gap exceeds `max_gap_s`. The result has `keys`, `constant`,
    `run_start`, `run_end` and `measures`, each aggregated by its `F.sum`, `F.min` or `F.max`.
    `keep` filters the completed runs.

    Runs are first found within blocks. Only a block's first and last runs can cross a boundary,
    so only those are considered for merging across blocks.

    The partition count scales with the number of points. Counting evaluates `points`, so pass an
    upper bound as `n_rows` if one is cheaper to get.
    """
    run_filter = lit(True) if keep is None else keep
    n_partitions = get_task_count(
        points.sparkSession, points.count() if n_rows is None else n_rows
    )

    def merge_segments(
        segments: DataFrame, partition_col: str, across_blocks: bool
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("run_start")

        def previous(name: str) -> Column:
            return lag(name).over(window)

        # Runs already split within a block must not be merged in the cross-block pass.
        continues_run = (previous("block") != col("block")) == across_blocks
        for name in constant:
            continues_run &= previous(name) == col(name)
        if max_gap_s is not None:
            continues_run &= col("run_start") <= previous("run_end") + seconds(
                max_gap_s
            )
        at_boundary = previous("block").isNull() | lead("block").over(window).isNull()
        partitioned = segments.repartition(n_partitions, *keys, partition_col)
        flagged = partitioned.withColumns(
            {"opens": ~continues_run.eqNullSafe(True), "at_border": at_boundary}
        )
        run_no = F.sum(col("opens").cast("int")).over(window)
        is_singleton = col("opens") & lead("opens", default=True).over(window)
        numbered = flagged.withColumns({"run_no": run_no, "is_alone": is_singleton})
        # Filter complete single-segment runs early to avoid holding aggregation state for them.
        candidates = numbered.filter(~col("is_alone") | col("at_border") | run_filter)
        return candidates.groupBy(*keys, partition_col, "run_no", *constant).agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.max("at_border").alias("at_border"),
            *[agg_func(name).alias(name) for name, agg_func in measures.items()],
        )

    segments = points.withColumns(
        {"run_start": col(time_col), "run_end": col(time_col)}
    )
    block_runs = merge_segments(segments, "block", across_blocks=False).filter(
        col("at_border") | run_filter
    )
    # Boundary runs share a null `lane` so they can merge; interior runs stay partitioned by block.
    keyed_runs = block_runs.withColumn("lane", when(~col("at_border"), col("block")))
    runs = merge_segments(keyed_runs, "lane", across_blocks=True).filter(run_filter)
    return runs.select(*keys, *constant, "run_start", "run_end", *measures)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, which must be at least 1.

    Large counts are split into chunks and repartitioned before they are exploded.
    """
    n_copies = col(count_col)
    chunk_ids = sequence(lit(0), truncating_div(n_copies - 1, _COPIES_PER_CHUNK))
    chunk_size = least(
        n_copies - col("chunk") * _COPIES_PER_CHUNK, lit(_COPIES_PER_CHUNK)
    )
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunked = df.withColumn("chunk", explode(chunk_ids)).repartition(n_partitions)
    repeated = chunked.withColumn("copy", explode(sequence(lit(1), chunk_size)))
    return repeated.drop(count_col, "chunk", "copy")
