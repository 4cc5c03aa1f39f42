"""Test the skew-resistant operators against simple per-key reference implementations."""

import math
import random
from collections import Counter
from itertools import groupby
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, signum, spark_partition_id

from airwarden.functions.times import period_number
from airwarden.operators.components import link_to_lowest
from airwarden.operators.joins import fits_broadcast, lookup_join
from airwarden.operators.ordered import (
    collapse_runs,
    with_overlapping_blocks,
    repeat_rows,
    with_block,
    with_running_aggregates,
)
from airwarden.operators.ranks import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from airwarden.operators.smoothing import with_ewma
from airwarden.operators.trailing import trailing_means
from airwarden.settings import BROADCAST_LIMIT
from tests.builders import at, table
from tests.comparison import assert_rows_equal

POINT_SCHEMA = "key int, time timestamp_ntz, value bigint"

# Generates mappings of (key, second) to value.
_series_strategy = st.dictionaries(
    st.tuples(st.integers(0, 1), st.integers(-60, 60)), st.integers(0, 1), min_size=60
)


def create_points_df(spark, series, block_s=10):
    points_df = table(
        spark,
        POINT_SCHEMA,
        [(key, at(second), v) for (key, second), v in series.items()],
    )
    return points_df.withColumn("block", period_number("time", block_s))


@pytest.mark.usefixtures("either_join", "small_blocks")
def test_with_block_splits_only_oversized_blocks_of_subsecond_rows(spark):
    series = {(key, n * gap): 0 for key, gap in ((0, 0.25), (1, 1)) for n in range(40)}
    points_df = create_points_df(spark, series | {(0, -0.5): 0, (0, -100): 0}).drop(
        "block"
    )
    blocked_rows = (
        with_block(points_df, points_df, ["key"], "time")
        .orderBy("key", "time")
        .collect()
    )
    block_keys = [(row.key, row.block) for row in blocked_rows]
    assert block_keys == sorted(block_keys)
    assert [len(list(rows)) for _, rows in groupby(block_keys)] == [2, *[4] * 10, 40]


@given(_series_strategy)
def test_running_totals_span_block_boundaries(spark, series):
    block = col("block")
    totals_df = with_running_aggregates(
        create_points_df(spark, series), ["key"], "time", block, F.sum, t=col("value")
    )

    def sum_preceding(key, second):
        preceding = [v for (k, s), v in series.items() if k == key and s < second]
        return sum(preceding) if preceding else None

    assert_rows_equal(
        totals_df, [(k, at(s), v, sum_preceding(k, s)) for (k, s), v in series.items()]
    )


@given(_series_strategy)
def test_overlapping_blocks_cover_full_lookback_window(spark, series):
    blocked_df = with_overlapping_blocks(
        create_points_df(spark, series), "time", 12, block_s=10
    )
    lookback_window = (
        Window.partitionBy("key", "block")
        .orderBy("micros")
        .rangeBetween(-12_000_000, 0)
    )
    counts_df = blocked_df.withColumn("n", count("*").over(lookback_window)).filter(
        "owned"
    )
    expected = [
        (key, at(second), sum((key, second + step) in series for step in range(-12, 1)))
        for key, second in series
    ]
    assert_rows_equal(counts_df.select("key", "time", "n"), expected)


@given(_series_strategy, st.sampled_from([1, 4, 25]), st.sampled_from([None, 2]))
def test_collapse_runs_is_independent_of_block_size(spark, series, block_s, max_gap_s):
    expected = []
    for (key, value), group in groupby(
        sorted(series), lambda point: (point[0], series[point])
    ):
        runs = []
        for _, second in group:
            if not runs or second - runs[-1][-1] > (max_gap_s or math.inf):
                runs.append([])
            runs[-1].append(second)
        expected += [
            (key, value, at(r[0]), at(r[-1]), len(r)) for r in runs if len(r) > 1
        ]
    result_df = collapse_runs(
        create_points_df(spark, series, block_s).withColumn("n", lit(1)),
        ["key"],
        "time",
        {"n": F.sum},
        constant=["value"],
        max_gap_s=max_gap_s,
        keep=col("n") > 1,
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("bucket_width", [0.5, 7, 1000])
def test_ranks_are_exact_for_any_bucket_width(spark, bucket_width):
    rng = random.Random(1)
    keys = [0] * 200 + [1, 2, 2]
    rows = [(key, rng.randint(-40, 40) / 2, rng.choice([1, 1, 90])) for key in keys]
    expected = []
    for key in range(3):
        values = sorted(value for k, value, n in rows if k == key for _ in range(n))
        n = len(values)
        quantiles = values[math.ceil(n * 95 / 100) - 1], values[n // 2]
        expected.append(
            (
                key,
                n,
                values[0],
                values[-1],
                sum(value < 0 for value in values),
                *quantiles,
            )
        )
    summary_df = values_at_ranks(
        table(spark, "key int, value double, n bigint", rows),
        ["key"],
        bucket_width,
        {"p95": percentile_rank(95), "middle": upper_middle_rank},
        {"n_negative": col("value") < 0},
    )
    assert_rows_equal(summary_df, expected)


@pytest.mark.parametrize(
    ("weight", "block_s"), [(0.2, 50), (0.2, 9000), (0.9, 900), (0.001, 700)]
)
def test_blockwise_ewma_matches_sequential_ewma(spark, weight, block_s):
    rng = random.Random(5)
    series = {(0, second): rng.randint(-299, 299) for second in range(5000)} | {
        (1, 0): 30
    }
    ewma_by_key, expected = {}, []
    for (key, second), value in series.items():
        ewma_by_key[key] = weight * value + (1 - weight) * ewma_by_key.get(key, value)
        expected.append((key, at(second), value, ewma_by_key[key]))
    smoothed_df = with_ewma(
        create_points_df(spark, series, block_s), "key", "time", "value", weight
    )
    assert_rows_equal(smoothed_df, expected)


@pytest.mark.usefixtures("small_blocks")
def test_trailing_means_match_reference_for_low_and_high_frequency_sensors(spark):
    rng = random.Random(6)
    rows = [
        (sensor, rng.randrange(-60, 60) * spacing, round(rng.uniform(20, 21), 1))
        for sensor, spacing in [(1, 1), (2, 0.25)] * 150
    ]
    expected = []
    for (sensor, now, value), row_count in Counter(rows).items():
        history = [v for s, time, v in rows if s == sensor and now - 5 <= time < now]
        expected.append(
            (sensor, at(now), value, row_count, fmean(history) if history else None)
        )
    timestamped_rows = [(sensor, at(time), value) for sensor, time, value in rows]
    values_df = table(
        spark, "sensor_id int, ts timestamp_ntz, value double", timestamped_rows
    )
    assert_rows_equal(
        trailing_means(values_df, 5).drop("n_history", "excess"), expected
    )


def test_repeat_rows_produces_requested_counts(spark):
    counts = [(1, 1), (2, 10_000), (3, 25_001)]
    repeated_df = repeat_rows(table(spark, "key int, n bigint", counts), "n")
    assert_rows_equal(repeated_df.groupBy("key").count(), counts)


def test_connected_components_resolve_long_chains(spark):
    chain = list(range(1, 60))
    random.Random(2).shuffle(chain)
    pairs = [*zip(chain, chain[1:]), (100, 101), (101, 102), (100, 102)]
    edges_df = table(
        spark, "node bigint, root bigint", [(max(pair), min(pair)) for pair in pairs]
    )
    expected = [(node, 1) for node in range(2, 60)] + [(101, 100), (102, 100)]
    assert_rows_equal(link_to_lowest(edges_df), expected)


@pytest.mark.usefixtures("either_join")
def test_connected_components_link_star_graph_to_lowest_node(spark):
    star_edges = [(max(node, 50), min(node, 50)) for node in range(100) if node != 50]
    edges_df = table(spark, "node bigint, root bigint", star_edges)
    assert_rows_equal(link_to_lowest(edges_df), [(node, 0) for node in range(1, 100)])


def test_fits_broadcast_uses_actual_data_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT.key, "1000")
    assert fits_broadcast(table(session, "text string", []))
    assert fits_broadcast(table(session, "text string", [["short"], [None]]))
    assert not fits_broadcast(table(session, "text string", [["long" * 300]]))
    assert not fits_broadcast(
        table(session, "numbers array<int>", [[list(range(500))]])
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    facts_df = table(spark, "key int", [[1]] * 50 + [[2], [3], [None]]).repartition(5)
    lookup_df = table(
        spark, "key int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    facts_df = spark.range(0, 3_200_000, numPartitions=32).withColumn(
        "key", signum("id")
    )
    joined_df = lookup_join(
        facts_df, table(spark, "key double, name string", [(1, "hot")]), ["key"]
    )
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("id")
    )
    partition_sizes = [row.n for row in partition_stats_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("partitions", "row"), [(1, "id"), (32, "0")], ids=["together", "copies"]
)
def test_lookup_join_distributes_hot_key_from_single_partition_or_duplicate_rows(
    spark, partitions, row
):
    facts_df = spark.range(0, 3200, numPartitions=partitions).selectExpr(
        f"{row} AS id", "1 AS key"
    )
    joined_df = lookup_join(
        facts_df, table(spark, "key int, name string", [(1, "hot")]), ["key"]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_sizes.total() == 3200 and max(partition_sizes.values()) < 1600
