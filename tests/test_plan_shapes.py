"""Test that physical query plans scale to large inputs."""

import re

import pytest

from airwarden.analytics.sensor_faults import detect_flatlines
from airwarden.plans.catalog import all_queries, get_reference_sql
from tests.builders import at, readings
from tests.comparison import assert_matches_sql, assert_rows_equal

QUERIES = all_queries()

SERIES_QUERIES = ["stuck_sensors", "temperature_spikes", "smoothed_temperature"]

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Provide a function that runs a named query and returns its final physical plan."""

    def get_executed_plan(name):
        result_df = QUERIES[name](spark, data_dir("sf0.001"))
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def extract_shuffle_keys(plan):
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_window_alerts_shuffle_only_partial_aggregates(plan_of):
    plan = plan_of("window_alerts")
    assert len(extract_shuffle_keys(plan)) == 1
    assert "partial_avg" in plan and "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(ts)]" in plan
    assert (
        "ReadSchema: struct<ts:timestamp_ntz,temperature:double,humidity:double>"
        in plan
    )
    assert not any(pattern in plan for pattern in UNSCALABLE_PLAN_PATTERNS)


def test_temperature_alerts_read_only_payload_and_avoid_python_udfs(plan_of):
    plan = plan_of("temperature_alerts")
    assert "ReadSchema: struct<payload:binary>" in plan
    assert plan.count("from_json(ArrayType") == 1
    assert not any(pattern in plan for pattern in UNSCALABLE_PLAN_PATTERNS)


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_series_queries_scan_once_and_aggregate_by_block_before_sensor_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert ["sensor_id", "block"] in extract_shuffle_keys(plan)
    for shuffle_input in re.findall(
        r"- Exchange hashpartitioning\(sensor_id#\w+, \d+\).*\n(.*)", plan
    ):
        assert re.search(r"Aggregate\(keys=\[sensor_id#\w+, block#\w+\]", shuffle_input)
    assert not any(pattern in plan for pattern in UNSCALABLE_PLAN_PATTERNS)


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    "name", [*SERIES_QUERIES, "time_in_alert_range", "stream_hysteresis_alarms"]
)
def test_results_match_reference_when_oversized_blocks_are_split(spark, data_dir, name):
    query = QUERIES[name]
    input_dir = data_dir("awkward")
    assert_matches_sql(query(spark, input_dir), get_reference_sql(query), input_dir)


@pytest.mark.usefixtures("small_tasks")
def test_flatline_detection_scales_partitions_with_input_size(spark):
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    # The flatline has a single point on each side of a block boundary.
    flatline_rows = [(1, -1, 20, 50), (1, 0, 20, 50)]
    varying_rows = [
        (1, second, 20 + second, 50) for second in range(1, 2 * n_partitions - 1)
    ]
    result_df = detect_flatlines(
        readings(spark, flatline_rows + varying_rows), min_points=2
    )
    assert_rows_equal(result_df, [(1, at(-1), at(0), 2, 20.0, 50.0)])
    assert result_df.rdd.getNumPartitions() == n_partitions


def test_watermark_sizing_joins_counts_to_one_row_per_pane(plan_of):
    plan = plan_of("watermark_sizing")
    assert re.search(r"Scan ExistingRDD\[appended_at#\w+,time_s#\w+,count#\w+\]", plan)
    assert re.search(r"Scan ExistingRDD\[pane#\w+,closings#\w+\]", plan)


def test_top_sensors_apply_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("alert_top_sensors"))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "stream_alerts",
        "stream_sustained_alerts",
        "stream_anomaly_scores",
        "masked_sensor_alerts",
        "alert_top_sensors",
        "clipped_window_means",
        "offset_gaps",
        "watermark_sizing",
        "reconcile_site_alerts",
        "sensor_drift_fit",
        "learn_thresholds",
    ],
)
def test_results_match_reference_with_broadcasts_disabled(spark, data_dir, name):
    query = QUERIES[name]
    input_dir = data_dir("awkward")
    assert_matches_sql(query(spark, input_dir), get_reference_sql(query), input_dir)
