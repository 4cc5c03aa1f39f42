"""Test the batch reports against hand-computed results and check their invariants."""

import math
import random
from fractions import Fraction
from statistics import mean, pstdev

import pytest

from airwarden import schemas
from airwarden.analytics import (
    alert_history,
    fleet,
    job_tuning,
    rule_history,
    rule_tuning,
    sensor_faults,
    series,
    shared_means,
    topic_audit,
)
from airwarden.operators.rules import default_rules
from airwarden.operators.windows import WindowConfig
from airwarden.settings import BLOCK_ROWS
from tests.builders import RULE_HEADER, at, readings, table
from tests.comparison import assert_rows_equal

ALERT_SCHEMA = """
    topic string, window_start timestamp_ntz, code string, t_avg double, h_avg double,
    window_end timestamp_ntz, appended_at timestamp_ntz, emitted_at timestamp_ntz
"""


def means(spark, rows):
    """Window means from (start in seconds, temperature, humidity)."""
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, t_avg double, h_avg double"
    return table(
        spark, schema, [(at(start), at(start + 60), t, h) for start, t, h in rows]
    )


def make_alert_row(topic, start, code, t_avg=45.0, h_avg=50.0, delay=10):
    emitted_at = at(start + 60 + delay)
    return topic, at(start), code, t_avg, h_avg, at(start + 60), emitted_at, emitted_at


def create_archived_readings_df(spark, rows):
    """Create archived readings from (sensor, event seconds, temperature, arrival seconds)."""
    timestamped_rows = [
        (sensor, at(time), t, 50, at(arrival)) for sensor, time, t, arrival in rows
    ]
    return table(spark, schemas.ARCHIVED_READING_SCHEMA, timestamped_rows)


def create_rule_revisions_df(spark, lines_by_time):
    """Create rule revisions, numbered from 1, from {save time in seconds: CSV lines}."""
    files = [
        (at(time), "\n".join([RULE_HEADER, *lines]))
        for time, lines in lines_by_time.items()
    ]
    return table(
        spark,
        schemas.RULE_REVISION_SCHEMA,
        [(n, *file) for n, file in enumerate(files, 1)],
    )


@pytest.mark.parametrize("block_rows", [5, 100_000])
@pytest.mark.parametrize("later_crowd", [0, 50])
def test_spike_threshold_is_exclusive_regardless_of_block_size_and_later_rows(
    spark, block_rows, later_crowd
):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.key, block_rows)
    cases = {
        1: (20, 28),
        2: (20.1, 28.1),
        3: (20, 28.000000000000004),
        4: (20.3, 12.29),
    }
    rows = [
        (sensor, 90_000 + n / 100, 20, 50)
        for sensor in cases
        for n in range(later_crowd)
    ]
    for sensor, (baseline, last) in cases.items():
        history = {
            0: 21.5,
            60: 21.1,
            120: 21.0,
            7200: baseline,
            7260: baseline,
            7320: baseline,
            10800: last,
        }
        rows += [(sensor, seconds, value, 50) for seconds, value in history.items()]
    expected = [
        (3, at(10_800), 28.000000000000004, 20.0, 3),
        (4, at(10_800), 12.29, 20.3, 3),
    ]
    assert_rows_equal(sensor_faults.detect_spikes(readings(session, rows)), expected)


def test_sigma_clipping_is_numerically_stable_for_close_and_large_values(spark):
    windows = [
        [999.0, 999.00001],
        [4294967295.0, 4294967294.0],
        [25.0] * 20 + [1e200],
        [25.0] * 9 + [1e200],
        [1.7e308] * 3,
        [1e15 + n % 3 for n in range(30)] + [1e15 + 40],
        [20.0, 21.0] * 30 + [10.0**power for power in range(2, 30, 4)],
    ]
    expected = []
    for index, values in enumerate(windows):
        retained, n_rounds = list(map(Fraction, values)), 0
        for _ in range(5):
            max_deviation = 3 * pstdev(retained) * (1 + 1e-15) + 1e-6
            inliers = [
                value
                for value in retained
                if abs(value - mean(retained)) <= max_deviation
            ]
            retained, n_rounds = inliers, n_rounds + (len(inliers) < len(retained))
        summary = (
            len(values),
            mean(values),
            len(retained),
            float(mean(retained)),
            n_rounds,
        )
        expected.append((at(60 * index), *summary))
    rows = [
        (1, 60 * index, value, 50)
        for index, values in enumerate(windows)
        for value in values
    ]
    result_df = shared_means.compute_sigma_clipped_means(
        readings(spark, rows), windowing=WindowConfig(60, 60)
    )
    assert_rows_equal(result_df, expected)


def test_mean_equal_to_bound_is_boundary_miss_unless_other_metric_matches(spark):
    two_metric_rule_df = table(spark, schemas.RULE_SCHEMA, [(9, 0, 40, 40, 300, "x")])
    windows_df = means(spark, [(0, 40.0, 100.0), (30, 40.0, 39.0), (60, -999.0, 50.0)])
    result_df = rule_tuning.find_boundary_misses(
        windows_df, default_rules(spark).union(two_metric_rule_df)
    )
    expected = [
        (at(0), 2, "102", "humidity", 100.0),
        (at(0), 4, "104", "temperature", 40.0),
        (at(0), 9, "x", "temperature", 40.0),
        (at(30), 4, "104", "temperature", 40.0),
    ]
    assert_rows_equal(result_df, expected)


def test_codes_with_wrong_topic_or_no_route_are_misrouted(spark):
    rows = [
        make_alert_row("a.b.temperature_alerts", 0, "104"),
        make_alert_row("humidity_alerts", 0, "101"),
        make_alert_row("a.temperature_alerts", 0, None),
        make_alert_row("a.temperature_alerts", 0, "101"),
        make_alert_row("a.temperature_alerts", 300, "101"),
        make_alert_row("a.humidity_alerts", 0, "H7"),
    ]
    expected = [
        ("a.temperature_alerts", "101", "humidity_alerts", 2, at(70), at(370)),
        ("a.humidity_alerts", "H7", None, 1, at(70), at(70)),
    ]
    assert_rows_equal(
        alert_history.find_misrouted_alerts(table(spark, ALERT_SCHEMA, rows)), expected
    )


def test_backlog_estimate_does_not_carry_over_idle_capacity(spark):
    arrival_counts = {0: 25, 10: 12, 1000: 23, 90_000: 4}
    rows = [
        (at(seconds),)
        for seconds, count in arrival_counts.items()
        for _ in range(count)
    ]
    arrivals_df = table(spark, "appended_at timestamp_ntz", rows)
    result_df = job_tuning.estimate_backlog_by_limit(arrivals_df, [10, 20, 25])
    assert_rows_equal(result_df, [(10, 64, 17, 20), (20, 64, 5, 10), (25, 64, 0, 0)])


def test_resample_interpolates_short_gaps_per_metric_without_extrapolating(spark):
    rows = [
        (1, 150, 20, 40),
        (1, 150, 22, 999),
        (1, 750, 27, None),
        (1, 900, -999, 55),
        (1, 2551, 30, None),
        (1, 2700, 31, None),
        (2, 10, 20, 50),
    ]
    expected = [
        (300, 22.5, 43.0),
        (600, 25.5, 49.0),
        (900, None, 55.0),
        (2700, 31.0, None),
    ]
    result_df = series.resample(readings(spark, rows))
    assert_rows_equal(
        result_df, [(1, at(seconds), *values) for seconds, *values in expected]
    )


def test_coverage_gaps_are_reported_only_between_valid_windows(spark):
    rows = [(1, 0, 20, 50), (1, 90, math.nan, 50), (2, 95, 20, None), (1, 240, 20, 50)]
    expected = [
        ("temperature", at(30), at(180), 6, 4),
        ("humidity", at(30), at(30), 1, 1),
        ("humidity", at(120), at(180), 3, 3),
    ]
    trailing_null_row = (1, 900, None, None)
    assert_rows_equal(
        shared_means.find_coverage_gaps(readings(spark, [*rows, trailing_null_row])),
        expected,
    )


def create_arrivals_df(spark, pairs):
    rows = [(at(arrival), at(event_time)) for arrival, event_time in pairs]
    return table(spark, "appended_at timestamp_ntz, ts timestamp_ntz", rows)


def test_late_reading_misses_windows_closed_by_watermark(spark):
    arrivals_df = create_arrivals_df(
        spark, [(0, 100), (0, 5), (1, 5), (1, 5), (2, 65), (3, None), (3, 95)]
    )
    expected = [(0, 6, 1, 2, 3), (30, 6, 0, 2, 2), (60, 6, 2, 0, 1), (300, 6, 0, 0, 0)]
    assert_rows_equal(
        job_tuning.estimate_watermark_losses(arrivals_df, [0, 30, 60, 300]), expected
    )


def test_longer_watermark_delay_never_increases_losses(spark):
    rng = random.Random(7)
    arrivals_df = create_arrivals_df(
        spark, [(7 * n, 7 * n - rng.expovariate(1 / 200)) for n in range(600)]
    )
    rows = sorted(job_tuning.estimate_watermark_losses(arrivals_df).collect())
    for column in ("n_missing_both", "n_windows_hit"):
        losses = [row[column] for row in rows]
        assert losses == sorted(losses, reverse=True) and losses[0] > losses[-1]


def test_revision_impact_counts_added_removed_and_unchanged_windows(spark):
    lines_by_time = {
        0: ["1,,,40,300,104,hot", "2,0,40,,,101,dry"],
        100: ["1,,,35,45,104,hot", "1,,,35,45,104,again"],
        200: ["1,,,90,99,H7,never", "2,,,0,99,,no code"],
    }
    windows_df = means(
        spark, [(0, 36.0, 30.0), (30, 42.0, 50.0), (60, 50.0, 50.0), (90, 51.0, 50.0)]
    )
    expected = [
        (2, "104", 1, 2, 1),
        (2, "101", 0, 1, 0),
        (3, "104", 0, 2, 0),
        (3, "H7", 0, 0, 0),
    ]
    assert_rows_equal(
        rule_history.compute_revision_impact(
            windows_df, create_rule_revisions_df(spark, lines_by_time)
        ),
        expected,
    )


def test_alerts_use_rule_revision_as_of_window_end(spark):
    revisions_df = create_rule_revisions_df(
        spark, {70: ["1,,,40,300,104,old"], 120: ["1,,,40,300,104,new"]}
    )
    result_df = rule_history.compute_alerts_as_of(
        means(spark, [(s, 50.0, 50.0) for s in (0, 30, 60)]), revisions_df
    )
    assert_rows_equal(
        result_df.select("window_start", "message"), [(at(30), "old"), (at(60), "new")]
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_site_alerts_are_reconciled_against_their_reported_means(spark, copies):
    rows = [
        make_alert_row("a.b.temperature_alerts", 0, "104", 45.0, 70.0),
        make_alert_row("a.b.humidity_alerts", 0, None, 20.0, math.nan),
        make_alert_row("a.b.humidity_alerts", 30, "104", 45.0, 50.0),
        make_alert_row("c.temperature_alerts", 0, "104", 40.0, None),
        make_alert_row("c.temperature_alerts", 30, "H7", 35.0, 50.0),
        make_alert_row("temperature_alerts", 0, "103"),
    ]
    rules_df = table(
        spark, schemas.RULE_SCHEMA, default_rules(spark).collect() * copies
    )
    expected = [
        ("a.b", at(0), "102", "missing", 2 * copies),
        ("a.b", at(0), "103", "missing", 2 * copies),
        ("c", at(0), "104", "unfounded", copies),
    ]
    assert_rows_equal(
        alert_history.disagreements(
            table(spark, ALERT_SCHEMA, rows * copies), rules_df
        ),
        expected,
    )


def test_episodes_and_latencies_deduplicate_replayed_alerts(spark):
    alerts = [(0, 41.0, 5), (0, 47.0, 900), (30, math.nan, 7), (90, 42.0, 61)]
    alerts_df = table(
        spark,
        ALERT_SCHEMA,
        [make_alert_row("t", s, "104", t, delay=delay) for s, t, delay in alerts],
    )
    episodes_df = alert_history.aggregate_alert_episodes(alerts_df).drop(
        "topic", "code", "h_min", "h_max"
    )
    assert_rows_equal(
        episodes_df,
        [(at(0), at(90), 2, 3, 41.0, 47.0), (at(90), at(150), 1, 1, 42.0, 42.0)],
    )
    assert_rows_equal(
        alert_history.compute_latency_by_topic(alerts_df),
        [("t", 3, 7000, 61_000, 61_000, 1)],
    )
    grand_total_df = alert_history.compute_daily_volume(alerts_df).filter(
        "grain = 'all'"
    )
    assert_rows_equal(grand_total_df, [("all", None, None, 4, 3, 1, "t")])


def test_backtest_cooccurrence_and_sweep_agree_on_short_history(spark):
    windows_df = means(
        spark, [(0, 41.0, 70.0), (30, 42.5, 50.0), (90, 43.0, 70.0), (120, 35.0, 70.0)]
    )
    rules_df = default_rules(spark)
    backtest_df = rule_tuning.backtest_rules(windows_df, rules_df).select(
        "code", "n_windows", "n_episodes"
    )
    assert_rows_equal(
        backtest_df, [("101", 0, 0), ("102", 3, 2), ("103", 0, 0), ("104", 3, 2)]
    )
    assert_rows_equal(
        rule_tuning.compute_code_cooccurrence(windows_df, rules_df),
        [("102", "104", 3, 3, 2, 0.5)],
    )
    sweep_df = rule_tuning.sweep_thresholds(
        windows_df, {"temperature": range(41, 44)}
    ).drop("metric")
    assert_rows_equal(sweep_df, [(41, 4, 1, 2), (42, 4, 2, 2), (43, 4, 3, 0)])


def test_late_readings_reveal_missed_and_spurious_alerts(spark):
    readings_df = create_archived_readings_df(
        spark, [(1, 0, 35, 69), (1, 1, 55, 70), (1, 60, 45, 60), (1, 61, 25, 999)]
    )
    result_df = job_tuning.find_alert_corrections(
        readings_df, default_rules(spark), WindowConfig(60, 60)
    )
    expected = [
        (at(0), "104", "missed", 45.0, 35.0),
        (at(60), "104", "spurious", 35.0, 45.0),
    ]
    assert_rows_equal(result_df.drop("h_avg", "h_prompt"), expected)


def test_high_frequency_sensor_biases_mean_and_masks_high_temperature_alert(spark):
    readings_df = readings(
        spark, [(1, 0, 30, 50), (1, 1, 31, 50), (1, 2, 32, 50), (2, 3, 47, 50)]
    )
    window_config = WindowConfig(60, 60)
    balanced_df = shared_means.compute_sensor_balanced_means(
        readings_df, window_config
    ).select("t_avg", "t_balanced")
    assert_rows_equal(balanced_df, [(35.0, 39.0)])
    masked_df = shared_means.find_masked_alerts(
        readings_df, default_rules(spark), window_config
    )
    assert_rows_equal(masked_df, [(2, "104", 1, 1, at(0))])


def test_time_in_range_forward_fills_values_up_to_max_duration(spark):
    readings_df = readings(
        spark, [(1, 0, 45, 50), (1, 100, 35, 50), (1, 400, 45, 50), (1, 9000, 45, 50)]
    )
    assert_rows_equal(
        series.compute_time_in_range(readings_df, default_rules(spark)),
        [(1, "104", 3, 1000.0, 1300.0)],
    )


def test_audits_detect_unregistered_never_seen_and_clock_skewed_sensors(spark):
    readings_df = create_archived_readings_df(
        spark, [(1, 7200, 20, 0), (1, 7200, 20, 1), (1, None, 999, 2), (3, 0, None, 11)]
    )
    registry_df = table(spark, schemas.SENSOR_SCHEMA, [(1, 7, 0), (2, 7, 1)])
    expected_health = [
        (1, "active", 7, 3, 1, 0, 1, 1, at(2)),
        (2, "never_seen", 7, 0, 0, 0, 0, 0, None),
        (3, "unregistered", None, 1, 0, 1, 0, 0, at(11)),
    ]
    assert_rows_equal(
        sensor_faults.build_health_report(readings_df, registry_df), expected_health
    )
    clock_skew_df = sensor_faults.estimate_clock_skew(readings_df).select(
        "sensor_id", "median_lag_ms", "verdict"
    )
    assert_rows_equal(clock_skew_df, [(1, -7_200_000, "ahead"), (3, 11_000, "behind")])
    buildings_df = fleet.aggregate_climate_by_building(readings_df, registry_df).filter(
        "grain = 'building'"
    )
    summary_df = buildings_df.select("building_id", "n_readings", "t_avg")
    assert_rows_equal(summary_df, [(7, 2, 20.0), (None, 1, None)])


def test_missing_offsets_are_detected_within_and_across_blocks(spark):
    rows = [(0, offset, at(offset), None, None, None, "t") for offset in (1, 3, 4, 20)]
    records_df = table(spark, schemas.RECORD_SCHEMA, rows)
    expected = [("t", 0, 2, 2, 1, at(1), at(3)), ("t", 0, 5, 19, 15, at(4), at(20))]
    assert_rows_equal(
        topic_audit.find_missing_offsets(records_df, block_bits=3), expected
    )
