"""Test queries that have no exact SQL equivalent, using round trips and error bounds."""

import bisect
import json
import math
import uuid
from collections import Counter
from itertools import pairwise

import pytest

from airwarden.operators.rules import DEFAULT_ROUTES
from airwarden.plans.catalog import get_reference_sql
from airwarden.plans.feed import queries as feed
from airwarden.plans.ingest import queries as ingest
from airwarden.plans.sensors import queries as sensors
from airwarden.plans.windows import queries as windows
from tests.comparison import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def folder(request, data_dir):
    return data_dir(request.param)


def run_duckdb_query(input_dir, sql):
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


def number(value):
    return None if value is None else float(value)


def test_published_readings_match_archive_and_have_unique_keys(spark, folder):
    archive_rows = run_duckdb_query(
        folder,
        "SELECT sensor_id, strftime(ts, '%x %X'), temperature, humidity FROM readings",
    )
    rows = ingest.publish_readings(spark, folder).collect()
    assert_rows_equal([row[3:] for row in rows], archive_rows)
    decoded_rows = [
        (
            payload.get("sensor_id"),
            payload.get("timestamp"),
            number(payload.get("temperature")),
        )
        for payload in (json.loads(row.payload) for row in rows)
    ]
    assert_rows_equal(decoded_rows, [reading[:3] for reading in archive_rows])
    assert len({uuid.UUID(row.record_key) for row in rows}) == len(archive_rows)


def test_partition_offsets_are_contiguous_across_two_loads(spark, folder):
    columns = "received_at, sensor_id, date_trunc('second', ts), temperature, humidity"
    archive_rows = run_duckdb_query(folder, f"SELECT {columns} FROM readings")
    rows = sorted(ingest.publish_with_offsets(spark, folder).collect())
    assert_rows_equal([(row.appended_at, *row[5:]) for row in rows], archive_rows)
    assert len({uuid.UUID(row.record_key) for row in rows}) == len(rows)
    for partition_id in range(8):
        partition_rows = [row for row in rows if row.partition_id == partition_id]
        assert [row.record_offset for row in partition_rows] == list(
            range(len(partition_rows))
        )
        assert all(a.appended_at <= b.appended_at for a, b in pairwise(partition_rows))
        assert len(partition_rows) >= 0.1 * len(rows)


def test_republished_alerts_preserve_values_and_are_routed_by_code(spark, folder):
    topic_by_code = {
        code: topic for topic, codes in DEFAULT_ROUTES.items() for code in codes
    }
    expected = []
    for (
        *position,
        start,
        end,
        t_avg,
        h_avg,
        code,
        message,
        emitted_at,
    ) in run_duckdb_query(folder, get_reference_sql(feed.alert_feed)):
        if start and end and code in topic_by_code:
            emitted_at_iso = (
                emitted_at and emitted_at.isoformat(timespec="milliseconds") + "Z"
            )
            timestamps = start.isoformat(), end.isoformat(), emitted_at_iso
            expected.append(
                (
                    *position,
                    topic_by_code[code],
                    *timestamps,
                    t_avg,
                    h_avg,
                    code,
                    message,
                )
            )
    actual = []
    for row in feed.republish_alerts(spark, folder).collect():
        payload = json.loads(row.payload)
        assert row.field_names == ",".join(payload)
        means = number(payload.get("t_avg")), number(payload.get("h_avg"))
        actual.append(
            (*row[:4], *row[6:], *means, payload["code"], payload.get("message"))
        )
    assert_rows_equal(actual, expected)


def test_ingests_records_exactly_once_in_order_within_batch_limit(spark, folder):
    source_rows = run_duckdb_query(
        folder,
        "SELECT topic, partition_id, record_offset, octet_length(payload) FROM reading_records",
    )
    ingested_rows = sorted(ingest.stream_topic_intake(spark, folder).collect())
    assert_rows_equal([row[:4] for row in ingested_rows], source_rows)
    max_batch_size = max(100, math.ceil(len(source_rows) / 10))
    assert all(
        size <= max_batch_size
        for size in Counter(row.batch_no for row in ingested_rows).values()
    )
    assert all(
        a.batch_no <= b.batch_no for a, b in pairwise(ingested_rows) if a[:2] == b[:2]
    )


def test_approx_active_sensor_count_is_within_ten_percent(spark, folder):
    exact_sql = f"""
        SELECT window_start, count(*), count(DISTINCT sensor_id)
        FROM ({get_reference_sql(windows.stream_window_means)})
        JOIN ({get_reference_sql(ingest.decode_readings)}) ON window_start <= ts AND ts < window_end
        GROUP BY ALL ORDER BY ALL
    """
    estimates = sorted(windows.stream_approx_active_sensors(spark, folder).collect())
    for row, (start, n_readings, n_sensors) in zip(
        estimates, run_duckdb_query(folder, exact_sql), strict=True
    ):
        assert row[:2] == (start, n_readings)
        assert abs(row.approx_sensors - n_sensors) <= n_sensors / 10


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    exact_sql = """
        SELECT date_trunc('hour', ts), metric, list(value ORDER BY value)
        FROM (UNPIVOT readings ON temperature, humidity INTO NAME metric VALUE value)
        WHERE ts IS NOT NULL AND isfinite(value)
        GROUP BY ALL ORDER BY 1, 2
    """
    estimates = sorted(sensors.approx_metric_quantiles(spark, folder).collect())
    for row, (hour, metric, values) in zip(
        estimates, run_duckdb_query(folder, exact_sql), strict=True
    ):
        assert row[:5] == (hour, metric, len(values), values[0], values[-1])
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[5:], strict=True):
            assert estimate in values
            assert bisect.bisect_left(values, estimate) <= (quantile + 0.01) * len(
                values
            )
            assert bisect.bisect_right(values, estimate) >= (quantile - 0.01) * len(
                values
            )


def test_reports_all_heavy_hitters_and_no_low_volume_sensors(spark, folder):
    exact_sql = """
        SELECT hour, sensor_id, count(*), sum(count(*)) OVER (PARTITION BY hour)
        FROM (SELECT date_trunc('hour', received_at) AS hour, sensor_id FROM readings)
        WHERE sensor_id IS NOT NULL
        GROUP BY hour, sensor_id
    """
    heavy_hitters = {
        row[:2]: row for row in sensors.approx_chatty_sensors(spark, folder).collect()
    }
    for hour, sensor_id, count, total in run_duckdb_query(folder, exact_sql):
        if row := heavy_hitters.pop((hour, sensor_id), None):
            assert row.n_total == total and count >= total / 100
            assert abs(row.approx_readings - count) <= total / 100
        else:
            assert count <= total / 50
    assert not heavy_hitters
