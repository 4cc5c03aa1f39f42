"""Test batch job output, idempotency, and incremental and out-of-order loads."""

import math
import re

import pytest

from airwarden.jobs import publishing, validation
from airwarden.jobs.alert_table import AlertTable
from airwarden.jobs.archive import ArchiveRollups, ReadingArchive
from airwarden.operators.rules import default_rules, build_routed_alerts
from airwarden.operators.windows import window_means
from airwarden.operators.wire import decode_alerts
from airwarden.sources.topics import FileTopics
from tests.builders import (
    RULE_HEADER,
    alert_json,
    at,
    reading_json,
    readings,
    records,
    table,
)
from tests.comparison import assert_rows_equal


def test_backfill_publishes_only_missing_alerts(spark, tmp_path):
    sink = FileTopics(str(tmp_path / "alerts"))
    hot_readings_df = readings(spark, [(1, 0, 50, 50)])
    rules_df = default_rules(spark)
    for active_rules_df in (
        rules_df,
        rules_df.union(rules_df),
        rules_df.union(rules_df),
        rules_df,
    ):
        publishing.backfill_alerts(hot_readings_df, active_rules_df, sink)
    published_df = decode_alerts(sink.read(spark)).select("window_start", "code")
    assert_rows_equal(published_df, [(at(-30), "104"), (at(0), "104")] * 2)


def test_backfill_reads_only_affected_days(spark, tmp_path, capsys):
    sink = FileTopics(str(tmp_path / "alerts"))
    rules_df = default_rules(spark)
    publishing.backfill_alerts(
        readings(spark, [(1, 60, 50, 50), (1, 10**6, 50, 50)]), rules_df, sink
    )
    alerts_df = build_routed_alerts(
        window_means(readings(spark, [(1, 90, 50, 50)])), rules_df
    )
    unpublished_df = publishing.find_unpublished_alerts(alerts_df, sink)
    assert_rows_equal(unpublished_df.select("window_start"), [[at(90)]])
    unpublished_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PushedFilters: .*EqualTo\(event_day,19723\)", plan)
        and "LeftSemi" in plan
    )
    assert sink.read(spark, days=[19723]).count() == 2


def test_validation_keeps_valid_records_and_quarantines_invalid_payloads(
    spark, tmp_path
):
    # Deliberately corrupted payloads.
    reason_by_payload = {
        None: "empty",
        b"": "empty",
        b"\xff{": "not_json",
        b"{}": "no_time",
        reading_json(1, at(0), None, None).encode(): "no_metric",
        reading_json(1, at(0), None, math.inf).encode(): "not_finite",
    }
    output_dir = str(tmp_path / "sorted")
    valid_payload = reading_json(None, at(0), 30, None)
    validation.validate_and_split_records(
        records(spark, [valid_payload, *reason_by_payload]), output_dir
    )
    quarantined_df = validation.read_quarantine(spark, output_dir)
    assert_rows_equal(
        quarantined_df.select("payload", "reason"), reason_by_payload.items()
    )
    expected = [("climate_readings", 0, 0, at(0), None, at(0), 30.0, None)]
    assert_rows_equal(validation.read_clean_readings(spark, output_dir), expected)


def test_rejected_rule_lines_are_written_with_revision_id(spark, tmp_path):
    rule_files_df = table(
        spark, "revision_id int, csv_text string", [(7, f"{RULE_HEADER}\n1,2")]
    )
    rejects_dir = str(tmp_path / "rejects")
    assert not validation.vet_rule_files(rule_files_df, rejects_dir).first().accepted
    assert_rows_equal(spark.read.parquet(rejects_dir), [(7, "1,2", "cell_count")])


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_archive_merge_keeps_latest_arrival_regardless_of_load_order(
    spark, tmp_path, order
):
    archive = ReadingArchive(spark, str(tmp_path))
    readings_df = readings(
        spark, [(1, 0, 99, 99), (2, 90, math.nan, 1), (2, 90, 5, 9), (None, 0, 1, 1)]
    )
    raw_df = records(
        spark, [reading_json(1, at(0), None, 2), reading_json(2, at(90), 3, 3), "{}"]
    )
    loads = [(archive.merge_readings, readings_df), (archive.merge_records, raw_df)]
    for load_id in order:
        merge, df = loads[load_id]
        merge(df, load_id)
    expected = [
        (1, at(0), None, 2.0, at(0), "topic"),
        (2, at(90), math.nan, 1.0, at(90), "archive"),
    ]
    assert_rows_equal(archive.table.read(), expected)
    assert_rows_equal(archive.rejects.read().select("origin"), [["archive"], ["topic"]])


def test_recomputing_hourly_rollup_preserves_other_hours_of_day(spark, tmp_path):
    rollups = ArchiveRollups(spark, str(tmp_path))
    rollups.condense(readings(spark, [(1, 0, 10, 50), (1, 3600, 99, 50)]))
    rollups.condense(
        readings(spark, [(1, 3600, 30, 50), (1, 3601, 50, 50), (1, 3602, -999, 50)])
    )
    expected = [
        ("hour", at(0), 1, 1, 10.0, 10.0),
        ("hour", at(3600), 3, 2, 50.0, 40.0),
        ("day", at(0), 4, 3, 50.0, 30.0),
    ]
    actual_df = rollups.read().select(
        "tier", "bucket_start", "n_readings", "t_count", "t_max", "t_avg"
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("order", ["aba", "bab"])
def test_alert_table_keeps_most_recently_emitted_alert(spark, tmp_path, order):
    loads = {
        "a": records(spark, [alert_json(at(0), "104", 41, emitted_at=at(99))], "t"),
        "b": records(
            spark, [alert_json(at(0), "104", 42), alert_json(at(0), None)], "t", 1
        ),
    }
    for load_id in order:
        AlertTable(spark, str(tmp_path)).load(loads[load_id], load_id)
    expected = [("t", at(0), "104", 41.0, 50.0, "check the room", at(99), 2, at(0))]
    assert_rows_equal(AlertTable(spark, str(tmp_path)).read(), expected)
