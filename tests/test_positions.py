"""Tests for topics with partition offsets: batch loads, rate limiting and job retirement."""

import random
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from functools import partial
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from airwarden import schemas
from airwarden.analytics.topic_audit import find_missing_offsets
from airwarden.jobs.publishing import publish_load, publish_readings
from airwarden.jobs.retirement import flush_open_windows, read_open_windows
from airwarden.operators.rules import default_rules
from airwarden.operators.wire import decode_alerts, decode_readings
from airwarden.sources import storage
from airwarden.sources.numbered_topics import NumberedTopics
from airwarden.sources.topics import FileTopics
from airwarden.streaming.alerts import run_alert_job, start_alert_job
from airwarden.streaming.backlog import run_rate_limited, assign_micro_batches
from airwarden.streaming.intake import landing_table
from airwarden.streaming.live_rules import start_reloading_alert_job
from airwarden.streaming.runs import StreamRun
from tests.builders import at, reading_json, reading_records, readings, records, table
from tests.comparison import assert_rows_equal


def create_messages_df(spark, numbers, topic="t"):
    return records(spark, map(str, numbers), topic).select(
        "topic", "record_key", "payload"
    )


def assert_contiguous_offsets(records_df):
    positions = sorted(
        records_df.select(*schemas.POSITION_COLUMNS, "appended_at").collect()
    )
    sizes = Counter(row[:2] for row in positions)
    assert [row[:3] for row in positions] == [
        (*key, n) for key in sizes for n in range(sizes[key])
    ]
    assert positions == sorted(positions, key=lambda row: (*row[:2], row.appended_at))


def follow(spark, source, rig, take_batch, max_records, catch_up=True):
    def start_query(limited_source, run):
        return run.start(
            spark, limited_source.stream(spark).writeStream.foreachBatch(take_batch)
        )

    run_rate_limited(
        spark,
        source,
        (),
        start_query,
        StreamRun(str(rig.checkpoint), catch_up),
        max_records,
    )


def test_loads_keep_offsets_contiguous_and_append_times_monotonic(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topics = NumberedTopics(str(tmp_path), n_partitions=3)
    topics.publish(create_messages_df(session, [*range(200), *[7] * 100]))
    first_load_rows = topics.read(spark).collect()
    backdated_df = create_messages_df(session, range(50)).union(
        create_messages_df(session, range(20), "a/b=%c")
    )
    topics.publish(
        backdated_df.withColumn("appended_at", expr("TIMESTAMP_NTZ '2000-01-01'"))
    )
    records_df = topics.read(spark)
    assert_contiguous_offsets(records_df)
    assert_rows_equal(records_df.groupBy("topic").count(), [("t", 350), ("a/b=%c", 20)])
    assert set(first_load_rows) <= set(records_df.collect())
    assert records_df.select("payload", "partition_id").distinct().count() == 200
    assert find_missing_offsets(records_df).isEmpty()


def test_publish_readings_assigns_offsets_in_event_time_order(spark, tmp_path):
    topics = NumberedTopics(str(tmp_path), n_partitions=1)
    times = list(range(50))
    random.Random(0).shuffle(times)
    publish_readings(
        readings(spark, [(1, seconds, 30, 50) for seconds in times]), topics
    )
    published_df = decode_readings(topics.read(spark)).select("record_offset", "ts")
    assert_rows_equal(published_df, [(seconds, at(seconds)) for seconds in times])


def test_publish_load_sorts_compact_rows_and_stores_full_records(
    spark, tmp_path, monkeypatch
):
    topics = NumberedTopics(str(tmp_path))
    written_table = storage.written_table
    sorted_bytes = []

    def write_and_record_size(df, path):
        staged_df = written_table(df, path)
        sorted_bytes.append(staged_df.select("record_key", "payload").toArrow().nbytes)
        return staged_df

    monkeypatch.setattr(storage, "written_table", write_and_record_size)
    publish_load(
        readings(spark, [(n, n, 20.5, 50.0) for n in range(200)]), topics, "monday"
    )
    records_df = topics.read(spark)
    assert (
        sum(sorted_bytes)
        < records_df.select("record_key", "payload").toArrow().nbytes / 2
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}

    payloads = [reading_json(n, at(n), 20.5, 50.0) for n in range(200)]
    minified_payloads = [
        [text.replace(", ", ",").replace(": ", ":")] for text in payloads
    ]
    assert_rows_equal(
        records_df.select(col("payload").cast("string")), minified_payloads
    )
    keys = [row.record_key.decode() for row in records_df.collect()]
    assert sorted(keys) == sorted({str(uuid.UUID(key, version=3)) for key in keys})
    assert records_df.filter("partition_id != pmod(xxhash64(record_key), 8)").isEmpty()
    assert_contiguous_offsets(records_df)


def test_interrupted_load_completes_without_duplicates(spark, tmp_path, monkeypatch):
    topics = NumberedTopics(str(tmp_path))
    original_move = storage.move
    completed_moves = []
    load_df = create_messages_df(spark, range(30), "a").union(
        create_messages_df(spark, range(30), "b")
    )

    def fail_on_second_topic(*args):
        if completed_moves:
            raise OSError("connection lost")
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(storage, "move", fail_on_second_topic)
        topics.publish(load_df, "monday")
    topics.publish(create_messages_df(spark, range(5), "b"), "tuesday")
    for _ in range(2):
        topics.publish(load_df, "monday")
    assert_contiguous_offsets(topics.read(spark))
    assert_rows_equal(
        topics.read(spark).groupBy("topic").count(), [("a", 30), ("b", 35)]
    )


def test_records_without_partition_or_offset_raise_error(spark, rig):
    file_topics = FileTopics(rig.inbox)
    file_topics.publish(create_messages_df(spark, range(3)))
    with pytest.raises(ValueError, match="3 record.* no partition or offset"):
        find_missing_offsets(file_topics.read(spark))
    with pytest.raises(ValueError, match="3 record.* no partition or offset"):
        follow(spark, file_topics, rig, lambda *_: None, 100)
    with pytest.raises(ValueError, match="not published in loads"):
        NumberedTopics(rig.inbox).publish(create_messages_df(spark, [1]))


@pytest.mark.usefixtures("either_join")
def test_micro_batches_are_allocated_in_proportion_to_partition_backlog(spark):
    rng = random.Random(1)
    sizes = {("a", 0): 60, ("a", 1): 20, ("b", 0): 7, ("b", 5): 1}
    offsets = {
        key: sorted(rng.sample(range(2**20), size)) for key, size in sizes.items()
    }
    queue = sorted(
        (Fraction(k, len(partition_offsets)), *key, offset)
        for key, partition_offsets in offsets.items()
        for k, offset in enumerate(partition_offsets, 1)
    )
    positions = [entry[1:] for entry in queue]
    backlog_df = table(
        spark, "topic string, partition_id bigint, record_offset bigint", positions
    )
    expected = [(*position, index // 9) for index, position in enumerate(positions)]
    assert_rows_equal(assign_micro_batches(backlog_df, 9), expected)


def test_rate_limited_job_resumes_partially_processed_backlog(spark, rig):
    source = NumberedTopics(rig.inbox, n_partitions=2)
    sink = landing_table(spark, rig.output)

    def fail_on_second_batch(batch_df, batch_no):
        assert batch_no != 1, "made-up failure"
        sink.append(batch_df, batch_no)

    source.publish(create_messages_df(spark, range(25)))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        follow(spark, source, rig, fail_on_second_batch, 10)
    source.publish(create_messages_df(spark, range(25, 33)))
    for _ in range(2):
        follow(spark, source, rig, sink.append, 5)
    assert_rows_equal(sink.read().drop("batch_no"), source.read(spark).collect())
    batch_sizes = sink.read().groupBy("batch_no").count().orderBy("batch_no").collect()
    assert [size for _, size in batch_sizes] == [10, 10, 5, 5, 3]
    with pytest.raises(ValueError, match="switch its limit"):
        follow(spark, source, rig, sink.append, 0)


def test_running_rate_limited_job_consumes_new_loads(spark, rig):
    source = NumberedTopics(rig.inbox)
    received = []
    all_received = Event()
    source.prepare(spark)

    def collect_payloads(batch_df, _batch_no):
        received.extend(int(row.payload) for row in batch_df.collect())
        if len(received) == 4:
            all_received.set()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            follow, spark, source, rig, collect_payloads, 3, catch_up=False
        )
        source.publish(create_messages_df(spark, range(4)))
        all_received.wait(120)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.done() and sorted(received) == [0, 1, 2, 3]


def test_alert_job_splits_large_file_into_micro_batches(spark, rig):
    # With two records per micro-batch, the last reading arrives after its windows have closed.
    times = [0, 100, 200, 201, 202, 1]
    rig.send(
        reading_records(
            spark, [(1, seconds, 45 + 9 * seconds % 2, 50) for seconds in times]
        )
    )
    sink = NumberedTopics(rig.output)
    run = StreamRun(str(rig.checkpoint), catch_up=True)
    run_alert_job(spark, FileTopics(rig.inbox), sink, run, max_records=2)
    alerts_df = decode_alerts(sink.read(spark))
    assert_rows_equal(
        alerts_df.select("window_start", "t_avg"),
        [(at(s), 45.0) for s in (-30, 0, 60, 90)],
    )
    assert_contiguous_offsets(alerts_df)


@pytest.mark.parametrize("reloading", [False, True])
def test_flush_open_windows_is_idempotent_and_preserves_checkpoint(
    spark, rig, reloading
):
    endpoints = FileTopics(rig.inbox), NumberedTopics(rig.output)
    start_job = partial(start_alert_job, spark, *endpoints)
    if reloading:
        (rules_dir := rig.checkpoint.with_name("rules")).mkdir()
        start_job = partial(
            start_reloading_alert_job, spark, *endpoints, rule_folder=str(rules_dir)
        )
    rig.run(
        start_job,
        reading_records(
            spark, [(1, 0, 50, 50), (1, 300, 44, None), (2, 301, 46, None)]
        ),
    )
    rig.forget_last_commit()
    rig.run(start_job)

    def read_checkpoint_files():
        return {
            path: path.read_bytes()
            for path in rig.checkpoint.rglob("*")
            if path.is_file()
        }

    checkpoint_snapshot = read_checkpoint_files()
    for _ in range(2):
        flushed_df = flush_open_windows(
            str(rig.checkpoint), default_rules(spark), endpoints[1]
        )
    assert_rows_equal(
        flushed_df, [(at(start), at(start + 60), 45.0, None) for start in (270, 300)]
    )
    alerts_df = decode_alerts(endpoints[1].read(spark))
    assert_rows_equal(
        alerts_df.select("window_start"), [[at(start)] for start in (-30, 0, 270, 300)]
    )
    assert_contiguous_offsets(alerts_df)
    assert read_checkpoint_files() == checkpoint_snapshot


def test_job_without_input_has_no_open_windows(spark, rig):
    rig.run(
        partial(
            start_alert_job, spark, FileTopics(rig.inbox), NumberedTopics(rig.output)
        )
    )
    assert read_open_windows(spark, str(rig.checkpoint)).isEmpty()
