"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import inspect
import os
from argparse import Namespace
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airwarden import schemas
from airwarden.jobs import publishing, retirement
from airwarden.operators.rule_csv import find_invalid_rule_lines, check_rule_files
from airwarden.operators.rules import DEFAULT_ROUTES, Routes
from airwarden.operators.windows import WindowConfig
from airwarden.plans.catalog import all_queries
from airwarden.sources.numbered_topics import NumberedTopics
from airwarden.sources.rule_files import load_rules, read_rule_files, require_accepted
from airwarden.sources.storage import scratch_folder
from airwarden.sources.topics import FileTopics, KafkaTopics, Topics
from airwarden.streaming.alerts import AlertOptions, start_alert_job
from airwarden.streaming.backlog import Job, run_rate_limited
from airwarden.streaming.feed import (
    decode_alert_feed,
    start_alert_feed,
    start_forwarding,
)
from airwarden.streaming.live_rules import start_reloading_alert_job
from airwarden.streaming.runs import StreamRun

KAFKA_SCHEME = "kafka://"

# Read credentials from the environment to keep them out of process lists and shell history.
USERNAME_VARIABLE = "AIRWARDEN_KAFKA_USERNAME"
PASSWORD_VARIABLE = "AIRWARDEN_KAFKA_PASSWORD"

PRINTED_ROWS = 1000


def open_topics(location: str, args: Namespace) -> Topics:
    """Return the Kafka or file-based topic backend for `location`."""
    if not location.startswith(KAFKA_SCHEME):
        return FileTopics(location)
    return KafkaTopics(
        bootstrap_servers=location.removeprefix(KAFKA_SCHEME),
        username=os.environ.get(USERNAME_VARIABLE),
        password=os.environ.get(PASSWORD_VARIABLE, ""),
        options=dict(args.kafka_option),
    )


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Stream readings, average them in sliding windows and publish an alert per matching rule."""
    sink = _open_sink(args)
    windowing = WindowConfig(args.window, args.slide, args.lateness)
    options = AlertOptions(args.topics, _parse_routes(args), windowing, args.max_ahead)

    def start_query(source: Topics, run: StreamRun) -> StreamingQuery:
        if args.rule_folder:
            return start_reloading_alert_job(
                spark, source, sink, run, args.rule_folder, options
            )
        return start_alert_job(
            spark, source, sink, run, _load_rules_from_args(spark, args), options
        )

    _run_streaming_job(spark, args, start_query, args.checkpoint)


def flush(spark: SparkSession, args: Namespace) -> None:
    """Publish the alerts of the windows that a stopped alert job left open; safe to repeat."""
    retirement.flush_open_windows(
        args.checkpoint,
        _load_rules_from_args(spark, args),
        _open_sink(args),
        _parse_routes(args),
    )


def feed(spark: SparkSession, args: Namespace) -> None:
    """Follow the alert topics as one typed feed into a table, or preview them on the console."""

    def start_query(source: Topics, run: StreamRun) -> StreamingQuery:
        if args.output:
            return start_alert_feed(spark, source, args.output, run, args.topics)
        console_writer = decode_alert_feed(
            source.stream(spark, args.topics)
        ).writeStream.format("console")
        n_rows = args.max_per_batch or PRINTED_ROWS
        return run.start(spark, console_writer.options(truncate=False, numRows=n_rows))

    if bool(args.output) != bool(args.checkpoint):
        raise ValueError(
            "give both --output and --checkpoint, or neither for a preview"
        )
    checkpoint_context = (
        nullcontext(args.checkpoint)
        if args.output
        else scratch_folder(spark, "preview")
    )
    with checkpoint_context as checkpoint:
        _run_streaming_job(spark, args, start_query, checkpoint)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of readings to the readings topic."""
    readings = _load_readings(spark, args)
    sink = _open_sink(args)
    if args.load_id is None:
        publishing.publish_readings(readings, sink, args.topic)
    elif isinstance(sink, NumberedTopics):
        publishing.publish_load(readings, sink, args.load_id, args.topic)
    else:
        raise ValueError("--load-id needs a folder of topics with partitions")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish the alerts of every window of a table of readings; safe to repeat."""
    readings = _load_readings(spark, args)
    sink = _open_sink(args)
    windowing = WindowConfig(args.window, args.slide)
    publishing.backfill_alerts(
        readings,
        _load_rules_from_args(spark, args),
        sink,
        _parse_routes(args),
        windowing,
    )


def forward(spark: SparkSession, args: Namespace) -> None:
    """Stream the alerts of other sites' topics to the central ones, routed by code."""

    def start_query(source: Topics, run: StreamRun) -> StreamingQuery:
        return start_forwarding(
            source.stream(spark, args.topics),
            _open_sink(args),
            run,
            _parse_routes(args),
        )

    _run_streaming_job(spark, args, start_query, args.checkpoint)


def check_rules(spark: SparkSession, args: Namespace) -> None:
    """Check rule files, and fail unless all of them are fit for use."""
    files = read_rule_files(spark, args.path)
    check_rule_files(files, _parse_routes(args)).show(PRINTED_ROWS, truncate=False)
    invalid_lines = find_invalid_rule_lines(files)
    if not invalid_lines.isEmpty():
        invalid_lines.show(PRINTED_ROWS, truncate=False)
    require_accepted(files, args.path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    query_fn = all_queries()[args.name]
    if args.split_at is not None:
        if "split_at" not in inspect.signature(query_fn).parameters:
            raise ValueError(f"{args.name} does not split its data at a time")
        query_fn = partial(query_fn, split_at=args.split_at)
    result = query_fn(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.ARCHIVED_READING_SCHEMA).parquet(args.readings)


def _load_rules_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_rules(spark, args.rules, strict=not args.lenient_rules)


def _parse_routes(args: Namespace) -> Routes:
    return {topic: codes.split(",") for topic, codes in args.route} or DEFAULT_ROUTES


def _open_sink(args: Namespace) -> Topics:
    if args.partitions and not args.sink.startswith(KAFKA_SCHEME):
        return NumberedTopics(args.sink, n_partitions=args.partitions)
    return open_topics(args.sink, args)


def _run_streaming_job(
    spark: SparkSession, args: Namespace, start_query: Job, checkpoint: str
) -> None:
    run = StreamRun(checkpoint, args.catch_up, f"{args.interval} seconds")
    run_rate_limited(
        spark,
        open_topics(args.source, args),
        args.topics,
        start_query,
        run,
        args.max_per_batch,
    )
