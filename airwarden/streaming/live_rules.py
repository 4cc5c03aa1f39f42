"""The alert job with hot-reloadable rules."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from airwarden.jobs.publishing import find_unpublished_alerts
from airwarden.operators.rule_csv import check_rule_files, parse_rules
from airwarden.operators.rules import default_rules, build_routed_alerts
from airwarden.operators.wire import encode_alerts
from airwarden.sources.rule_files import describe_rejection, read_rule_files
from airwarden.sources.storage import held, snapshot
from airwarden.sources.topics import Topics
from airwarden.streaming.alerts import (
    DEFAULT_OPTIONS,
    AlertOptions,
    stream_closed_windows,
)
from airwarden.streaming.runs import StateSize, StreamRun

log = logging.getLogger(__name__)


class RuleFolder:
    """Rules from the latest valid file in a folder (last by name), or from a single file.

    To change the rules, overwrite the file or add one whose name sorts later. Move it into place
    so that it is never read partially written. A file that fails `check_rule_files` is logged and
    skipped until it is fixed. To roll back, remove the latest file. The built-in rules apply until
    a file passes validation.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.rule_file: str | None = None
        self.rules = default_rules(spark)
        self._digest: int | None = None
        self.refresh()
        if self.rule_file is None:
            log.warning(
                "%s holds no accepted rule file; alerting by the built-in rules", folder
            )

    def refresh(self) -> None:
        """Reload if any file name or content changed. Keep the current rules if none is valid."""
        files = read_rule_files(self.spark, self.folder)
        if _compute_checksum(files) == self._digest:
            return
        # Validation and parsing must see the same content, even if a file is saved concurrently.
        files = snapshot(files)
        self._digest, latest_file = _compute_checksum(files), None
        for result in check_rule_files(files).orderBy("rule_file").toLocalIterator():
            if result.accepted:
                latest_file = result.rule_file
            else:
                log.warning(
                    "passing over %s, which has %s",
                    result.rule_file,
                    describe_rejection(result),
                )
        if latest_file is not None:
            rules_csv = files.filter(col("rule_file") == latest_file).select("csv_text")
            self.rule_file, self.rules = latest_file, snapshot(parse_rules(rules_csv))
            log.info("alerting by the rules in %s", latest_file)


def _compute_checksum(files: DataFrame) -> int | None:
    return files.agg(bit_xor(xxhash64("rule_file", "csv_text"))).first()[0]


def start_reloading_alert_job(
    spark: SparkSession,
    source: Topics,
    sink: Topics,
    run: StreamRun,
    rule_folder: str,
    options: AlertOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Like `start_alert_job`, but each micro-batch uses the current rules of a `RuleFolder`.

    The rules are not part of the streaming plan, so changing them does not affect open
    windows. Each alert records its rule file in the `rule_file` header.
    """
    rule_source = RuleFolder(spark, rule_folder)
    may_be_replay = True

    def publish_batch(means: DataFrame, _batch_id: int) -> None:
        nonlocal may_be_replay
        # The count commits the state of every partition, even if no rule then reads the windows.
        with held(means):
            if means.count():
                rule_source.refresh()
                alerts = build_routed_alerts(means, rule_source.rules, options.routes)
                if may_be_replay:
                    alerts = find_unpublished_alerts(alerts, sink, options.routes)
                sink.publish(
                    encode_alerts(alerts, rule_file=lit(rule_source.rule_file))
                )
        may_be_replay = False

    sink.prepare(spark)
    writer = stream_closed_windows(spark, source, options).writeStream.foreachBatch(
        publish_batch
    )
    return run.start(spark, writer, StateSize.SMALL)
