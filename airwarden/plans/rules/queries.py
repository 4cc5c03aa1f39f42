"""Queries that load, validate and tune rules using the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airwarden.analytics import job_tuning, rule_history, rule_tuning
from airwarden.jobs.validation import vet_rule_files
from airwarden.operators.rule_csv import parse_rules
from airwarden.operators.windows import window_means
from airwarden.plans.delivery import Workspace
from airwarden.sources.rule_files import (
    read_rule_files,
    extract_revision_id,
    write_rule_files,
)
from airwarden.sources.tables import read_table


def load_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each revision as a CSV file and read the files into one typed rules table."""
    folder = Workspace(spark, "rule-files").output
    write_rule_files(read_table(spark, data_dir, "rule_files"), folder)
    revision_id = extract_revision_id(col("rule_file")).alias("revision_id")
    files = read_rule_files(spark, folder).select(revision_id, "csv_text")
    return parse_rules(files).withColumnRenamed("id", "rule_id")


def validate_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rule file revision and write invalid lines to a rejects table."""
    files = read_table(spark, data_dir, "rule_files").select("revision_id", "csv_text")
    return vet_rule_files(files, Workspace(spark, "rule-checks").path("rejects"))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule would have fired on the archive."""
    rules = read_table(spark, data_dir, "alert_rules")
    return rule_tuning.backtest_rules(_compute_archive_means(spark, data_dir), rules)


def rule_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive windows where a mean was exactly on a rule's bound and the rule did not fire."""
    rules = read_table(spark, data_dir, "alert_rules")
    return rule_tuning.find_boundary_misses(
        _compute_archive_means(spark, data_dir), rules
    )


def rule_cofiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of alert codes that fire in the same windows and may therefore be redundant."""
    rules = read_table(spark, data_dir, "alert_rules")
    return rule_tuning.compute_code_cooccurrence(
        _compute_archive_means(spark, data_dir), rules
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alerts that each rule file revision would add and remove on the archive."""
    revisions = read_table(spark, data_dir, "rule_files")
    return rule_history.compute_revision_impact(
        _compute_archive_means(spark, data_dir), revisions
    )


def alerts_by_rules_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's alerts using the rule file in effect at the end of each window."""
    revisions = read_table(spark, data_dir, "rule_files")
    return rule_history.compute_alerts_as_of(
        _compute_archive_means(spark, data_dir), revisions
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows that each candidate threshold would flag as too low or too high."""
    return rule_tuning.sweep_thresholds(_compute_archive_means(spark, data_dir))


def window_setting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert volume per code across window durations and slide intervals."""
    readings = read_table(spark, data_dir, "readings")
    return job_tuning.compare_window_settings(
        readings, read_table(spark, data_dir, "alert_rules")
    )


def late_data_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed and false alerts caused by late-arriving readings."""
    readings = read_table(spark, data_dir, "readings")
    return job_tuning.find_alert_corrections(
        readings, read_table(spark, data_dir, "alert_rules")
    )


def _compute_archive_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_means(read_table(spark, data_dir, "readings"))
