"""Read and write rule files: CSV with a header row, parsed using the declared rule columns."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract, regexp_replace

from airwarden.operators.revisions import with_version
from airwarden.operators.rule_csv import check_rule_files, parse_rules
from airwarden.operators.rules import default_rules
from airwarden.sources import storage


class RuleFileError(ValueError):
    """Raised when no valid rule file is available."""


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at or below `path` into one row of `rule_file` (its URI) and `csv_text`."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    text_without_bom = regexp_replace("value", r"\A\uFEFF", "")
    return files.select(
        col("_metadata.file_path").alias("rule_file"),
        text_without_bom.alias("csv_text"),
    )


def load_rules(
    spark: SparkSession, path: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the rules from the CSV file at `path`, or the built-in rules if no path is given.

    The file is read once into a snapshot, so editing it does not affect a running job.
    A missing file is an error. Unparseable values become null, which disables their metric;
    with `strict`, unparseable values or an invalid header raise `RuleFileError` instead.
    """
    if path is None:
        return default_rules(spark)
    files = read_rule_files(spark, path)
    if strict:
        files = storage.snapshot(files)
        require_accepted(files, path)
    return storage.snapshot(parse_rules(files.select("csv_text")))


def require_accepted(files: DataFrame, path: str) -> None:
    """Raise `RuleFileError` if `files`, read from `path`, is empty or any file fails validation."""
    result = check_rule_files(files).orderBy("accepted").first()
    if result is None:
        raise RuleFileError(f"{path} is empty")
    if not result.accepted:
        raise RuleFileError(f"{result.rule_file} has {describe_rejection(result)}")


def describe_rejection(result: Row) -> str:
    """Return a human-readable reason why `check_rule_files` rejected a file."""
    return f"{result.n_bad_lines} bad line(s)" if result.header_ok else "a wrong header"


def write_rule_files(
    revisions: DataFrame, folder: str, keep: Column | None = None
) -> None:
    """Write revisions as CSV files under `folder`, with paths that sort from oldest to newest.

    `keep` filters the revisions to write and may refer to `version` (see `with_version`).
    """
    versioned_df = with_version(revisions)
    filtered_df = versioned_df if keep is None else versioned_df.filter(keep)
    files = filtered_df.select(
        format_string("%09d", "version").alias("version"), "revision_id", "csv_text"
    )
    files.write.mode("append").partitionBy("version", "revision_id").text(folder)


def extract_revision_id(rule_file: Column) -> Column:
    """Extract the revision id from the path of a file written by `write_rule_files`."""
    return regexp_extract(rule_file, r"/revision_id=(-?\d+)/[^/]*$", 1).try_cast(
        "bigint"
    )
