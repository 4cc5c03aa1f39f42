"""Tests that stored tables stay consistent under job failures, retries and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, raise_error, when

from airwarden.sources import storage
from airwarden.sources.stored import BatchTable, UpsertTable
from tests.builders import table
from tests.comparison import assert_rows_equal

COUNTS_SCHEMA = "key int, n bigint"


def make_upsert_table(spark, path):
    return UpsertTable(spark, str(path), COUNTS_SCHEMA, floor(col("key") / 10))


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def create_failing_df(spark):
    failing_col = when(col("id") == 3, raise_error(lit("executor lost"))).otherwise(1)
    return spark.range(4).select(col("id").alias("key"), failing_col.alias("n"))


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    assert batch_table.read().isEmpty()
    with pytest.raises(PySparkException, match="executor lost"):
        batch_table.append(create_failing_df(spark), 0)
    assert batch_table.last_batch_no() == -1
    for n in (1, 2):
        batch_table.append(table(spark, COUNTS_SCHEMA, [(7, n)]), 0)
    batch_table.append(table(spark, COUNTS_SCHEMA, []), 10)
    assert_rows_equal(batch_table.read(), [(7, 1, 0)])
    assert batch_table.last_batch_no() == 10


def test_replace_rewrites_only_affected_partitions(spark, tmp_path):
    upsert_table = make_upsert_table(spark, tmp_path)
    upsert_table.replace(
        table(spark, COUNTS_SCHEMA, [(1, 1), (2, 1), (-11, 1)]), ["key"]
    )
    assert upsert_table.replace(
        table(spark, COUNTS_SCHEMA, [(2, 5), (3, 5)]), ["key"]
    ) == {"0"}
    assert_rows_equal(
        make_upsert_table(spark, tmp_path).read(), [(1, 1), (2, 5), (3, 5), (-11, 1)]
    )
    (superseded_path,) = upsert_table.unused_folders()
    assert_rows_equal(spark.read.parquet(superseded_path), [(1, 1), (2, 1)])


def test_merge_applies_each_load_exactly_once_after_failure(spark, tmp_path):
    make_upsert_table(spark, tmp_path).merge(
        table(spark, COUNTS_SCHEMA, [(1, 1)]), add_up, "monday"
    )
    with pytest.raises(PySparkException, match="executor lost"):
        make_upsert_table(spark, tmp_path).merge(
            create_failing_df(spark), add_up, "tuesday"
        )
    for load_id in ("tuesday", "monday", "tuesday"):
        make_upsert_table(spark, tmp_path).merge(
            table(spark, COUNTS_SCHEMA, [(1, 1)]), add_up, load_id
        )
    assert_rows_equal(make_upsert_table(spark, tmp_path).read(), [(1, 2)])


def test_merge_fails_when_concurrent_writer_commits_first(spark, tmp_path):
    def aggregate_with_concurrent_commit(rows):
        make_upsert_table(spark, tmp_path).merge(
            table(spark, COUNTS_SCHEMA, [(1, 7)]), add_up
        )
        return add_up(rows)

    with pytest.raises(FileExistsError):
        make_upsert_table(spark, tmp_path).merge(
            table(spark, COUNTS_SCHEMA, [(1, 1)]), aggregate_with_concurrent_commit
        )
    assert_rows_equal(make_upsert_table(spark, tmp_path).read(), [(1, 7)])


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for version in range(10):
            path = str(tmp_path / f"{version}.json")
            futures = [
                pool.submit(storage.create_text, spark, path, str(n)) for n in range(8)
            ]
            (successful_writer,) = [
                n for n, future in enumerate(futures) if future.exception() is None
            ]
            assert storage.read_text(spark, path) == str(successful_writer)


def test_rename_does_not_overwrite_on_non_local_file_system(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.trial.link./store", tmp_path.as_uri())
    upsert_table = make_upsert_table(spark, "viewfs://trial/store/table")
    upsert_table.merge(table(spark, COUNTS_SCHEMA, [(1, 1)]), add_up)
    with pytest.raises(FileExistsError):
        storage.create_text(spark, f"{upsert_table.path}/commits/{1:012d}.json", "{}")
    batch_table = BatchTable(spark, "viewfs://trial/store/landed", COUNTS_SCHEMA)
    batch_table.append(upsert_table.read(), 0)
    assert_rows_equal(batch_table.read(), [(1, 1, 0)])


def test_snapshots_and_scratch_folders_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_count = len(list(checkpoint_dir.glob("*/rdd-*")))
    storage.snapshot(spark.range(3))
    assert len(list(checkpoint_dir.glob("*/rdd-*"))) == initial_count + 1
    with storage.scratch_folder(spark, "trial") as scratch_dir:
        assert Path(scratch_dir).is_dir() and Path(scratch_dir).is_relative_to(
            checkpoint_dir
        )
    assert not Path(scratch_dir).exists()
