"""Tests that tasks retried after crashing mid-write produce the same output as a clean run.

The shared Spark session never retries tasks, so these jobs run in a separate process and session.
"""

import os
from concurrent.futures import ProcessPoolExecutor
from datetime import UTC, datetime
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from airwarden.llm.subwords import Subwords
from airwarden.llm.token_shards import read_index, read_sequences, write_shards
from airwarden.llm.warc_reading import index_pages, read_archives
from airwarden.llm.warc_writing import write_archives
from tests.llm.corpora import create_documents_df, generate_text


def crash_first_task_attempts():
    """Patch mapInArrow so each task's first attempt exits without cleanup after reading its input."""
    original_map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_with_crash(df, func, schema):
        def crash_after_last_batch(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

        return original_map_in_arrow(
            df, lambda batches: func(crash_after_last_batch(batches)), schema
        )

    return patch.object(DataFrame, "mapInArrow", map_in_arrow_with_crash)


def write_outputs(spark: SparkSession, folder: Path) -> None:
    documents_df = create_documents_df(
        spark, {doc_id: generate_text(doc_id % 25, 40) for doc_id in range(30)}
    )
    write_shards(documents_df, str(folder / "shards"), Subwords.load(spark), 32, 40)
    pages_df = documents_df.selectExpr(
        "doc_id AS page_id", "NULL AS url", "text AS html"
    )
    captured_at = datetime(2025, 1, 1, tzinfo=UTC)
    assert (
        write_archives(pages_df, str(folder / "archives"), captured_at=captured_at)
        == 30
    )


def write_calm_and_disturbed(folder: Path) -> None:
    builder = (
        SparkSession.builder.master("local[4,4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(folder / "shared"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with builder.getOrCreate() as spark:
        spark.sparkContext.setLogLevel("OFF")
        write_outputs(spark, folder / "calm")
        with crash_first_task_attempts():
            write_outputs(spark, folder / "disturbed")


@pytest.fixture(scope="module")
def runs(tmp_path_factory):
    folder = tmp_path_factory.mktemp("retries")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(write_calm_and_disturbed, folder).result()
    return folder / "calm", folder / "disturbed"


@pytest.mark.parametrize(
    ("output", "names"), [("shards", "shard-*"), ("archives", "part-*")]
)
def test_retried_tasks_write_identical_bytes(runs, output, names):
    baseline, retried = (
        {path.name: path.read_bytes() for path in (run_dir / output).glob(names)}
        for run_dir in runs
    )
    orphaned_temp_files = list((runs[1] / output).glob(f".{names}"))
    assert len(orphaned_temp_files) == len(baseline) > 1
    assert retried == baseline


def test_readers_ignore_orphaned_temp_files(spark, runs):
    def read_outputs(run_dir):
        dfs = (
            read_sequences(spark, str(run_dir / "shards")),
            read_index(spark, str(run_dir / "shards")),
            index_pages(read_archives(spark, str(run_dir / "archives"))),
        )
        return [sorted(df.collect()) for df in dfs]

    baseline, retried = map(read_outputs, runs)
    assert all(baseline) and retried == baseline
