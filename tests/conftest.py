"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from airwarden.settings import BLOCK_ROWS, BROADCAST_LIMIT, ROWS_PER_SALT, ROWS_PER_TASK
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.builders import StreamingJobHarness

# Each Hypothesis example triggers Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a path resolver for dataset names: `awkward`, `empty`, or one under TEST_DATA_DIR."""
    generated_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")
    }
    write_edge_case_tables(generated_dirs["awkward"])
    write_empty_tables(generated_dirs["empty"])

    def resolve_data_dir(name: str) -> str:
        if name not in generated_dirs and "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False
            )
        return str(generated_dirs.get(name) or Path(os.environ["TEST_DATA_DIR"], name))

    return resolve_data_dir


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and lower the hot key threshold so that a few rows trigger salting."""
    conf_overrides = {
        BROADCAST_LIMIT.key: "-1",
        ROWS_PER_SALT.key: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the block row limit so that a few sub-second timestamps exceed it."""
    spark.conf.set(BLOCK_ROWS.key, "5")
    yield
    spark.conf.unset(BLOCK_ROWS.key)


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Set the target task size to two rows."""
    spark.conf.set(ROWS_PER_TASK.key, "2")
    yield
    spark.conf.unset(ROWS_PER_TASK.key)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast joins and once with salted joins."""
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def rig(spark: SparkSession, tmp_path: Path) -> StreamingJobHarness:
    """Create a streaming job harness with fresh input, output and checkpoint locations."""
    return StreamingJobHarness(spark, tmp_path)
