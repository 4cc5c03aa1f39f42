"""Tests for side tables, which let each task look up precomputed results for its rows."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airwarden.llm.side_table import HOME_PARTITION, SideTable, get_home_partitions
from airwarden.llm.tasks import map_batches, map_partitions


@pytest.fixture
def squares(spark, tmp_path):
    partition_ids_df = map_batches(
        spark.range(100, numPartitions=4),
        lambda batch: {"id": batch["id"], HOME_PARTITION: get_home_partitions(batch)},
        f"id bigint, {HOME_PARTITION} int",
    )
    squares_df = partition_ids_df.withColumn("square", col("id") * col("id")).orderBy(
        F.hash("id")
    )
    return SideTable.write(squares_df, "id", str(tmp_path / "squares"))


def collect_side_table_lookups(df, side_table):
    def attach_side_table(batches):
        return (batch.to_pydict() for batch in side_table.attach(batches))

    return dict(
        map_partitions(df, attach_side_table, "id bigint, square bigint").collect()
    )


def test_task_reads_only_its_own_partition(spark, squares, tmp_path):
    # Corrupt the other partitions' files so that reading any of them fails the test.
    for path in (tmp_path / "squares").glob(f"{HOME_PARTITION}=[123]/*.parquet"):
        path.write_bytes(b"unreadable")
    first_partition_df = spark.range(100, numPartitions=4).filter("id < 25")
    assert collect_side_table_lookups(first_partition_df, squares) == {
        n: n * n for n in range(25)
    }


@pytest.mark.parametrize("n_partitions", [1, 4, 7])
def test_lookups_do_not_depend_on_partitioning(spark, squares, n_partitions):
    df = spark.range(100, numPartitions=n_partitions)
    assert collect_side_table_lookups(df, squares) == {n: n * n for n in range(100)}


def test_lookup_raises_for_key_missing_from_side_table(spark, squares):
    with pytest.raises(PythonException, match="has gained"):
        collect_side_table_lookups(spark.range(101, numPartitions=4), squares)
