"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from importlib.util import find_spec
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airwarden.sources import storage

# Columnar output: maps each column name to an array or list of values.
Columns = Mapping[str, Iterable]

_Rows = TypeVar("_Rows", pa.RecordBatch, pa.Array)

# Keep batches small, since intermediate arrays are several times the size of the input.
BATCH_BYTES = 8 * 2**20


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors unless they can already import it."""
    package = Path(__file__).resolve().parents[1]

    def probe_import(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch for batch in batches if find_spec(package.name))

    if spark.range(1, numPartitions=1).mapInArrow(probe_import, "id bigint").collect():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{storage.create_run_folder(spark, 'code')}/{package.name}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def iter_bounded_slices(batch: _Rows, max_bytes: int = BATCH_BYTES) -> Iterator[_Rows]:
    """Recursively halve a batch or array until each slice fits in `max_bytes` or has one row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from iter_bounded_slices(batch.slice(0, len(batch) // 2), max_bytes)
        yield from iter_bounded_slices(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of size-limited batches."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in iter_bounded_slices(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        # Python workers are reused, so release unused Arrow memory for the next task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each size-limited batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func`. The caller must ensure that each group fits in memory."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def as_columns(names: Iterable[str], records: Iterable[tuple]) -> Columns:
    """Transpose row tuples into named columns. `records` may be empty."""
    records = list(records)
    return {name: [record[i] for record in records] for i, name in enumerate(names)}


def create_small_dataframe(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid running a Python task."""
    spark_schema = StructType.fromDDL(schema)
    columns = as_columns(spark_schema.names, records)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(spark_schema))
    )
