"""Readers and schema helpers for the Parquet tables in a deployment's data folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airwarden import schemas
from airwarden.sources import storage

TABLE_SCHEMAS = {
    "readings": schemas.ARCHIVED_READING_SCHEMA,
    "reading_records": schemas.RECORD_SCHEMA,
    "alert_records": schemas.RECORD_SCHEMA,
    "alert_rules": schemas.RULE_SCHEMA,
    "rule_files": schemas.RULE_REVISION_SCHEMA,
    "sensors": schemas.SENSOR_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` as a stream, without copying its files."""
    return stream_parquet(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    """Stream the Parquet files at `path`: a folder, a glob pattern or a single file."""
    if storage.is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob matching only that file.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in _fields(schema)]
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from query plans."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in _fields(schema)]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _fields(schema: str) -> list[tuple[str, str]]:
    fields = StructType.fromDDL(schema)
    return [(f"`{field.name}`", field.dataType.simpleString()) for field in fields]
