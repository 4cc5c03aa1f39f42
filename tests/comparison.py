"""Order-insensitive assertions for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from airwarden.sources.tables import TABLE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_key, [
        (math.isnan(c), 0 if math.isnan(c) else c) for c in row if isinstance(c, float)
    ]


def _cells_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        schema = list(zip(expected.columns, types, strict=True))
        assert actual.dtypes == schema, f"{actual.dtypes} is not {schema}"
        assert_rows_equal(actual, expected.fetchall())
