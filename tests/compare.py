"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from citeloom.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
    return connection


def sql_table(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return table_to_tuples(sql_table(data_dir, sql))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, 0 if value is None else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted so that their order is independent of partitioning."""
    return sorted(table_to_tuples(df.toArrow()), key=_row_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-300)
    return left == right


def assert_rows(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list<{normalize_type(dtype.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql``."""
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = sql_table(data_dir, sql)
    assert _column_types(result) == _column_types(
        expected
    ), f"{_column_types(result)} != {_column_types(expected)}"
    assert_rows(table_to_tuples(result), table_to_tuples(expected))
