"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register each Parquet table in `data_dir` as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"create view {path.stem} as from '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Floats are compared within `tolerance`."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the result of running `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types),
                strict=True,
            )
        )
        assert actual.dtypes == expected_dtypes, (actual.dtypes, expected_dtypes)
        assert_rows_equal(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
