"""Order-insensitive comparison of Spark results against expected rows and DuckDB queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("match_results", "teams", "match_lines", "team_lines", "season_archive_lines")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a warehouse directory and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            actual.columns == expected.columns
        ), f"{actual.columns} != {expected.columns}"
        assert_rows_equal(actual, expected.fetchall())


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([0.0 if isinstance(value, float) else value for value in row]), floats


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right
