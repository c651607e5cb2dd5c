"""Compare Spark results with DuckDB results or with each other, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each Parquet table in `tables_dir`."""
    connection = duckdb.connect()
    for table in Path(tables_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order. Only doubles have a tolerance, since sums depend on row order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, tables_dir: str) -> None:
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
