"""Helpers for comparing Spark and DuckDB results on the same input tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLE_NAMES = [
    "ads_views",
    "product_views",
    "active_advertisers",
    "published_lists",
    "api_requests",
    "log_files",
]


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names and rows match the DuckDB query, ignoring row order and floating-point error."""
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    actual_rows, expected_rows = (
        _sort_rows(table.to_pylist()) for table in (result.toArrow(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    tuples = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _sort_rows(records: list[dict]) -> list[tuple]:
    tuples = [tuple(record.values()) for record in records]
    return sorted(
        tuples,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return type(actual) is type(expected) and actual == expected
