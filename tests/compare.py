"""Helpers for comparing Spark and DuckDB results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from pricelake.schema import FEED_PAGES, FEED_RECORDS, STORED_TABLES

INPUT_TABLES = (FEED_PAGES, FEED_RECORDS, *STORED_TABLES)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        path = Path(data_dir, f"{spec.name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(spec.name)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(
        *(map(_normalize_value, table[column].to_pylist()) for column in columns)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that rows match on the expected columns, in any order: floats to nine digits, other values exactly."""
    columns = sorted(
        expected.column_names,
        key=lambda column: pa.types.is_floating(expected[column].type),
    )
    for column in columns:
        if not pa.types.is_timestamp(expected[column].type):
            assert actual[column].type == expected[column].type, column
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        if actual_row != expected_row:
            for column, a, b in zip(columns, actual_row, expected_row):
                both_floats = isinstance(a, float) and isinstance(b, float)
                assert (
                    math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
                    if both_floats
                    else a == b
                ), (column, actual_row, expected_row)
    assert len(actual) == len(expected)
