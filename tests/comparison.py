"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same landing tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillmart.crosscheck import expected_sql, load_reference_sql

# Surrogate key assignment is unspecified, so these columns are tested separately.
SURROGATE_KEYS = (
    "customer_key",
    "product_key",
    "seller_key",
    "person_key",
    "previous_key",
)

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB and return its schema, using Spark type names, and its rows."""
    connection = duckdb.connect()
    for path in [
        *Path(data_dir).glob("raw_*.parquet"),
        Path(data_dir, "csv_drops.parquet"),
    ]:
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    columns = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    return columns, connection.execute(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect all rows in a deterministic order. Uses Arrow so the process time zone does not affect the values."""
    return sort_rows(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, with a small tolerance for floats."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert frame.dtypes == expected_dtypes
    actual = rows_of(frame)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def assert_matches_expected_sql(
    frame: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result of ``query_name`` matches the reference SQL stored alongside its code."""
    if query_name in load_reference_sql():
        assert_matches_sql(frame, expected_sql(query_name), data_dir)
    else:
        assert_matches_sql(
            frame.drop(*SURROGATE_KEYS),
            expected_sql(f"{query_name}_without_keys"),
            data_dir,
        )
