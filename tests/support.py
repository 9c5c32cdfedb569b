"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from timepoint.plans import sql_definition

# Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Map Spark and DuckDB type names to common categories.
_TYPE_CATEGORIES = {
    **dict.fromkeys(("int", "integer", "bigint", "hugeint"), "whole"),
    **dict.fromkeys(("double", "decimal"), "fractional"),
    **dict.fromkeys(("string", "varchar"), "text"),
    **dict.fromkeys(("timestamp", "timestamp with time zone"), "instant"),
    "date": "date",
    "boolean": "flag",
}


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def select(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(result):
    """Return rows as plain tuples, with timestamps converted to UTC."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def assert_same_rows(actual, expected):
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            (row[i] is None, round(row[i] or 0, 6)) for i in sorted(float_indices)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, name, data_dir):
    """Assert that the result's columns, type categories and rows match the named SQL definition run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql_definition(name))
        assert (
            result.columns == expected.columns
        ), f"got {result.columns}, expected {expected.columns}"
        for (column, dtype), expected_type in zip(result.dtypes, expected.types):
            assert (
                _TYPE_CATEGORIES.get(dtype) == _TYPE_CATEGORIES[expected_type.id]
            ), f"{column} is {dtype}, expected {expected_type}"
        assert_same_rows(result, expected.fetchall())


def _values_match(a, b):
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
        math.isnan(a) and math.isnan(b)
    )
