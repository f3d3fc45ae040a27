"""Compare Spark results with rows from DuckDB or from plain Python."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from postlytics.sources.tables import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            connection.read_parquet(path).create_view(name)
    return connection


def plain(value):
    """Normalize a value for sorting and drop time zone info; all timestamps are UTC."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple((key, plain(item)) for key, item in value.items())
    if isinstance(value, list):
        return tuple(map(plain, value))
    return value


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(map(plain, column.to_pylist()) for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def _sort_key(row: tuple) -> str:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(
        (non_floats, [round(value, 6) for value in row if isinstance(value, float)])
    )


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), _to_tuples(expected), ordered)
