"""Helpers for order-insensitive table comparison."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def comparable(value):
    """Normalize records and lists to tuples, and timezone-aware datetimes to naive UTC."""
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match as multisets, allowing for float error from summation order."""
    actual_rows, expected_rows = (
        sorted(
            map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"found {actual_row}\nexpected {expected_row}\n({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        result = connection.sql(sql)
        assert actual.columns == result.columns
        assert_rows(actual, result.fetchall())


def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
