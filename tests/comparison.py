"""Helpers for inspecting DataFrames and comparing them with DuckDB query results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(file_pattern)).create_view(path.stem)
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, df.collect()), key=sort_key)


def sort_key(row: tuple) -> list[tuple]:
    """Return a null-safe sort key. Floats compare last so rounding error cannot reorder rows."""
    exact_key = [
        (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return exact_key + [(False, v) for v in row if isinstance(v, float)]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, within floating-point tolerance."""
    with connect(data_dir) as conn:
        result = conn.sql(sql)
        expected_types = [_SPARK_TYPES[str(data_type)] for data_type in result.types]
        assert df.dtypes == list(zip(result.columns, expected_types, strict=True))
        expected = sorted(result.fetchall(), key=sort_key)
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected
