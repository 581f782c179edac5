"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> int:
    """Assert that ``df`` has the expected rows, ignoring order but counting duplicates. Return the row count."""
    actual_rows = sort_rows(df.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            matches
        ), f"Found {actual_row} in place of {expected_row}; {len(actual_rows)} rows for {len(expected_rows)} expected."
    assert len(actual_rows) == len(
        expected_rows
    ), f"Found {len(actual_rows)} rows for {len(expected_rows)} expected."
    return len(actual_rows)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that ``df`` matches the schema and rows of a DuckDB query. Return the row count."""
    expected = connection.sql(sql)
    types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} differs from {expected.columns} {types}"
    return assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def aggregates_in_scan_stage(df: DataFrame) -> bool:
    """Return whether the stage of the plan's first file scan also aggregates, so its tasks buffer all their input."""
    above_scan, scan, _ = get_physical_plan(df).partition("FileScan")
    assert scan, "The plan reads no files."
    return "Aggregate" in above_scan.rpartition("Exchange hashpartitioning")[2]
