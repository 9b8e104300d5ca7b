"""Helpers for comparing Spark results with DuckDB query results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loopmart.queries.inputs import INPUT_TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: Path | str):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats use a tolerance; other values must be equal."""
    actual, expected = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row
        ), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(actual: DataFrame, connection, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    columns = connection.sql(f"DESCRIBE {sql}").fetchall()
    expected = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ]
    assert actual.dtypes == expected, f"got {actual.dtypes}\nwanted {expected}"
    assert_same_rows(actual, connection.sql(sql).fetchall())


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if isinstance(value, float) else value) for value in row]


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
