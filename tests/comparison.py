"""Helpers for comparing Spark results with DuckDB query results and plain Python values."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from runsheet.sources.extracts import SCHEMAS
from runsheet.statements import build_statement

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
        )
    return connection


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(
    result_df: DataFrame, name: str, tables_dir: str, open_columns: Sequence[str] = ()
) -> None:
    """Assert that the schema and rows match the named SQL statement, ignoring ``open_columns``."""
    expected = connect_duckdb(tables_dir).execute(build_statement(name))
    duckdb_dtypes = [(column, str(dtype)) for column, dtype, *_ in expected.description]
    expected_dtypes = [
        (column, SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype in duckdb_dtypes
    ]
    actual_df = result_df.drop(*open_columns)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df, expected.fetchall())
