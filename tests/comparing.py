"""Helpers for comparing results as multisets of rows and against the reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cartloom.definitions import sql_definition
from cartloom.schemas import DATASETS, LINES

TABLES = (*DATASETS, LINES)

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def rows_of(result: DataFrame | Iterable) -> list[tuple]:
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by summation error."""
    actual_rows = sorted(rows_of(actual), key=_sort_key)
    expected_rows = sorted(rows_of(expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan that ``explain("formatted")`` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for dataset in TABLES:
        path = Path(data_dir, f"{dataset.table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {dataset.table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_reference_sql(
    result: DataFrame, query: Callable, data_dir: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the reference SQL for ``query``."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql_definition(query))
    columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ]
    assert columns == [
        (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(result, expected.fetchall())


def same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (index, math.isnan(value), value)
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return non_floats, [
        (index, is_nan, 0.0 if is_nan else value) for index, is_nan, value in floats
    ]
