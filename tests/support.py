"""Test helpers for setting up tables and comparing results with expected rows or DuckDB output."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tablewright.plans import sql
from tablewright.sources.catalog import SCHEMAS

NAN = math.nan
DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named library query, or read the named source table, in DuckDB."""
    return (
        create_duckdb_connection(data_dir)
        .sql(f"FROM {name}" if name in SCHEMAS else sql.build_query(name))
        .df()
    )


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    connection = create_duckdb_connection(data_dir)
    expected = connection.sql(query)
    assert result.dtypes == [
        (name, DUCKDB_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows(result, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    *,
    ordered: bool = False,
) -> None:
    """Assert that the actual rows match the expected rows.

    Doubles must agree within a relative tolerance of 1e-9, or within 1e-12 times the largest
    expected magnitude in their column.
    """
    actual_rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [tuple(row) for row in expected]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:10]}"
    double_mask = [
        any(isinstance(value, float) for value in values)
        for values in zip(*actual_rows, *expected_rows)
    ]
    abs_tols = [
        (
            1e-12
            * max(
                (abs(value) for value in values if value and math.isfinite(value)),
                default=0,
            )
            if is_double
            else 0
        )
        for values, is_double in zip(zip(*expected_rows), double_mask)
    ]

    def sort_key(row: tuple) -> list[str]:
        exact = [
            repr(value) for value, is_double in zip(row, double_mask) if not is_double
        ]
        return exact + [
            f"{value + 0.0:.6e}" if value is not None else ""
            for value, d in zip(row, double_mask)
            if d
        ]

    if not ordered:
        actual_rows, expected_rows = sorted(actual_rows, key=sort_key), sorted(
            expected_rows, key=sort_key
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, abs_tols, strict=True)
        ), f"{actual_row} != {expected_row}"


def precompute_test_results(
    request: pytest.FixtureRequest, test_func: Callable, compute: Callable[[str], Any]
) -> dict[str, Future]:
    """Run ``compute`` concurrently for each selected ``name`` of a parametrized test and return the futures by name.

    On small tables, a job spends most of its time in single-threaded query planning.
    """
    names = sorted(
        {
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        }
    )
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compute, name) for name in names}


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented copy of ``df`` and a function that reports how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    n_rows = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
