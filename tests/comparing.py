"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Surrogate keys must be positive and unique, but the reference queries do not specify their values.
SURROGATE_KEY_COLUMNS = ("wilayah_id", "region_id", "burden_id", "line_id")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`. Nulls sort last."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_frames_match(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    surrogate_keys = [
        name
        for name in df.columns
        if name in SURROGATE_KEY_COLUMNS and name not in expected.columns
    ]
    assert [
        name for name in df.columns if name not in surrogate_keys
    ] == expected.columns
    actual_rows = df.collect()
    for name in surrogate_keys:
        assert len({row[name] for row in actual_rows if row[name] > 0}) == len(
            actual_rows
        )
    column_indices = [df.columns.index(name) for name in expected.columns]
    actual_rows = _sort_rows(
        [[row[index] for index in column_indices] for row in actual_rows]
    )
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def submit_selected_checks(
    request: pytest.FixtureRequest, spark: SparkSession, check: Callable
) -> Iterator[dict]:
    """Submit `check` for each `query` parameter of the module's selected tests, and yield the futures.

    Query planning dominates run time on small tables, so running a few concurrently saves minutes.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    callspecs = (getattr(item, "callspec", None) for item in tests)
    queries = dict.fromkeys(
        spec.params["query"] for spec in callspecs if spec and "query" in spec.params
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            query: pool.submit(inheritable_thread_target(spark)(check), query)
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


def _sort_rows(rows: list) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
