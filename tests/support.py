"""Helpers for running DuckDB queries over a data directory and comparing results."""

import math

import duckdb
import pandas as pd

from tabwright.sources.tables import TABLES
from tests.odd_tables import read


def records(data_dir, table_name):
    return read(data_dir, table_name).to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.register("source", read(data_dir, table_name))
            connection.execute(f"CREATE TABLE {table_name} AS SELECT * FROM source")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _close(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, max(tolerance, 1e-6)) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that `df` matches the expected rows and column order, ignoring row order.

    Arrays hold single-precision floats, so they are compared with a tolerance of at least 1e-6.
    """
    sort_columns = [
        name
        for name, sql_type in df.dtypes
        if sql_type != "double" and not sql_type.startswith("array")
    ]

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
        )

    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        assert all(
            _close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
