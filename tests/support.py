"""Helpers for comparing results."""

import math
from pathlib import Path

import duckdb

from tests.made_up import SCHEMAS


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows(zip(*columns))


def sort_rows(rows):
    def sort_key(row):
        non_floats = [
            (v is None, v if v is not None else 0)
            for v in row
            if not isinstance(v, float)
        ]
        return repr(non_floats), [
            float(f"{v + 0.0:.9g}") for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df, expected, tolerance=1e-12):
    """Assert that ``df`` has the expected rows in any order, comparing floats approximately."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql, tolerance=1e-12):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, expected, tolerance)


def assert_declared_columns(query, df):
    """Assert that a built-in query's result matches the declared schema its users rely on."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    declared_schema = dict(line.split(": ") for line in lines).get(query.__name__)
    assert declared_schema in (
        None,
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes),
    )


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
