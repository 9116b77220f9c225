"""Helpers for comparing Spark results against DuckDB results and plain Python values."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb

TABLES = (
    "yellow_older",
    "yellow_newer",
    "rideshare_trips",
    "rideshare_reissued",
    "taxi_zones",
)
DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def run_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted deterministically by value."""
    return sort_rows(df.collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_rows_equal(df, expected, tolerance=1e-9):
    """Assert that a DataFrame has exactly the expected rows, including duplicates, ignoring order."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for got, want in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(got, want, strict=True)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query over the snapshot."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        expected_columns = [
            (name, str(data_type)) for name, data_type, *_ in result.description
        ]
        expected_rows = result.fetchall()
    actual_columns = [
        (name, DUCKDB_TYPES.get(data_type, data_type.upper()))
        for name, data_type in df.dtypes
    ]
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert_rows_equal(df, expected_rows)


def get_physical_plan(df):
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_parquet_mtimes(directory):
    """Map each Parquet file under a directory to its modification time, so tests can detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


@contextmanager
def job_group(spark):
    """Yield a function that returns the IDs of the Spark jobs submitted inside the ``with`` block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield lambda: sc.statusTracker().getJobIdsForGroup(group_id)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
