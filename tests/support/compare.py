"""Helpers for collecting DataFrame results and comparing them with DuckDB results."""

import math
from collections import Counter
from pathlib import Path

import duckdb

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def rows(df, *columns):
    """Collect rows as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def values(df, column):
    """Collect one column's values, sorted with nulls last."""
    return [value for (value,) in rows(df, column)]


def collect_single_row(df):
    """Return the DataFrame's only row, failing unless there is exactly one."""
    (row,) = df.collect()
    return row


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_result(df, relation):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    expected_types = [
        _SPARK_TYPES.get(str(t), str(t).lower().replace(" ", ""))
        for t in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types, strict=True))
    assert_same_rows(df.collect(), relation.fetchall())


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra_rows = sorted((actual - expected).elements(), key=_exact_first_sort_key)
    missing_rows = sorted((expected - actual).elements(), key=_exact_first_sort_key)
    for got, wanted in zip(extra_rows, missing_rows, strict=True):
        assert all(map(_is_close, got, wanted)), f"{got} is not {wanted}"


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    return [
        (2,) if value is None else (1,) if value != value else (0, value)
        for value in row
    ]


def _exact_first_sort_key(row):
    exact_values = [None if isinstance(value, float) else value for value in row]
    return _sort_key(exact_values), _sort_key(row)
