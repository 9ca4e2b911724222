"""Helpers for validating, combining and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, first, inline, lit, struct

from orderline.errors import MissingColumnsError
from orderline.functions.numbers import nan_to_null
from orderline.functions.text import normalize_name


def require_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `rows` unchanged, or raise `MissingColumnsError` listing any missing columns."""
    existing = set(rows.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(f"Expected columns are absent: {', '.join(missing)}")
    return rows


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name = f"_{name}"
    return name


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Rename columns to lower-case identifiers, raising `ValueError` if any names collide."""
    names = [normalize_name(name) for name in rows.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Several columns normalise to: {', '.join(duplicates)}")
    return rows.toDF(*names)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: close for stored or cached tables, far too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def columns_of_type(rows: DataFrame, *data_types: str) -> list[str]:
    """Return the names of columns with any of the given types, in schema order."""
    return [name for name, data_type in rows.dtypes if data_type in data_types]


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(rows, "double", "float")
    return rows.withColumns({name: nan_to_null(name) for name in float_cols})


def alias_expressions(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def alias_columns(aliases: Mapping[str, str]) -> list[Column]:
    """Return aliased columns from a mapping of old names to new names."""
    return [col(old).alias(new) for old, new in aliases.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def merge_summaries(*summaries: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that each have at most one row per key into a single row per key.

    Equivalent to a null-safe full outer join. With no key, merges single-row summaries.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    aggregates = [
        first(name, True).alias(name) for name in unioned.columns if name not in on
    ]
    return unioned.groupBy(*on).agg(*aggregates)


def as_scalar_subquery(totals: DataFrame) -> DataFrame:
    """Wrap a single-row global aggregate in a scalar subquery.

    Spark merges a query's scalar subqueries over the same input into a single scan.
    """
    return _explode_subquery(totals.select(array(struct("*")).alias("records")))


def aggregate_to_rows(
    rows: DataFrame, records: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per record, even for empty input.

    The scan can be shared, as with `as_scalar_subquery`.
    """
    structs = [struct(*alias_expressions(record)) for record in records]
    return _explode_subquery(rows.agg(array(*structs).alias("records")))


def aggregate_per_column(
    rows: DataFrame,
    columns: Iterable[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute each column's aggregates in a single pass, returning one row per `column_name`."""
    records = ({"column_name": lit(name), **build_aggs(name)} for name in columns)
    return aggregate_to_rows(rows, records)


def _explode_subquery(records: DataFrame) -> DataFrame:
    return records.sparkSession.range(1, numPartitions=1).select(
        inline(records.scalar())
    )
