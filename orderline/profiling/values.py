"""Grain checks, value counts and previews for any table. NaN is treated as null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, collect_set, count, desc, explode, lit

from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import sum_or_zero
from orderline.operators.frames import without_nan
from orderline.operators.ranking import top_n, sort_report
from orderline.operators.repeats import find_duplicate_keys
from orderline.sources.workspace import checkpoint


def check_grain(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with the number of exact duplicate rows and whether `key` is unique."""
    return find_duplicate_keys(without_nan(rows), key).agg(
        sum_or_zero("duplicate_rows").alias("duplicate_rows"),
        (count("*") == 0).alias("is_unique"),
    )


def value_counts(rows: DataFrame, column: str, weight: Column | int = 1) -> DataFrame:
    """Return weighted row counts per non-null value, sorted by descending count, then by value."""
    non_null_rows = without_nan(rows).where(all_not_null(column))
    counts = non_null_rows.groupBy(column).agg(
        sum_or_zero(lit(weight)).alias("line_count")
    )
    return sort_report(counts, [desc("line_count"), column])


def crosstab(
    rows: DataFrame, down: str, across: str, weight: Column | int = 1
) -> DataFrame:
    """Count rows per pair of non-null values in long format, with 0 for pairs that never occur.

    Each row is weighted by `weight`.
    """
    pairs = without_nan(rows).where(all_not_null(down, across))
    counts = checkpoint(
        pairs.groupBy(down, across).agg(sum_or_zero(lit(weight)).alias("line_count"))
    )
    across_values = explode(counts.select(collect_set(across)).scalar()).alias(across)
    zero_counts = (
        counts.select(down)
        .distinct()
        .select(down, across_values, lit(0).alias("line_count"))
    )
    return (
        counts.union(zero_counts)
        .groupBy(down, across)
        .agg(F.sum("line_count").alias("line_count"))
    )


def preview_rows(rows: DataFrame, columns: Sequence[str], limit: int = 5) -> DataFrame:
    """Return a deterministic preview: the first `limit` rows sorted by `columns`, nulls last."""
    selected = without_nan(rows.select(*columns))
    return top_n(selected, limit, [asc_nulls_last(name) for name in columns])


def first_distinct_values(
    rows: DataFrame, column: str, order_by: str, limit: int = 5
) -> DataFrame:
    """Return a column's first `limit` distinct values, each with its minimum `order_by` value."""
    sortable_rows = without_nan(rows.select(column, order_by)).where(
        all_not_null(order_by)
    )
    first_occurrences = sortable_rows.groupBy(column).agg(
        F.min(order_by).alias(order_by)
    )
    return top_n(first_occurrences, limit, [order_by, asc_nulls_last(column)])
