"""Distributed exact quantiles. Unlike `percentile`, these never collect a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from orderline.operators.ranking import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles per group, with one double column per named probability.

    Groups with only null values are omitted. Quantile p of n values is linearly interpolated at
    zero-based position p * (n - 1) in the sorted values. Rows are first aggregated to value counts,
    so only distinct values are sorted.
    """
    return quantiles_from_counts(
        rows.groupBy(*by, value_col).count(), value_col, by, probabilities
    )


def quantiles_from_counts(
    counts: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute `exact_quantiles` from a pre-aggregated `count` per group and distinct value."""
    non_null_counts = counts.where(col(value_col).isNotNull())
    ranked = running_totals(
        non_null_counts, [value_col], {"count": col("count")}, within=by
    )
    end = col("running_count")
    start = end - col("count")

    def value_at(position: Column) -> Column:
        return F.max(
            when((start <= position) & (position < end), col(value_col).cast("double"))
        )

    def quantile(probability: float) -> Column:
        position = (col("total_count") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        interpolated = lower + (upper - lower) * F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    return ranked.groupBy(*by).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )
