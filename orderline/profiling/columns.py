"""Exact column profiles for any table. NaN is treated as null throughout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from orderline.functions.fields import field_kind
from orderline.functions.numbers import round_half_even
from orderline.operators.frames import (
    aggregate_per_column,
    merge_summaries,
    without_nan,
)
from orderline.operators.quantiles import QUARTILES, exact_quantiles
from orderline.profiling.cells import aggregate_cells_by_column, unpivot_to_cells

_FIELD_KINDS = ("missing", "whole", "fraction", "text")


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and null and non-null counts."""
    column_metadata = {
        name: (index, dtype) for index, (name, dtype) in enumerate(rows.dtypes, 1)
    }

    def profile_aggregates(name: str) -> dict[str, Column]:
        position, data_type = column_metadata[name]
        return {
            "position": lit(position),
            "data_type": lit(data_type),
            "row_count": count("*"),
            "non_null_count": count(name),
        }

    null_count = col("row_count") - col("non_null_count")
    profile = aggregate_per_column(without_nan(rows), rows.columns, profile_aggregates)
    return profile.withColumns({"null_count": null_count, "has_nulls": null_count > 0})


def null_counts(rows: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    return profile_columns(rows).where("has_nulls").select("column_name", "null_count")


def distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count of distinct non-null values in each of `columns`, in a single scan.

    Multiple `count_distinct` calls in one aggregate would copy each row once per column at full
    width. Here each copy has only one field per data type.
    """
    column_types = dict(rows.dtypes)
    field_types = sorted({column_types[name] for name in columns})

    def build_cell(index: int, name: str) -> Column:
        fields = [
            (col(name) if dtype == column_types[name] else lit(None).cast(dtype)).alias(
                f"slot_{i}"
            )
            for i, dtype in enumerate(field_types)
        ]
        return struct(when(col(name).isNotNull(), index).alias("place"), *fields)

    cells = without_nan(rows).select(
        inline(array(*[build_cell(*c) for c in enumerate(columns)]))
    )
    return aggregate_cells_by_column(
        cells.distinct(), columns, {"distinct_count": count("*")}
    ).fillna(0)


def describe_numeric(rows: DataFrame, decimal_places: Mapping[str, int]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per column.

    `decimal_places` selects the columns and sets their rounding, which is applied last.
    """

    def summary_aggregates(name: str) -> dict[str, Column]:
        return {
            "value_count": count(name),
            "mean": avg(name),
            "std_dev": stddev_samp(name),
            "min_value": F.min(name),
            "max_value": F.max(name),
        }

    def round_stat(stat_name: str) -> Column:
        cases = [
            when(col("column_name") == name, round_half_even(col(stat_name), scale))
            for name, scale in decimal_places.items()
        ]
        return coalesce(*cases).alias(stat_name)

    numeric_df = without_nan(
        rows.select(*[col(name).cast("double") for name in decimal_places])
    )
    unpivoted = numeric_df.unpivot([], list(decimal_places), "column_name", "value")
    quartiles = exact_quantiles(unpivoted, "value", ["column_name"])
    stats = merge_summaries(
        aggregate_per_column(numeric_df, decimal_places, summary_aggregates),
        quartiles,
        on=["column_name"],
    )
    stat_names = ["mean", "std_dev", "min_value", *QUARTILES, "max_value"]
    return stats.select("column_name", "value_count", *map(round_stat, stat_names))


def infer_column_types(string_df: DataFrame) -> DataFrame:
    """Infer each string column's type from all its values, and include the supporting counts."""
    field_kinds = unpivot_to_cells(string_df, col).select(
        "place", field_kind(col("value")).alias("kind")
    )
    aggregates = {
        f"{kind}_fields": count_if(col("kind") == kind) for kind in _FIELD_KINDS
    }
    inferred_type = (
        when(col("text_fields") > 0, "string")
        .when(col("fraction_fields") > 0, "double")
        .when(col("whole_fields") > 0, "bigint")
        .otherwise("string")
    )
    kind_counts = aggregate_cells_by_column(
        field_kinds, string_df.columns, aggregates
    ).fillna(0)
    return kind_counts.withColumn("inferred_type", inferred_type)
