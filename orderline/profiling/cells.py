"""Unpivot a wide table to one row per cell for per-column aggregation.

An aggregate with several expensive functions for each of fifty columns is too wide for Spark's
code generation. Running the same functions over cells grouped by column is several times faster.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, posexplode

from orderline.operators.frames import alias_expressions


def unpivot_to_cells(rows: DataFrame, value_fn: Callable[[str], Column]) -> DataFrame:
    """Return each cell's zero-based column index (`place`) and its `value` in a common type."""
    return rows.select(
        posexplode(array(*map(value_fn, rows.columns))).alias("place", "value")
    )


def aggregate_cells_by_column(
    cells: DataFrame, columns: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate cells into one row per `column_name`. A column without cells gets nulls."""
    column_names = cells.sparkSession.tvf.posexplode(lit(list(columns))).toDF(
        "place", "column_name"
    )
    stats = cells.groupBy("place").agg(*alias_expressions(aggregates))
    return column_names.join(stats, "place", "left").drop("place")
