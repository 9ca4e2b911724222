"""Approximate profiling for very large inputs. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from orderline.functions.hashing import distinct_sketch, value_hash
from orderline.operators.frames import aggregate_per_column, without_nan
from orderline.operators.quantiles import QUARTILES
from orderline.profiling.cells import aggregate_cells_by_column, unpivot_to_cells


def approx_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    non_null_count = count("value")
    estimate = hll_sketch_estimate(distinct_sketch("value"))
    counts = {
        "non_null_count": non_null_count,
        "distinct_estimate": least(estimate, non_null_count),
    }
    return aggregate_cells_by_column(
        unpivot_to_cells(without_nan(rows), value_hash), rows.columns, counts
    ).fillna(0)


def approx_quartiles(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 1e-4
) -> DataFrame:
    """Return one estimate per column and `quartile`, with rank error at most `rank_error` * n."""
    numeric_df = without_nan(
        rows.select(*[col(name).cast("double") for name in columns])
    )

    def build_summary(name: str) -> dict[str, Column]:
        estimates = percentile_approx(
            name, list(QUARTILES.values()), round(1 / rank_error)
        )
        return {"value_count": count(name), "estimates": estimates}

    summaries = aggregate_per_column(numeric_df, columns, build_summary)
    return summaries.withColumn("quartile", explode(lit([1, 2, 3]))).select(
        "column_name",
        "quartile",
        "value_count",
        element_at("estimates", col("quartile")).alias("estimate"),
    )


def frequent_keys(
    rows: DataFrame, columns: Sequence[str], min_percent: float = 1.0
) -> DataFrame:
    """Return the values found in at least `min_percent` of a column's non-null rows, with counts.

    A Misra-Gries sketch finds a few candidates per column, with no false negatives. A second pass
    counts only the candidates, which avoids grouping by every key. The columns must share a type.
    """
    # Halve the support threshold as a safety margin; the sketch holds 200 / min_percent values.
    candidates = rows.freqItems(list(columns), min_percent / 200).first()
    keys = [
        struct(
            when(col(name).isNotNull(), name).alias("column_name"),
            when(col(name).isin(candidate_values), col(name)).alias("key_value"),
        )
        for name, candidate_values in zip(columns, candidates, strict=True)
    ]
    counts = (
        rows.select(inline(array(*keys)))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("line_estimate"))
        .withColumn(
            "_all", F.sum("line_estimate").over(Window.partitionBy("column_name"))
        )
    )
    is_frequent = col("line_estimate") * 100 >= col("_all") * min_percent
    return counts.where(col("key_value").isNotNull() & is_frequent).drop("_all")
