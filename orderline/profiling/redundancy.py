"""Detect redundant columns. NaN is treated as null, and comparisons are null-safe."""

from collections.abc import Mapping
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from orderline.functions.hashing import value_hash
from orderline.functions.numbers import nan_to_null
from orderline.operators.frames import (
    aggregate_to_rows,
    aggregate_per_column,
    without_nan,
)
from orderline.profiling.cells import aggregate_cells_by_column, unpivot_to_cells


def compare_column_pairs(rows: DataFrame, column_pairs: Mapping[str, str]) -> DataFrame:
    """Check whether each pair of columns has the same type and equal values on every row.

    `column_pairs` maps each column to keep to its suspected duplicate. Floating-point pairs also
    get `max_abs_difference`, to distinguish rounding error from real differences.
    """
    dtypes = dict(rows.dtypes)

    def build_comparison(left: str, right: str) -> dict[str, Column]:
        mismatch_count = count_if(~col(left).eqNullSafe(col(right)))
        max_diff = F.max(nan_to_null(F.abs(col(left) - col(right))))
        return {
            "kept_column": lit(left),
            "twin_column": lit(right),
            "differing_rows": mismatch_count,
            "is_equal": (mismatch_count == 0) & lit(dtypes[left] == dtypes[right]),
            "max_abs_difference": (
                max_diff if dtypes[left] == "double" else lit(None).cast("double")
            ),
        }

    return aggregate_to_rows(
        without_nan(rows), [build_comparison(*pair) for pair in column_pairs.items()]
    )


def suggest_columns_to_drop(rows: DataFrame, max_null_percent: int = 80) -> DataFrame:
    """Return the redundant columns, each with the first `reason` that applies.

    The reasons are `empty`, `mostly_empty`, `constant` and `copy`. A copy is equal on every row to
    an earlier column of the same type, named in `copy_of`.

    A first pass over hashes narrows down the candidate constants and copies. A second pass verifies
    the few remaining candidates against the actual values.
    """
    rows = without_nan(rows)
    dtypes = dict(rows.dtypes)
    checksums = _compute_column_checksums(rows)

    def build_checks(name: str) -> dict[str, Column]:
        checksum = checksums[name]
        copy_candidates = [
            when(bool_and(col(earlier).eqNullSafe(col(name))), earlier)
            for earlier in takewhile(lambda other: other != name, dtypes)
            if (dtypes[earlier], checksums[earlier]) == (dtypes[name], checksum)
        ]
        return {
            "row_count": count("*"),
            "null_count": count("*") - checksum.filled,
            "is_constant": (
                F.min(name) == F.max(name)
                if checksum.least == checksum.most
                else lit(False)
            ),
            "copy_of": coalesce(*copy_candidates, lit(None).cast("string")),
        }

    null_count = col("null_count")
    row_count = col("row_count")
    reason = (
        when(null_count == row_count, "empty")
        .when(null_count * 100 > row_count * max_null_percent, "mostly_empty")
        .when(col("is_constant"), "constant")
        .when(col("copy_of").isNotNull(), "copy")
    )
    droppable = aggregate_per_column(rows, rows.columns, build_checks).where(
        (row_count > 0) & reason.isNotNull()
    )
    copy_of = when(reason == "copy", col("copy_of"))
    return droppable.select(
        "column_name", reason.alias("reason"), copy_of.alias("copy_of"), null_count
    )


def _compute_column_checksums(rows: DataFrame) -> dict[str, Row]:
    """Compute a checksum of each column's value hashes. Identical columns have equal checksums."""
    checksum = struct(
        count("value").alias("filled"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        bit_xor("value").alias("mixed"),
    )
    checksum_rows = aggregate_cells_by_column(
        unpivot_to_cells(rows, value_hash), rows.columns, {"checksum": checksum}
    ).collect()
    empty_checksum = Row(filled=0, least=None, most=None, mixed=None)
    return {
        name: column_checksum or empty_checksum
        for name, column_checksum in checksum_rows
    }
