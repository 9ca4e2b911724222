"""Rounding, exact monetary arithmetic, and ratios that return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, sqrt, try_divide

from orderline.schema import MONEY_TYPE, MONEY_TOTAL_TYPE


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return nanvl(column, lit(None).cast("double"))


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(column) < float("inf")


def round_half_even(column: Column, places: int) -> Column:
    """Round a double to `places` decimal places by scaling, rounding half to even and unscaling.

    This differs from Spark's `bround`, which uses the value's decimal representation: 1.015 is
    stored just below the tie and rounds to 1.01 here. Adding 0.0 normalizes -0.0 to 0.0.
    """
    scale = 10.0**places
    return rint(column * scale) / scale + 0.0


def to_money(amount: Column | str) -> Column:
    """Cast a double to a decimal amount, rounding to cents with ties away from zero.

    NaN and overflowing values become null. The load jobs report them as `unfit_amounts`.
    """
    return as_column(amount).try_cast(MONEY_TYPE)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or 0 if there are none, independent of row order."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return safe_divide(as_column(part) * 100, total)


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the Wilson score interval's lower bound, a conservative rate for small samples."""
    margin = z * sqrt(safe_divide(successes, trials) * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
