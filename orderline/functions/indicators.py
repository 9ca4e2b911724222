"""Order-line business rules shared by cleaning, profiling and validation.

The predicates never return null: a null input evaluates to false.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from orderline.schema import CANCELLED_STATUSES, FRAUD_STATUS, OPEN_STATUSES


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def is_cancelled(
    status_col: str, statuses: Sequence[str] = CANCELLED_STATUSES
) -> Column:
    """Check whether the order was cancelled, meaning the line was never delivered."""
    return null_to_false(col(status_col).isin(*statuses))


def is_fraud(status_col: str) -> Column:
    """Check whether the order was blocked as suspected fraud."""
    return null_to_false(col(status_col) == FRAUD_STATUS)


def is_open(status_col: str) -> Column:
    """Check whether the order is still pending or processing. Supports predicate pushdown."""
    return col(status_col).isNotNull() & col(status_col).isin(*OPEN_STATUSES)


def is_late(actual_days_col: str, scheduled_days_col: str) -> Column:
    """Check whether delivery took strictly longer than scheduled."""
    return null_to_false(col(actual_days_col) > col(scheduled_days_col))


def is_loss(profit_col: str) -> Column:
    """Check whether the line's profit is negative."""
    return null_to_false(col(profit_col) < 0)
