"""Multi-column null predicates. Unlike `dropna`, they are pushed down to a Parquet scan."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(operator.and_, [col(name).isNotNull() for name in columns])


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return ~all_not_null(*columns)
