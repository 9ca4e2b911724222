"""Null handling, casting and type inference for the string fields of an export."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

# Tokens that represent a missing value in exports.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Stricter than Spark's own casts, which accept padding, `1d` and `Infinity`.
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}


def present(field: Column) -> Column:
    """Return the field unchanged, or null if it is a missing-value token."""
    return when(~field.isin(*MISSING_TOKENS), field)


def cast_field(field: Column, data_type: str, zero_fractions: bool = False) -> Column:
    """Cast a field to string, int, bigint or double. Missing or invalid values become null.

    With `zero_fractions`, values such as `725.0` are accepted as integers.
    """
    if data_type == "string":
        return present(field)
    if zero_fractions and data_type != "double":
        field = regexp_replace(field, r"\.0++\z", "")
    return when(field.rlike(_NUMERIC_PATTERNS[data_type]), field.try_cast(data_type))


def field_kind(field: Column) -> Column:
    """Classify a field as `missing`, `whole` (bigint), `fraction` (any other number) or `text`."""
    return (
        when(present(field).isNull(), "missing")
        .when(~field.rlike(_DECIMAL_PATTERN), "text")
        .when(cast_field(field, "bigint").isNotNull(), "whole")
        .otherwise("fraction")
    )
