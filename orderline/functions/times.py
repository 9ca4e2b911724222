"""Timestamp parsing and calendar periods, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, regexp_replace, struct, trunc

from orderline.functions.numbers import as_column
from orderline.schema import CALENDAR_END, CALENDAR_START

# Export timestamps use month/day/year hour:minute with optional zero padding: 1/3/2016 2:05.
_EXPORT_DATE = "([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
_EXPORT_TIME_OF_DAY = "([0-9]{1,2}):([0-9]{1,2})"
# Any other string matches with empty capture groups, so one pass both validates and reformats.
_EXPORT_TIMESTAMP = rf"(?Us)\A(?:\s*+{_EXPORT_DATE}\s++{_EXPORT_TIME_OF_DAY}\s*+|.*)\z"

# Reporting grains, from finest to coarsest, with the number of periods per year.
PERIODS_PER_YEAR = {"month": 12, "quarter": 4, "year": 1}


def parse_export_time(text: Column) -> Column:
    """Parse an export timestamp as `timestamp_ntz`. Malformed or invalid values become null.

    Extra whitespace is ignored. Rewriting to ISO format avoids time zone conversion, so a
    timestamp in a daylight saving gap is parsed as written.
    """
    return regexp_replace(text, _EXPORT_TIMESTAMP, "$3-$1-$2 $4:$5:00").try_cast(
        "timestamp_ntz"
    )


def period_start(column: Column | str, grain: str = "month") -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month, quarter or year."""
    return trunc(as_column(column).cast("date"), grain)


def periods_of(day: str) -> Column:
    """Return a date's month, quarter and year as an array of (`grain`, `period_start`) structs."""
    periods = [
        struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in PERIODS_PER_YEAR
    ]
    return array(*periods)


def in_calendar(
    day: str, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> Column:
    """Check whether a date is within the calendar range. Supports predicate pushdown."""
    return col(day).between(start, end)
