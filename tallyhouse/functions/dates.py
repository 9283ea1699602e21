"""Date parsing and time arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, translate, trunc, when

# Supported date formats: yyyy-M-d, yyyy/M/d and yyyyMMdd.
DASHED_DATE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
SLASHED_DATE = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
COMPACT_DATE = "([0-9]{4})([0-9]{2})([0-9]{2})"


def read_date(text: Column) -> Column:
    """Parse the date before the first space or uppercase T.

    Return null unless it is a valid Gregorian date (year 1 or later) in a supported format. Year-last
    formats are not parsed because the order of day and month is ambiguous.
    """

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"\A(?!0000){pattern}(?:[ T]|\z)")

    normalized = (
        when(matches_format(DASHED_DATE), text)
        .when(matches_format(SLASHED_DATE), translate(text, "/", "-"))
        .when(
            matches_format(COMPACT_DATE),
            regexp_replace(text, rf"\A{COMPACT_DATE}", "$1-$2-$3"),
        )
    )
    return normalized.try_cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time between two ``timestamp_ntz`` values, truncated to whole seconds."""
    return (end - start).cast("long")
