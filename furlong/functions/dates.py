"""Date, timestamp and racing calendar expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_format,
    lit,
    trim,
    when,
    year,
)

from furlong.functions.text import Text, fully_matches

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
)

_FIRST_MONTH_OF_SEASON = 8

UNKNOWN_MONTH = "unknown"


def parse_iso_date(text: Text) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null otherwise."""
    return when(fully_matches(text, _DATE_PATTERN), trim(text)).try_cast("date")


def parse_iso_timestamp(text: Text) -> Column:
    """Parse an ISO 8601 timestamp with seconds and either ``Z`` or an offset; return null otherwise."""
    return when(fully_matches(text, _TIMESTAMP_PATTERN), trim(text)).try_cast(
        "timestamp_ltz"
    )


def season_of(date_col: Column | str) -> Column:
    """Return the racing season: the year of the latest 1 August on or before the date."""
    return year(add_months(date_col, 1 - _FIRST_MONTH_OF_SEASON))


def month_of(date_col: Column | str) -> Column:
    """Format the date as ``yyyy-MM``, or return ``UNKNOWN_MONTH`` if it is null."""
    return coalesce(date_format(date_col, "yyyy-MM"), lit(UNKNOWN_MONTH))
