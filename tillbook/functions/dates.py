"""Date, month and wall-clock time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    minute,
    sequence,
    substring,
    unix_date,
    when,
)

# Month abbreviations used in upload metadata and manually entered targets.
MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_AND_TIME = _DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_YEAR = r"\A[1-9][0-9]{3}\z"


def leading_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` prefix as a date; return null if missing or invalid."""
    return when(text.rlike(_DATE), substring(text, 1, 10).try_cast("date"))


def whole_timestamp(text: Column) -> Column:
    """Parse the entire string as a ``YYYY-MM-DD HH:MM:SS`` timestamp; return null if invalid."""
    return when(text.rlike(_DATE_AND_TIME), text.try_cast("timestamp_ntz"))


def parse_month_start(month_name: Column, year: Column) -> Column:
    """Return the first day of a month given as ``JUL`` and ``2021``, or null for other formats."""
    month = array_position(lit(list(MONTH_NAMES)), month_name).cast("int")
    return when(
        (month > 0) & year.rlike(_YEAR), make_date(year.try_cast("int"), month, lit(1))
    )


def month_key(date: Column) -> Column:
    """Format a date or wall-clock timestamp as ``YYYY-MM``."""
    return substring(date.cast("date").cast("string"), 1, 7)


def month_index(date: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)


def date_range(start_date: Column, end_date: Column) -> Column:
    """Return an array of the dates in the inclusive range, or null if the range is empty."""
    return when(start_date <= end_date, sequence(start_date, end_date))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def time_slot(timestamp: Column, minutes: int) -> Column:
    """Return the bucket index of a wall-clock timestamp, using buckets ``minutes`` wide."""
    epoch_days = unix_date(timestamp.cast("date")).cast("long")
    return floor(
        (epoch_days * 1440 + hour(timestamp) * 60 + minute(timestamp)) / minutes
    )
