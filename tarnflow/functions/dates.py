"""Date and time conversions for strings and epoch values. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Accepted formats: day/month/year with optional zero padding, ISO dates, and 24-hour times.
_DAY_MONTH_YEAR_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIME_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# The first and last epoch second of the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_day_month_year(text: Column) -> Column:
    """Parse a day/month/year date such as ``7/3/2024`` or ``07/03/2024``; other formats and invalid dates give null."""
    reordered = F.array_join(F.reverse(F.split(text, "/")), "-")
    return F.when(text.rlike(_DAY_MONTH_YEAR_PATTERN), reordered.try_cast("date"))


def normalize_date(text: Column) -> Column:
    """Reformat a day/month/year string as ``yyyy-MM-dd``, or return null if the date is invalid."""
    return parse_day_month_year(text).cast("string")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_day_month_year(date: Column) -> Column:
    """Format a date as ``d/M/yyyy``, for example ``7/3/2024``."""
    year = F.lpad(F.year(date).cast("string"), 4, "0")
    return F.concat(
        F.day(date).cast("string"),
        F.lit("/"),
        F.month(date).cast("string"),
        F.lit("/"),
        year,
    )


def second_of_day(text: Column) -> Column:
    """Convert a time from ``00:00:00`` to ``23:59:59`` to seconds since midnight; other input gives null."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(text.rlike(_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or return null outside the years 1 to 9999."""
    valid_seconds = F.when(epoch_seconds.between(*_EPOCH_SECONDS_RANGE), epoch_seconds)
    return F.date_from_unix_date(F.floor(valid_seconds / SECONDS_PER_DAY).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")


def max_timestamp() -> Column:
    """Return the last second of the year 9999, as an upper bound for message timestamps."""
    return F.timestamp_seconds(F.lit(_EPOCH_SECONDS_RANGE[1]))
