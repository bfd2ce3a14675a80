"""Timestamps, UTC dates, Sunday-based weeks and the integer date keys of the marts."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    current_timezone,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    explode,
    floor,
    lit,
    make_date,
    month,
    octet_length,
    sequence,
    substring,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_FRACTION_PATTERN}?{_ZONE_PATTERN}?)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD[( |T)HH:MM:SS[.ffffff][zone]]`, defaulting to UTC. Any other input returns null.

    The format is validated first because Spark's cast also accepts a bare year, padding and single-digit components.
    """
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = (
        when(octet_length(text) == 10, "T00:00:00Z").when(has_zone, "").otherwise("Z")
    )
    return when(text.rlike(TIMESTAMP_PATTERN), _cast_in_utc(text, suffix))


def parse_plain_timestamp(text: Column) -> Column:
    """Parse exactly `YYYY-MM-DD HH:MM:SS` as UTC. Any other input returns null."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        _cast_in_utc(text, lit("Z")),
    )


def _cast_in_utc(text: Column, zone_suffix: Column) -> Column:
    """Cast a string to a timestamp, appending `zone_suffix` unless the session time zone is UTC.

    Parsing a zone doubles the cost of the cast, so the expression lets the optimizer drop the suffix in a UTC session.
    """
    is_utc_session = current_timezone().isin("UTC", "Etc/UTC")
    return (
        when(is_utc_session, text)
        .otherwise(concat(text, zone_suffix))
        .try_cast("timestamp")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`."""
    return datediff(end, start).cast("long")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return date_sub(day, dayofweek(day) - 1)


def week_of_year(day: Column | str) -> Column:
    """Return the Sunday-based week number, 0 to 53. Days before the year's first Sunday are in week 0."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7)


def month_key(day: Column | str) -> Column:
    """Convert a date to an integer YYYYMM key."""
    return year(day).cast("long") * 100 + month(day)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return month_key(day) * 100 + dayofmonth(day)


def month_of_key(key: str) -> Column:
    """Extract YYYYMM from a YYYYMMDD key column."""
    return floor(col(key) / 100)


def year_of_key(key: str) -> Column:
    """Extract YYYY from a YYYYMMDD key column."""
    return floor(col(key) / 10_000)


def date_of_key(key: str) -> Column:
    """Convert a YYYYMMDD key column to a date."""
    return make_date(year_of_key(key), month_of_key(key) % 100, col(key) % 100)


def month_number(year_month: str) -> Column:
    """Convert a YYYYMM column to a month index that is consecutive across year boundaries."""
    return floor(col(year_month) / 100) * 12 + col(year_month) % 100


def explode_date_range(start: Column | date, end: Column | date) -> Column:
    """Generate one row per date from `start` to `end`, inclusive."""
    return explode(sequence(lit(start), lit(end)))


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime job parameter to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )
