"""Date and time expressions that are independent of the session time zone and parser policy."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    date_add,
    date_sub,
    explode,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    weekday,
    when,
)

# Date formats used in the logs: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and d/M/yyyy.
# Spark's cast is more lenient, so a regex validates the format first and the cast only checks that the date exists.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_ISO_DATE_OR_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_DAY_FIRST_PATTERN = rf"\A\d\d?/\d\d?/{_YEAR_PATTERN}\z"

_MAX_ENUMERATED_RANGE = timedelta(days=366)


def parse_day(text: Column) -> Column:
    """Parse a date string in one of the three log formats, returning null if it is invalid."""
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    day_first = when(text.rlike(_DAY_FIRST_PATTERN), concat_ws("-", year, month, day))
    return (
        when(text.contains("/"), day_first)
        .when(text.rlike(_ISO_DATE_OR_TIMESTAMP_PATTERN), text)
        .try_cast("date")
    )


def parse_iso_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text).try_cast("date")


def detect_date_format(text: Column) -> Column:
    """Classify a date string's format as missing, unreadable, day_first, iso_time or iso."""
    return (
        when(text.isNull(), "missing")
        .when(parse_day(text).isNull(), "unreadable")
        .when(text.contains("/"), "day_first")
        .when(text.contains(":"), "iso_time")
        .otherwise("iso")
    )


def date_range_prefilter(text: Column, start: date, end: date) -> Column:
    """Build a predicate that matches every date string in the range, with few false positives.

    It compares the raw string with literals, so it can be pushed down to a Parquet scan to skip row groups.
    """
    if end - start > _MAX_ENUMERATED_RANGE:
        return text.isNotNull()
    day_first = {
        f"{day.day:0{day_width}}/{day.month:0{month_width}}/{day.year:04}"
        for day in days_between(start, end)
        for day_width in (1, 2)
        for month_width in (1, 2)
    }
    return text.between(start.isoformat(), f"{end.isoformat()} 23:59:59") | text.isin(
        sorted(day_first)
    )


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def format_iso_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def add_hours(day: Column, hours: Column | int) -> Column:
    """Add ``hours`` to the start of ``day``, returning a timestamp without time zone."""
    return day.cast("timestamp_ntz") + make_dt_interval(lit(0), lit(hours))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return add_hours(timestamp.cast("date"), hour(timestamp))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def explode_date_offsets(day: Column, start_offset: int, end_offset: int) -> Column:
    """Generate one row per date from ``day + start_offset`` to ``day + end_offset``, inclusive."""
    return explode(
        array(
            *[date_add(day, offset) for offset in range(start_offset, end_offset + 1)]
        )
    )
