"""Date arithmetic on timestamps without a time zone (``timestamp_ntz``).

``timestampdiff``, ``date_trunc`` and ``unix_seconds`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. This module avoids those functions.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, month, trunc, year

EPOCH = date(1970, 1, 1)


def subtract_days(day: date, days: int) -> date:
    return day - timedelta(days=days)


def subtract_years(day: date, years: int) -> date:
    """Subtract years from a date, mapping 29 February to the 28th in non-leap years."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight at the start of that day."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    return trunc(truncate_to_day(column), "month")


def to_month_index(column: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(truncate_to_day(column)) * 12 + month(truncate_to_day(column))


def is_before_day(column: str, day: date) -> Column:
    """Check whether a timestamp is before ``day``. Compares the raw column to allow predicate pushdown."""
    return col(column) < timestamp_ntz_literal(day)


def is_in_date_range(column: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls within a date range, inclusive of both ends."""
    return ~is_before_day(column, start_date) & is_before_day(
        column, end_date + timedelta(days=1)
    )


def is_in_last_days(column: str, today: date, days: int) -> Column:
    """Check whether a timestamp falls within the last ``days`` full days, excluding ``today``."""
    return is_in_date_range(column, subtract_days(today, days), subtract_days(today, 1))


def make_seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18, 6)").cast("double")


def interval_to_hours(interval: Column) -> Column:
    return interval_to_seconds(interval) / 3600


def from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_ntz_literal(EPOCH) + make_seconds_interval(seconds)


def to_epoch_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00, rounded down."""
    return floor(
        (col(column) - timestamp_ntz_literal(EPOCH)).cast("decimal(18, 6)")
    ).cast("bigint")
