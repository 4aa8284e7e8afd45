"""Date and TIMESTAMP_NTZ arithmetic. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, trunc, year


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_quarter(timestamp: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(truncate_to_day(timestamp), "quarter")


def months_since(start_date: date, day: Column | str) -> Column:
    """Return the number of calendar months from `start_date` to `day`, negative if `day` is in an earlier month."""
    return (year(day) - start_date.year) * 12 + month(day) - start_date.month


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports years before 1000, which typos can produce."""
    return lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: date) -> Column:
    """Return a TIMESTAMP_NTZ literal. A plain date is treated as the start of that day."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
