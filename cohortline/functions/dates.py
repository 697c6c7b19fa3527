"""Calendar arithmetic on dates and timestamps without a time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def day_literal(day: date | None) -> Column:
    """Build a date literal from a string, since ``lit`` uses ``java.sql.Date``, which fails on early years."""
    return F.lit(day and day.isoformat()).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_offset(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``. For example, 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_range(first_month: ColumnOrName, last_month: ColumnOrName) -> Column:
    """Return an array of the months from ``first_month`` to ``last_month`` inclusive. Both must be month starts."""
    offsets = F.sequence(F.lit(0), month_offset(first_month, last_month))
    return F.transform(offsets, lambda offset: F.add_months(first_month, offset))


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day."""
    return as_column(timestamp) + F.make_dt_interval(F.lit(days))


def add_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Add ``minutes`` to a timestamp."""
    return as_column(timestamp) + F.make_dt_interval(mins=F.lit(minutes))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``, unaffected by daylight saving time."""
    interval = as_column(end) - as_column(start)
    seconds = interval.cast("long")
    fraction = interval - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def time_bucket(timestamp: ColumnOrName, minutes: int) -> Column:
    """Return the index of the fixed-width bucket of ``minutes`` that contains ``timestamp``."""
    epoch_day = F.unix_date(as_column(timestamp).cast("date")).cast("long")
    return F.floor(
        ((epoch_day * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)) / minutes
    )
