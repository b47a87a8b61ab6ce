"""Date arithmetic on epoch milliseconds, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    inline,
    lit,
    make_date,
    month,
    struct,
    substring,
    timestamp_seconds,
    unix_seconds,
    year,
)

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR
SECONDS_PER_DAY = 86_400


def epoch_millis_to_date(millis: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in ``zone``.

    Values are truncated toward zero to whole seconds, so -500 maps to 1970-01-01 in UTC.
    """
    seconds = (millis / 1000).cast("long")
    if zone != "UTC":
        seconds = unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def order_day(zone: str = "UTC") -> Column:
    """Return an order's reporting date: its ``order_date`` as a date in ``zone``."""
    return epoch_millis_to_date(col("order_date"), zone)


def has_valid_order_date() -> Column:
    """Check that ``order_date`` is positive. The exports use 0 or less as placeholders."""
    return col("order_date") > 0


def utc_day(millis: Column) -> Column:
    """Floor epoch milliseconds to a UTC date, so -500 maps to 1969-12-31."""
    return date_from_unix_date(floor(millis / MILLIS_PER_DAY).cast("int"))


def start_of_day_millis(day: datetime.date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - datetime.date(1970, 1, 1)).days * MILLIS_PER_DAY


def to_month_index(date: Column) -> Column:
    """Convert a date to the number of months since January of year 0."""
    return year(date) * 12 + month(date) - 1


def format_month_index(index: Column) -> Column:
    """Format an index from :func:`to_month_index` as ``yyyy-MM``."""
    return year_month_of(make_date((index / 12).cast("int"), index % 12 + 1, lit(1)))


def format_day(date: Column) -> Column:
    """Extract ``yyyy-MM-dd`` from a date or a string that starts with one."""
    return substring(date.cast("string"), 1, 10)


def year_month_of(date: Column) -> Column:
    """Extract ``yyyy-MM`` from a date or a string that starts with one."""
    return substring(date.cast("string"), 1, 7)


def year_of(date: Column) -> Column:
    """Extract ``yyyy`` from a date or a string that starts with one."""
    return substring(date.cast("string"), 1, 4)


def calendar_periods(date: Column) -> dict[str, Column]:
    """Return the day, month and year periods of a date, keyed by grain."""
    return {
        "day": format_day(date),
        "month": year_month_of(date),
        "year": year_of(date),
    }


def explode_periods(periods: dict[str, Column]) -> Column:
    """Explode ``periods`` into one row per entry, with ``grain`` and ``period`` columns."""
    entries = (
        struct(lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    )
    return inline(array(*entries))
