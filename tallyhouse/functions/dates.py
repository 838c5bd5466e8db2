"""Month arithmetic and UTC timestamp conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def is_month_start(date_col: Column | str) -> Column:
    """Check whether a date is the first day of its month."""
    return F.dayofmonth(date_col) == 1


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_number(month_index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        F.pmod(month_index, F.lit(12)) + 1,
        F.lit(1),
    )


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyymm key."""
    return F.year(date_col) * 100 + F.month(date_col)


def is_date_key(key: Column) -> Column:
    """Check whether a number is a valid yyyymm key with a four-digit year."""
    return key.between(100_001, 999_912) & (key % 100).between(1, 12)


def month_from_key(key: Column) -> Column:
    """Convert a yyyymm key to the first day of that month, or null if the month is invalid."""
    month = key % 100
    return F.when(
        month.between(1, 12), F.make_date((key / 100).cast("int"), month, F.lit(1))
    )


def format_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring_index(F.to_date(date_col).cast("string"), "-", 2)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_day(timestamp), "week")


def utc_minute_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm UTC``, truncated to the minute."""
    minutes = (F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 60).cast(
        "int"
    )
    time_str = F.format_string(
        " %02d:%02d UTC", (minutes / 60).cast("int"), minutes % 60
    )
    return F.concat(utc_day(timestamp).cast("string"), time_str)
