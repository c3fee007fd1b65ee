"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_seconds`` all convert through the
session time zone, which shifts local times that fall in a daylight-saving gap. These helpers do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")


def month_label(timestamp_col: str) -> Column:
    """Format a timestamp as 'YYYY-MM'."""
    return F.substring_index(day_of(timestamp_col).cast("string"), "-", 2)


def hour_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def ceil_to_day(timestamp_col: str) -> Column:
    """Return the first date that starts at or after the timestamp."""
    day = day_of(timestamp_col)
    return F.when(day.cast("timestamp_ntz") == F.col(timestamp_col), day).otherwise(
        F.date_add(day, 1)
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, rounded towards negative infinity."""
    return F.floor((F.col(end_col) - F.col(start_col)).cast("decimal(20,6)")).cast(
        "bigint"
    )


def start_of_day(date_str: str) -> Column:
    """Convert a 'YYYY-MM-DD' string to a timestamp at the start of that day."""
    return F.lit(date_str).cast("timestamp_ntz")
