"""Calendar keys derived from a reading's date and time of day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hour_of(time: Column | str) -> Column:
    """The integer in the first two characters of ``HH:MM:SS``.

    Minutes and seconds are ignored and ``24:00:00`` gives 24. Null when the
    time is null or does not start with two digits.
    """
    t = F.col(time) if isinstance(time, str) else time
    return F.when(t.rlike("^[0-9]{2}"), F.substring(t, 1, 2).cast("int"))


# A time of day whose hour is 00-24.
CLOCK_HOUR_PATTERN = "^([01][0-9]|2[0-4])"


def has_clock_hour(time: Column | str) -> Column:
    """True when ``time`` starts with an hour 00-24 (null for a null time)."""
    t = F.col(time) if isinstance(time, str) else time
    return t.rlike(CLOCK_HOUR_PATTERN)


def clock_hour(time: Column | str) -> Column:
    """Like :func:`hour_of`, but null outside 0-24, where hours have meaning.

    One anchored pattern test and one two-character cast per row.
    """
    t = F.col(time) if isinstance(time, str) else time
    return F.when(has_clock_hour(t), F.substring(t, 1, 2).cast("int"))


def with_calendar(readings: DataFrame) -> DataFrame:
    """Adds ``year``, ``month``, ``day`` and ``hour`` to every reading."""
    return readings.select(
        "*",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        hour_of("time").alias("hour"),
    )


def year_bounds(first_year: int, last_year: int) -> Column:
    """Keeps dates of an inclusive range of years.

    Written as a date range rather than ``year(date) BETWEEN`` so the bounds
    reach the Parquet scan as pushed filters and prune row groups.
    """
    return F.col("date").between(
        F.lit(dt.date(first_year, 1, 1)), F.lit(dt.date(last_year, 12, 31))
    )
