"""Gaps between a reading and a target, and their Gaussian weights.

Every weight is ``exp(-(gap / h)^2)``: no factor of one half and no
normalising constant, so a gap of zero weighs exactly 1 and a far gap can
underflow to exactly 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day of the year on which each month starts, counted in a non-leap year
# (January 0, February 31, March 59, ...). The seasonal day number of a date
# is this offset plus its day of month, in every year.
MONTH_START_OFFSETS = (0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334)

HOUR_GAPS = ("circular", "forward")
DATE_GAPS = ("circular", "month31", "leap_year", "elapsed")


def _col(c: Column | str | int | dt.date) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def gaussian(gap: Column, bandwidth: float | Column) -> Column:
    """``exp(-(gap / h)^2)``."""
    h = bandwidth if isinstance(bandwidth, Column) else F.lit(float(bandwidth))
    return F.exp(-F.pow(gap / h, 2))


def hour_gap_circular(hour: Column | str, target_hour: Column | str | int) -> Column:
    """Clock distance ``min(d, 24 - d)`` with ``d = |hour - target|``; 24 acts as 0."""
    d = F.abs(_col(hour) - _col(target_hour))
    return F.least(d, F.lit(24) - d)


def hour_gap_forward(hour: Column | str, target_hour: Column | str | int) -> Column:
    """Hours counted forward from the target, ``(hour - target) mod 24``.

    A reading one hour before the target is 23 hours away.
    """
    return F.pmod(_col(hour) - _col(target_hour), F.lit(24))


def season_day(date: Column | str | dt.date) -> Column:
    """Non-leap day number of a date: month offset plus day of month.

    29 February and 1 March share a number, in every year.
    """
    d = _col(date)
    offsets = F.array(*[F.lit(o) for o in MONTH_START_OFFSETS])
    return F.element_at(offsets, F.month(d)) + F.dayofmonth(d)


def date_gap_circular(date: Column | str, target_date: Column | str | dt.date) -> Column:
    """Seasonal gap in days, year ignored: ``d``, or ``366 - d`` when ``d > 183``."""
    d = F.abs(season_day(date) - season_day(target_date))
    return F.when(d > 183, F.lit(366) - d).otherwise(d)


def date_gap_month31(date: Column | str, target_date: Column | str | dt.date) -> Column:
    """Seasonal gap on ``31 * month + day``, with no wrap at New Year."""
    a, b = _col(date), _col(target_date)
    return F.abs(
        (F.month(a) * 31 + F.dayofmonth(a)) - (F.month(b) * 31 + F.dayofmonth(b))
    )


def date_gap_leap_year(date: Column | str, target_date: Column | str | dt.date) -> Column:
    """Days between both month-days placed in the leap year 2000, no wrap."""
    a, b = _col(date), _col(target_date)
    return F.abs(
        F.datediff(
            F.make_date(F.lit(2000), F.month(a), F.dayofmonth(a)),
            F.make_date(F.lit(2000), F.month(b), F.dayofmonth(b)),
        )
    )


def date_gap_elapsed(date: Column | str, target_date: Column | str | dt.date) -> Column:
    """Real elapsed days between the two dates, years included."""
    return F.abs(F.datediff(_col(date), _col(target_date)))


def hour_gap(kind: str, hour: Column | str, target_hour: Column | str | int) -> Column:
    if kind == "circular":
        return hour_gap_circular(hour, target_hour)
    if kind == "forward":
        return hour_gap_forward(hour, target_hour)
    raise ValueError(f"unknown hour gap {kind!r}; expected one of {HOUR_GAPS}")


def date_gap(kind: str, date: Column | str, target_date: Column | str | dt.date) -> Column:
    if kind == "circular":
        return date_gap_circular(date, target_date)
    if kind == "month31":
        return date_gap_month31(date, target_date)
    if kind == "leap_year":
        return date_gap_leap_year(date, target_date)
    if kind == "elapsed":
        return date_gap_elapsed(date, target_date)
    raise ValueError(f"unknown date gap {kind!r}; expected one of {DATE_GAPS}")
