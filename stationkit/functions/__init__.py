"""Column expressions shared by the operators."""

from stationkit.functions.calendar import clock_hour, hour_of, with_calendar, year_bounds
from stationkit.functions.geo import EARTH_RADIUS_KM, great_circle_km
from stationkit.functions.kernels import (
    MONTH_START_OFFSETS,
    date_gap,
    date_gap_circular,
    date_gap_elapsed,
    date_gap_leap_year,
    date_gap_month31,
    gaussian,
    hour_gap,
    hour_gap_circular,
    hour_gap_forward,
    season_day,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "MONTH_START_OFFSETS",
    "clock_hour",
    "date_gap",
    "date_gap_circular",
    "date_gap_elapsed",
    "date_gap_leap_year",
    "date_gap_month31",
    "gaussian",
    "great_circle_km",
    "hour_gap",
    "hour_gap_circular",
    "hour_gap_forward",
    "hour_of",
    "season_day",
    "with_calendar",
    "year_bounds",
]
