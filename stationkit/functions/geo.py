"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used by the forecasts (a mean radius of 6367 km,
# not the more common 6371 km).
EARTH_RADIUS_KM = 6367.0


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def great_circle_km(
    lat1: Column | str | float,
    lon1: Column | str | float,
    lat2: Column | str | float,
    lon2: Column | str | float,
    *,
    swap_axes: bool = False,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance in kilometres between two points in degrees.

    ``swap_axes=True`` reads each latitude as a longitude and the other way
    round, which reproduces forecasts that fed ``(lat, lon)`` pairs to a
    formula expecting ``(lon, lat)``.
    """
    a_lat, a_lon, b_lat, b_lon = (_col(c) for c in (lat1, lon1, lat2, lon2))
    if swap_axes:
        a_lat, a_lon, b_lat, b_lon = a_lon, a_lat, b_lon, b_lat
    p1, p2 = F.radians(a_lat), F.radians(b_lat)
    dlat = F.radians(b_lat) - F.radians(a_lat)
    dlon = F.radians(b_lon) - F.radians(a_lon)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding can lift h a hair above 1 for antipodal points; clamp with
    # when() so a null coordinate still gives a null distance.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))
