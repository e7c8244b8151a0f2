"""Maps of the climate of past months, on a regular grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.functions.geo import great_circle_km
from stationkit.functions.kernels import gaussian
from stationkit.operators.common import broadcast_if_small
from stationkit.operators.neighbours import around, with_cubes
from stationkit.operators.precipitation import station_monthly_precip
from stationkit.operators.temperature import station_monthly_mean


def points_with_stations(points: DataFrame, coords: DataFrame, km: float, h: float) -> DataFrame:
    """``lat, lon, station, w`` for every station at most ``km`` from a point of ``points`` (``lat, lon``).

    ``w`` is ``exp(-(distance / h)^2)``. Points meet only the stations in
    their own and in touching cubes, as wide as ``km``.
    """
    places = around(points.select("lat", "lon", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")), km)
    stations = with_cubes(coords.select("station", "latitude", "longitude"), km)
    pairs = places.select("cube", "lat", "lon").join(stations, "cube")
    far = great_circle_km("latitude", "longitude", "lat", "lon")
    near = pairs.select("lat", "lon", "station", far.alias("km")).where(F.col("km") <= km)
    return near.select("lat", "lon", "station", gaussian(F.col("km"), h).alias("w"))


def monthly_maps(
    temps: DataFrame, precip: DataFrame, coords: DataFrame, points: DataFrame, km: float = 100.0, h: float = 50.0
) -> DataFrame:
    """``measure, lat, lon, year, month, value, n_stations`` for every point and month with a station in reach.

    ``value`` is the weighted mean of the monthly values around the point:
    mean temperatures (``temperature``) or precipitation totals
    (``precipitation``). Readings are first reduced to one row per station and
    month, and only those meet the map.
    """
    means = station_monthly_mean(temps, years=None).select(
        F.lit("temperature").alias("measure"), "station", "year", "month", F.col("avg_temp").alias("monthly")
    )
    totals = station_monthly_precip(precip, years=None).select(
        F.lit("precipitation").alias("measure"), "station", "year", "month", F.col("monthly_precip").alias("monthly")
    )
    near = broadcast_if_small(points_with_stations(points, coords, km, h))
    value = F.sum(F.col("w") * F.col("monthly")) / F.sum("w")
    return (
        means.unionByName(totals)
        .join(near, "station")
        .groupBy("measure", "lat", "lon", "year", "month")
        .agg(F.round(value, 9).alias("value"), F.count(F.lit(1)).alias("n_stations"))
    )
