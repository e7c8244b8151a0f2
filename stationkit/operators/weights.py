"""Distance and kernel weights as whole-table jobs, and station lookups.

Each function scores a whole table with a gap column and a Gaussian weight,
using only built-in column expressions (whole-stage code generation, no
Python in the tasks). Station tables are dimensions bounded by the network
size; reading tables are the large facts and are only ever mapped or
broadcast-joined, never shuffled, here.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.functions.calendar import clock_hour
from stationkit.functions.geo import EARTH_RADIUS_KM, great_circle_km
from stationkit.functions.kernels import date_gap, gaussian, hour_gap
from stationkit.operators.common import broadcast_if_small


def station_distances(
    stations: DataFrame, lat: float, lon: float, *, swap_axes: bool = False
) -> DataFrame:
    """``station, latitude, longitude, km`` from every station to one point."""
    km = great_circle_km("latitude", "longitude", lat, lon, swap_axes=swap_axes)
    return stations.select("station", "latitude", "longitude", km.alias("km"))


def distance_weights(
    stations: DataFrame, lat: float, lon: float, h: float = 50.0, *, swap_axes: bool = False
) -> DataFrame:
    """``station, km, weight`` with ``weight = exp(-(km / h)^2)``."""
    return station_distances(stations, lat, lon, swap_axes=swap_axes).select(
        "station", "km", gaussian(F.col("km"), h).alias("weight")
    )


def hour_weights(
    readings: DataFrame, target_hour: int = 12, h: float = 2.0, kind: str = "circular"
) -> DataFrame:
    """``station, date, time, hour, gap, weight`` for every reading.

    ``kind`` is ``circular`` (clock distance, wrapping at midnight) or
    ``forward`` (hours counted forward from the target). Hours outside 0-24
    or a null time give null hour, gap and weight.
    """
    hour = clock_hour("time")
    gap = hour_gap(kind, hour, F.lit(target_hour))
    return readings.select(
        "station",
        "date",
        "time",
        hour.alias("hour"),
        gap.alias("gap"),
        gaussian(gap, h).alias("weight"),
    )


def date_weights(
    readings: DataFrame, target_date: dt.date, h: float = 7.0, kind: str = "circular"
) -> DataFrame:
    """``station, date, gap, weight`` for every reading.

    ``kind``: ``circular`` (season, wrapping at New Year), ``month31``
    (``31 * month + day``), ``leap_year`` (month-days placed in 2000) or
    ``elapsed`` (real days, years included).
    """
    gap = date_gap(kind, F.col("date"), F.lit(target_date))
    return readings.select("station", "date", gap.alias("gap"), gaussian(gap, h).alias("weight"))


def readings_with_coordinates(readings: DataFrame, coords: DataFrame) -> DataFrame:
    """Readings of known stations with ``latitude, longitude`` attached.

    Unknown stations drop out (see ``readings_unknown_station``). The
    station table is broadcast after a size check, so the readings are
    joined in place without a shuffle.
    """
    return readings.join(
        broadcast_if_small(coords.select("station", "latitude", "longitude")), "station"
    ).select("station", "date", "time", "value", "quality", "latitude", "longitude")


def stations_within_radius(
    stations: DataFrame,
    readings: DataFrame,
    lat: float,
    lon: float,
    radius_km: float = 100.0,
) -> DataFrame:
    """``station, km, n_readings`` for stations within ``radius_km`` (inclusive).

    ``n_readings`` counts every reading row of the station, nulls and
    repeats included, 0 when it has none. Only readings of nearby stations
    are aggregated: the small station set is broadcast into a semi-join.
    """
    near = station_distances(stations, lat, lon).where(F.col("km") <= F.lit(radius_km))
    near = near.select("station", "km")
    counts = (
        readings.join(broadcast_if_small(near.select("station")), "station", "left_semi")
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    return near.join(counts, "station", "left").select(
        "station", "km", F.coalesce(F.col("n_readings"), F.lit(0)).alias("n_readings")
    )


KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def nearest_stations(
    stations: DataFrame, targets: DataFrame, k: int = 5, cell_deg: float = 1.0
) -> DataFrame:
    """``target_id, rank, station, km``: the ``k`` nearest stations per target.

    Ties go to the smaller station id. Exact, in two passes, without pairing
    any target with the whole station list:

    1. Stations are bucketed into ``cell_deg`` latitude-longitude cells; each
       target meets the stations of its 3 x 3 cells. The k-th nearest of
       those is an upper bound ``r`` on the true k-th distance (no bound when
       fewer than k are found).
    2. Every station within ``r`` differs from the target by at most ``r``
       in latitude, so the target meets the stations of the latitude bands
       covering ``[lat - r, lat + r]`` (one spare band each side against
       rounding), keeps those within ``r`` and ranks them.
    """
    ncols = int(math.ceil(360.0 / cell_deg))
    lowest = int(math.floor(-90.0 / cell_deg)) - 1
    highest = int(math.floor(90.0 / cell_deg)) + 1
    cell = F.lit(cell_deg)
    st = stations.select(
        "station",
        "latitude",
        "longitude",
        F.floor(F.col("latitude") / cell).cast("int").alias("cy"),
        F.pmod(F.floor(F.col("longitude") / cell).cast("int"), F.lit(ncols)).alias("cx"),
    )
    tg = targets.select(
        "target_id",
        "target_lat",
        "target_lon",
        F.floor(F.col("target_lat") / cell).cast("int").alias("ty"),
        F.floor(F.col("target_lon") / cell).cast("int").alias("tx"),
    )
    km = great_circle_km("latitude", "longitude", "target_lat", "target_lon")
    by_distance = Window.partitionBy("target_id").orderBy(F.col("km"), F.col("station"))

    # Pass 1: an upper bound on each target's k-th distance from nearby cells.
    steps = F.sequence(F.lit(-1), F.lit(1))
    around = (
        tg.select("*", F.explode(steps).alias("dy"))
        .select("*", F.explode(steps).alias("dx"))
        .select(
            "target_id",
            "target_lat",
            "target_lon",
            (F.col("ty") + F.col("dy")).alias("cy"),
            F.pmod(F.col("tx") + F.col("dx"), F.lit(ncols)).alias("cx"),
        )
    )
    bound = (
        around.join(st, ["cy", "cx"])
        .select("target_id", "station", km.alias("km"))
        .withColumn("rank", F.row_number().over(by_distance))
        .where(F.col("rank") <= k)
        .groupBy("target_id")
        .agg(F.count(F.lit(1)).alias("found"), F.max("km").alias("reach"))
        .select("target_id", F.when(F.col("found") >= k, F.col("reach")).alias("reach"))
    )

    # Pass 2: every station within the bound, through latitude bands.
    span = F.col("reach") / F.lit(KM_PER_DEGREE)
    low = F.coalesce(F.floor((F.col("target_lat") - span) / cell).cast("int") - 1, F.lit(lowest))
    high = F.coalesce(F.floor((F.col("target_lat") + span) / cell).cast("int") + 1, F.lit(highest))
    bands = tg.join(bound, "target_id", "left").select(
        "target_id",
        "target_lat",
        "target_lon",
        "reach",
        F.explode(
            F.sequence(F.greatest(low, F.lit(lowest)), F.least(high, F.lit(highest)))
        ).alias("cy"),
    )
    return (
        bands.join(st.drop("cx"), "cy")
        .select("target_id", "station", "reach", km.alias("km"))
        .where(F.col("reach").isNull() | (F.col("km") <= F.col("reach")))
        .withColumn("rank", F.row_number().over(by_distance))
        .where(F.col("rank") <= k)
        .select("target_id", "rank", "station", "km")
    )
