"""Held-out evaluation of the sum-kernel forecast, and bandwidth choice.

Each held-out station is predicted from every other station's history, as if
it had never reported. The prediction target is the station's climatology:
for every calendar month and hour of day with readings, the forecast at the
station's place, on the 15th of that month at that hour, from the whole
history of the other stations (no date cut-off). The error of that forecast
is measured against every one of the station's own readings of that month
and hour.

The sum kernel splits exactly into a distance, a season and an hour part,
so leaving a station out only needs its own totals subtracted from global
marginal totals:

    num = sum_s!=s0 a(s) V_s + sum_n b(n) (V_n - V_s0,n) + sum_h c(h) (V_h - V_s0,h)

One scan of the readings yields all marginal totals (grouping sets); the
held-out readings enter as per-cell counts, sums and sums of squares, from
which squared errors follow exactly: ``sum (v - p)^2 = Q - 2 p S + N p^2``.
No reading is ever paired with a target or with another reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.functions.geo import EARTH_RADIUS_KM, great_circle_km
from stationkit.functions.kernels import MONTH_START_OFFSETS, gaussian, hour_gap_circular, season_day
from stationkit.operators.common import broadcast_if_small
from stationkit.operators.forecast import kernel_history

# Bandwidths tried: kilometres, days, hours.
BANDWIDTH_GRID = {
    "h_distance": (25.0, 50.0, 100.0),
    "h_date": (3.0, 7.0, 14.0),
    "h_time": (1.0, 2.0, 4.0),
}

# exp(-x^2) is exactly 0.0 in double precision once x exceeds about 27.3, so
# stations farther than this many bandwidths apart carry no weight at all.
ZERO_WEIGHT_BANDWIDTHS = 27.3

TARGET_DAY_OF_MONTH = 15


def _values(name: str, grid: dict) -> F.Column:
    return F.explode(F.array(*[F.lit(float(v)) for v in grid[name]])).alias(name)


def _circular_gap(n: F.Column, n0: F.Column) -> F.Column:
    d = F.abs(n - n0)
    return F.when(d > 183, F.lit(366) - d).otherwise(d)


def _target_day(month: F.Column) -> F.Column:
    offsets = F.array(*[F.lit(o) for o in MONTH_START_OFFSETS])
    return F.element_at(offsets, month) + F.lit(TARGET_DAY_OF_MONTH)


def holdout_cells(
    temps: DataFrame, coords: DataFrame, holdout: DataFrame, grid: dict = BANDWIDTH_GRID
) -> DataFrame:
    """Per held-out station, month, hour and bandwidth triple: the forecast
    ``prediction`` and the sufficient statistics of the station's own readings
    there (``n_obs``, ``sum_v``, ``sum_sq``).

    ``holdout`` has a ``station`` column; stations without coordinates are
    ignored.
    """
    history = kernel_history(temps, coords).select(
        "station",
        season_day("date").alias("n"),
        F.month("date").alias("m"),
        "hour",
        F.col("value").alias("v"),
        "value",
    )
    marg = (
        history.groupingSets(
            [["station"], ["station", "n"], ["station", "hour"], ["station", "m", "hour"]],
            "station",
            "n",
            "m",
            "hour",
        )
        .agg(
            F.sum("v").alias("tot"),
            F.count(F.lit(1)).alias("cnt"),
            F.sum(F.col("value") * F.col("value")).alias("sq"),
        )
        # Materialised in the checkpoint folder: every later step reads these
        # small totals instead of scanning the readings again.
        .checkpoint()
    )
    by_station = marg.where(F.col("n").isNull() & F.col("m").isNull() & F.col("hour").isNull())
    by_day = marg.where(F.col("n").isNotNull()).select("station", "n", "tot", "cnt")
    by_hour = marg.where(F.col("hour").isNotNull() & F.col("m").isNull()).select(
        "station", "hour", "tot", "cnt"
    )
    cells = marg.where(F.col("m").isNotNull()).select(
        "station", "m", "hour", F.col("cnt").alias("n_obs"), F.col("tot").alias("sum_v"),
        F.col("sq").alias("sum_sq"),
    )

    places = broadcast_if_small(coords.select("station", "latitude", "longitude"))
    held = holdout.select("station").distinct().join(places, "station")
    held_b = broadcast_if_small(held)

    # Distance part: pairs of a held-out station and every other station close
    # enough to carry weight, found through an equi-join on latitude bands.
    reach_km = ZERO_WEIGHT_BANDWIDTHS * max(grid["h_distance"])
    band_deg = max(reach_km / (EARTH_RADIUS_KM * 3.141592653589793 / 180.0), 1e-6)
    others = by_station.join(places, "station").select(
        F.col("station").alias("s"),
        F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lon"),
        "tot",
        "cnt",
        F.floor(F.col("latitude") / band_deg).cast("long").alias("band"),
    )
    near = held_b.select(
        "station",
        "latitude",
        "longitude",
        F.explode(
            F.sequence(
                F.floor(F.col("latitude") / band_deg).cast("long") - 1,
                F.floor(F.col("latitude") / band_deg).cast("long") + 1,
            )
        ).alias("band"),
    )
    km = great_circle_km("latitude", "longitude", "s_lat", "s_lon")
    dist = (
        near.join(others, "band")
        .where(F.col("s") != F.col("station"))
        .select("station", km.alias("km"), "tot", "cnt")
        .select("*", _values("h_distance", grid))
        .groupBy("station", "h_distance")
        .agg(
            F.sum(gaussian(F.col("km"), F.col("h_distance")) * F.col("tot")).alias("d_v"),
            F.sum(gaussian(F.col("km"), F.col("h_distance")) * F.col("cnt")).alias("d_n"),
        )
    )

    # Season part: all stations' day totals minus the held-out station's own.
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m")
    day_w = gaussian(_circular_gap(F.col("n"), _target_day(F.col("m"))), F.col("h_date"))
    all_days = by_day.groupBy("n").agg(F.sum("tot").alias("tot"), F.sum("cnt").alias("cnt"))
    season_all = (
        all_days.select("*", months)
        .select("*", _values("h_date", grid))
        .groupBy("m", "h_date")
        .agg(F.sum(day_w * F.col("tot")).alias("b_v"), F.sum(day_w * F.col("cnt")).alias("b_n"))
    )
    season_own = (
        by_day.join(held_b.select("station"), "station", "left_semi")
        .select("*", months)
        .select("*", _values("h_date", grid))
        .groupBy("station", "m", "h_date")
        .agg(F.sum(day_w * F.col("tot")).alias("o_v"), F.sum(day_w * F.col("cnt")).alias("o_n"))
    )

    # Hour part, likewise.
    target_hours = F.explode(F.sequence(F.lit(0), F.lit(24))).alias("h0")
    hour_w = gaussian(hour_gap_circular(F.col("hour"), F.col("h0")), F.col("h_time"))
    all_hours = by_hour.groupBy("hour").agg(F.sum("tot").alias("tot"), F.sum("cnt").alias("cnt"))
    hour_all = (
        all_hours.select("*", target_hours)
        .select("*", _values("h_time", grid))
        .groupBy("h0", "h_time")
        .agg(F.sum(hour_w * F.col("tot")).alias("c_v"), F.sum(hour_w * F.col("cnt")).alias("c_n"))
    )
    hour_own = (
        by_hour.join(held_b.select("station"), "station", "left_semi")
        .select("*", target_hours)
        .select("*", _values("h_time", grid))
        .groupBy("station", "h0", "h_time")
        .agg(F.sum(hour_w * F.col("tot")).alias("q_v"), F.sum(hour_w * F.col("cnt")).alias("q_n"))
    )

    targets = (
        cells.join(held_b.select("station"), "station", "left_semi")
        .withColumnRenamed("hour", "h0")
        .select("*", _values("h_distance", grid))
        .select("*", _values("h_date", grid))
        .select("*", _values("h_time", grid))
    )
    zero = F.lit(0.0)
    joined = (
        targets.join(dist, ["station", "h_distance"], "left")
        .join(season_all, ["m", "h_date"], "left")
        .join(season_own, ["station", "m", "h_date"], "left")
        .join(hour_all, ["h0", "h_time"], "left")
        .join(hour_own, ["station", "h0", "h_time"], "left")
    )
    num = (
        F.coalesce("d_v", zero)
        + F.coalesce("b_v", zero)
        - F.coalesce("o_v", zero)
        + F.coalesce("c_v", zero)
        - F.coalesce("q_v", zero)
    )
    den = (
        F.coalesce("d_n", zero)
        + F.coalesce("b_n", zero)
        - F.coalesce("o_n", zero)
        + F.coalesce("c_n", zero)
        - F.coalesce("q_n", zero)
    )
    return joined.select(
        "station",
        "m",
        F.col("h0").alias("hour"),
        "h_distance",
        "h_date",
        "h_time",
        "n_obs",
        "sum_v",
        "sum_sq",
        F.when(den > 0, num / den).alias("prediction"),
    )


def _error_aggs():
    p = F.col("prediction")
    sse = F.col("sum_sq") - 2 * p * F.col("sum_v") + F.col("n_obs") * p * p
    n = F.sum("n_obs")
    return [
        n.alias("n_obs"),
        F.sqrt(F.greatest(F.sum(sse), F.lit(0.0)) / n).alias("rmse"),
        ((F.sum(p * F.col("n_obs")) - F.sum("sum_v")) / n).alias("bias"),
    ]


def station_holdout_errors(
    temps: DataFrame, coords: DataFrame, holdout: DataFrame, grid: dict = BANDWIDTH_GRID
) -> DataFrame:
    """``station, h_distance, h_date, h_time, n_obs, rmse, bias`` per held-out station.

    Cells with no forecast (no other station has history) are left out.
    """
    cells = holdout_cells(temps, coords, holdout, grid).where(F.col("prediction").isNotNull())
    return cells.groupBy("station", "h_distance", "h_date", "h_time").agg(*_error_aggs())


def bandwidth_selection(
    temps: DataFrame, coords: DataFrame, grid: dict = BANDWIDTH_GRID
) -> DataFrame:
    """``h_distance, h_date, h_time, n_stations, n_obs, rmse, bias, rank``.

    Every known station is held out in turn; ``rank`` 1 is the bandwidth
    triple with the smallest root-mean-square error over all held-out
    readings.
    """
    from pyspark.sql import Window

    cells = holdout_cells(temps, coords, coords.select("station"), grid).where(
        F.col("prediction").isNotNull()
    )
    scores = cells.groupBy("h_distance", "h_date", "h_time").agg(
        F.count_distinct("station").alias("n_stations"), *_error_aggs()
    )
    w = Window.orderBy("rmse", "h_distance", "h_date", "h_time")
    return scores.withColumn("rank", F.row_number().over(w))
