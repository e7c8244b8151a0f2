"""Backtest of the sum-kernel forecast: every reading from earlier days only.

A forecast for a station, date and hour is a weighted mean of all readings dated
before. The sum kernel splits into a distance, a season and an hour part, and each
part is a running total over dates:

- by distance: each station's total, added up from day to day and weighted by one
  matrix of stations by stations, which plain joins could only multiply pair by pair;
- by season: whole earlier years by day of the season, and the earlier days of
  the same year;
- by hour: each hour's total, added up from day to day.

Only totals by station and date and by date and hour are needed for this. Readings
themselves move once, to the parts of their station and date, and are scored there
with all kernels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationkit.functions.geo import EARTH_RADIUS_KM
from stationkit.functions.kernels import gaussian, hour_gap_circular, season_day
from stationkit.operators.common import broadcast_if_small
from stationkit.operators.forecast import KernelSpec, kernel_history
from stationkit.sources.sinks import stored

#: Days whose totals are weighted together, and stations that are forecast together.
SPAN_DAYS = 128
TARGET_STATIONS = 256

#: Days are numbered from the year 1 on, so that all numbers are positive.
DAYS_BEFORE_1970 = 719_162

_BEFORE = (Window.unboundedPreceding, -1)


def _weighted(w: Column, name: str) -> list[Column]:
    return [F.sum(w * F.col("total")).alias(f"{name}_v"), F.sum(w * F.col("n")).alias(f"{name}_n")]


def _totals() -> list[Column]:
    return [F.sum("total").alias("total"), F.sum("n").alias("n")]


def _before_each(totals: DataFrame, key: str, step: str, last: int | None) -> DataFrame:
    """``key, step, total, n``: what each key gathered before every step up to ``last``, if anything."""
    every = totals.groupBy(key).agg(F.min(step).alias("first"))
    every = every.select(key, F.explode(F.sequence("first", F.lit(last).cast("int"))).alias(step))
    order = Window.partitionBy(key).orderBy(step).rowsBetween(*_BEFORE)
    filled = every.join(totals.groupBy(key, step).agg(*_totals()), [key, step], "left")
    before = filled.select(key, step, F.sum("total").over(order).alias("total"), F.sum("n").over(order).alias("n"))
    return before.where(F.col("n").isNotNull())


def _distance_parts(rows: pd.DataFrame, widths: list[float]) -> pd.DataFrame:
    """Weighted totals before each station's day, for the days of one span.

    ``rows`` holds totals by station and day; those without a date were gathered
    before the span. Weights come from one matrix of stations by stations.
    """
    stations, first, source = np.unique(rows["station"].to_numpy(), return_index=True, return_inverse=True)
    lat, lon = (np.radians(rows[c].to_numpy()[first]) for c in ("latitude", "longitude"))
    place = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    day = rows["day"].to_numpy()
    dates, at = np.unique(day, return_inverse=True)
    before = np.zeros((2, len(dates) + 1, len(stations)))
    before[0, at + 1, source], before[1, at + 1, source] = rows["total"], rows["n"]
    before = before.cumsum(axis=1)[:, :-1]

    found = np.zeros((len(widths), 2, len(rows)))
    wanted = np.flatnonzero(day >= 0)
    for start in range(0, len(stations), TARGET_STATIONS):
        own = slice(start, start + TARGET_STATIONS)
        chord = np.sqrt(sum((x[:, None] - x[own]) ** 2 for x in place))
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1.0))
        mine = wanted[source[wanted] // TARGET_STATIONS == start // TARGET_STATIONS]
        for parts, h_distance in zip(found, widths):
            weight = np.exp(-((km / h_distance) ** 2))
            parts[:, mine] = (before @ weight)[:, at[mine], source[mine] - start]
    columns = {f"a{i}_{x}": part for i, parts in enumerate(found) for x, part in zip("vn", parts)}
    return pd.DataFrame({"station": rows["station"], "day": day, **columns}).iloc[wanted]


def _by_distance(days: DataFrame, coords: DataFrame, widths: list[float]) -> DataFrame:
    """``station, date, a0_v, a0_n, a1_v...``: totals of all earlier dates on each of a station's days.

    They are weighted by distance, with each of the bandwidths ``widths`` in turn.

    Days are dealt by spans. Each span also gets what every station gathered
    before it, so its size depends on the network alone.
    """
    day = F.unix_date("date")
    numbered = days.select("station", (day + DAYS_BEFORE_1970).alias("day"), "total", "n")
    numbered = numbered.withColumn("span", F.floor(F.col("day") / SPAN_DAYS).cast("int"))
    last = numbered.agg(F.max("span")).first()[0]
    gathered = _before_each(numbered, "station", "span", last).withColumn("day", F.lit(-1))
    rows = numbered.unionByName(gathered).join(broadcast_if_small(coords.select("station", "latitude", "longitude")), "station")
    parts = [f"a{i}_{x}" for i in range(len(widths)) for x in "vn"]
    found = rows.groupBy("span").applyInPandas(
        lambda part: _distance_parts(part, widths), ", ".join(["station long", "day int", *(f"{c} double" for c in parts)])
    )
    return found.select("station", F.date_from_unix_date(F.col("day") - DAYS_BEFORE_1970).alias("date"), *parts)


def _by_season(dates: DataFrame, h_date: float, name: str) -> DataFrame:
    """``date, <name>_v, <name>_n``: totals of all earlier dates, weighted by their gap in the season."""

    def weight(a: str, b: str) -> Column:
        d = F.abs(F.col(a) - F.col(b))
        return gaussian(F.when(d > 183, F.lit(366) - d).otherwise(d), h_date)

    dated = dates.select("date", F.year("date").alias("year"), season_day("date").alias("day"), "total", "n")
    targets = dated.select(F.col("date").alias("target"), "year", F.col("day").alias("target_day"))
    last = dated.agg(F.max("year")).first()[0]
    yearly = _before_each(dated, "day", "year", last)
    earlier_years = targets.join(yearly, "year").select("target", weight("target_day", "day").alias("w"), "total", "n")
    same_year = targets.join(dated, "year").where(F.col("date") < F.col("target"))
    same_year = same_year.select("target", weight("target_day", "day").alias("w"), "total", "n")
    return (
        earlier_years.unionByName(same_year).groupBy(F.col("target").alias("date")).agg(*_weighted(F.col("w"), name))
    )


def _by_hour(hours: DataFrame, dates: DataFrame, h_time: float, name: str) -> DataFrame:
    """``date, hour, <name>_v, <name>_n``: totals of all earlier dates, weighted by their gap to the hour."""
    grid = dates.select("date", F.explode(F.sequence(F.lit(0), F.lit(24))).alias("hour"))
    order = Window.partitionBy("hour").orderBy("date").rowsBetween(*_BEFORE)
    before = grid.join(hours, ["date", "hour"], "left").select(
        "date", "hour", F.sum("total").over(order).alias("total"), F.sum("n").over(order).alias("n")
    )
    targets = F.explode(F.sequence(F.lit(0), F.lit(24))).alias("target")
    w = gaussian(hour_gap_circular(F.col("hour"), F.col("target")), h_time)
    return (
        before.where(F.col("n").isNotNull()).select("*", targets)
        .groupBy("date", F.col("target").alias("hour")).agg(*_weighted(w, name))
    )


def backtest_errors(temps: DataFrame, coords: DataFrame, kernels: list[KernelSpec]) -> DataFrame:
    """``station, h_distance, h_date, h_time, n_obs, rmse, bias`` for every station and sum kernel.

    Each reading with a value, an hour and a known station is forecast for its own
    place, date and hour from all readings of earlier dates, its station's own
    included. Readings of the first date have no history and aren't scored.
    """
    readings = kernel_history(temps, coords).select("station", "date", "hour", "value")
    totals = [F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")]
    days = stored(readings.groupBy("station", "date").agg(*totals), "backtest-days")
    hours = stored(readings.groupBy("date", "hour").agg(*totals), "backtest-hours")
    dates = stored(hours.groupBy("date").agg(*_totals()), "backtest-dates")

    distances, seasons, clocks = (
        list(dict.fromkeys(getattr(spec, width) for spec in kernels)) for width in ("h_distance", "h_date", "h_time")
    )
    parts = stored(_by_distance(days, coords, distances), "backtest-distance")
    # The parts of a station's days are far fewer than its readings, which thus need no sorting.
    scored = readings.join(parts.hint("shuffle_hash"), ["station", "date"])
    for i, width in enumerate(seasons):
        season = stored(_by_season(dates, width, f"b{i}"), "backtest-season")
        scored = scored.join(broadcast_if_small(season), "date")
    for i, width in enumerate(clocks):
        clock = stored(_by_hour(hours, dates, width, f"c{i}"), "backtest-clock")
        scored = scored.join(broadcast_if_small(clock), ["date", "hour"])

    sums, errors = [F.count(F.lit(1)).alias("n_obs")], []
    for k, spec in enumerate(kernels):
        own = f"a{distances.index(spec.h_distance)}", f"b{seasons.index(spec.h_date)}", f"c{clocks.index(spec.h_time)}"
        total, weight = (sum((F.col(f"{part}_{x}") for part in own[1:]), F.col(f"{own[0]}_{x}")) for x in "vn")
        error = total / weight - F.col("value")
        sums += [F.sum(error * error).alias(f"squares{k}"), F.sum(error).alias(f"errors{k}")]
        bias = F.col(f"errors{k}") / F.col("n_obs")
        # Rounding must not leave equal errors with a mean above their root mean square.
        rmse = F.greatest(F.sqrt(F.col(f"squares{k}") / F.col("n_obs")), F.abs(bias))
        widths = [F.lit(getattr(spec, c)).alias(c) for c in ("h_distance", "h_date", "h_time")]
        errors.append(F.struct(*widths, "n_obs", rmse.alias("rmse"), bias.alias("bias")))
    return scored.groupBy("station").agg(*sums).select("station", F.inline(F.array(*errors)))
