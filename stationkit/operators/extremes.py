"""Spells of dry and warm days, and the rain that stations must expect."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.operators.precipitation import station_daily_precip

EULER = 0.5772156649015329
#: Values of the zeta function at 2, 3, ..., for the gamma function near 1.
ZETA = (1.6449340668482264, 1.2020569031595943, 1.0823232337111382, 1.0369277551433699, 1.0173430619844491)


def spells(days: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, first_date, last_date, days`` of every unbroken run of dates; ``days`` has each date once.

    Numbering a station's days in order moves on with the date while no day is missing, so
    the difference names the run. A station has one row a day here, not its readings.
    """
    order = Window.partitionBy(*keys).orderBy("date")
    run = F.date_sub("date", F.row_number().over(order))
    found = days.select(*keys, "date", run.alias("run")).groupBy(*keys, "run")
    found = found.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).cast("int").alias("days"))
    return found.drop("run")


def longest_spells(temps: DataFrame, precip: DataFrame, dry_below: float = 1.0, warm_from: float = 10.0) -> DataFrame:
    """``kind, station, year, first_date, last_date, days``: the longest dry and warm spell that ends in each year.

    A day is dry if its precipitation stays below ``dry_below``, and warm if a reading
    reaches ``warm_from``. Days without values end a spell. Ties go to the earliest.
    """
    dry = station_daily_precip(precip).where(F.col("daily_precip") < dry_below).select(F.lit("dry").alias("kind"), "station", "date")
    warm = temps.where(F.col("value") >= warm_from).select(F.lit("warm").alias("kind"), "station", "date").distinct()
    found = spells(dry.unionByName(warm), ["kind", "station"])
    longest = F.max_by(F.struct("first_date", "last_date", "days"), F.struct("days", -F.unix_date("first_date")))
    yearly = found.groupBy("kind", "station", F.year("last_date").alias("year")).agg(longest.alias("x"))
    return yearly.select("kind", "station", "year", "x.*")


def _log_gamma(k: float) -> float:
    """The logarithm of gamma(1 + k), precise also for tiny ``k``."""
    if abs(k) > 1e-3:
        return math.lgamma(1 + k)
    return -EULER * k + sum(z * (-k) ** i / i for i, z in enumerate(ZETA, 2))


def _skewness(k: float) -> float:
    """The third L-moment ratio of the distribution with shape ``k``; falls from 1 to -1."""
    if k == 0:
        return 2 * math.log(3) / math.log(2) - 3
    return 2 * math.expm1(-k * math.log(3)) / math.expm1(-k * math.log(2)) - 3


def extreme_value_levels(l1: float, l2: float, l3: float, years: list[int]) -> list[float | None]:
    """What the extreme value distribution with these L-moments exceeds once in so many years.

    Nulls if there is no such distribution.
    """
    if not l2 > 0 or not abs(l3 / l2) < 1 - 1e-12:
        return [None] * len(years)
    low, high = -1.0, 1.0
    while _skewness(high) > l3 / l2 and high < 64:
        high *= 2
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if _skewness(middle) > l3 / l2 else (low, middle)
    k = high
    if k <= -1:
        return [None] * len(years)
    # Each quotient goes to its limit where k is 0.
    scale = l2 / math.exp(_log_gamma(k)) / (-math.expm1(-k * math.log(2)) / k if k else math.log(2))
    mean = -math.expm1(_log_gamma(k)) / k if k else EULER
    levels = []
    for n in years:
        y = math.log(-math.log1p(-1 / n))
        levels.append(l1 + scale * ((-math.expm1(k * y) / k if k else -y) - mean))
    return levels


def rain_return_levels(precip: DataFrame, years: tuple[int, ...] = (2, 10, 50, 100), least: int = 10) -> DataFrame:
    """``station, return_years, level, n_years``: the daily total exceeded once in so many years.

    Each station's largest daily totals of all years give sample L-moments, and these the
    generalised extreme value distribution that has them. Stations with fewer than
    ``least`` years are left out. ``level`` is null if no such distribution exists.
    """
    daily = station_daily_precip(precip).select("station", F.year("date").alias("year"), "daily_precip")
    maxima = daily.groupBy("station", "year").agg(F.max("daily_precip").alias("x"))
    order = Window.partitionBy("station").orderBy("x")
    i, n, x = F.col("i"), F.col("n"), F.col("x")
    ranked = maxima.withColumn("i", F.row_number().over(order) - 1).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("station")))
    moments = ranked.where(n >= least).groupBy("station").agg(
        F.first("n").alias("n_years"), F.avg("x").alias("b0"), F.avg(x * i / (n - 1)).alias("b1"),
        F.avg(x * i * (i - 1) / ((n - 1) * (n - 2))).alias("b2"),
        # All but the largest, or all but the smallest, are equal: two values at most, one of them once.
        (F.min(F.when(i < n - 1, x)) == F.max(F.when(i < n - 1, x))).alias("flat_below"),
        (F.min(F.when(i > 0, x)) == F.max(F.when(i > 0, x))).alias("flat_above"),
    )

    @F.pandas_udf("array<double>")
    def levels(b0: pd.Series, b1: pd.Series, b2: pd.Series) -> pd.Series:
        fitted = [extreme_value_levels(a, 2 * b - a, 6 * c - 6 * b + a, list(years)) for a, b, c in zip(b0, b1, b2)]
        return pd.Series([np.array(x, dtype=object) for x in fitted])

    fitted = moments.select("station", "n_years", F.when(~F.col("flat_below") & ~F.col("flat_above"), levels("b0", "b1", "b2")).alias("levels"))
    each = F.explode(F.array(*[F.struct(F.lit(y).alias("years"), F.lit(i).alias("i")) for i, y in enumerate(years)]))
    return fitted.select("*", each.alias("r")).select(
        "station", F.col("r.years").alias("return_years"), F.get("levels", F.col("r.i")).alias("level"), "n_years"
    )
