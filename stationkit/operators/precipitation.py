"""Precipitation totals and the station screening.

Daily and monthly totals are exact decimal sums (values carry one decimal),
cast to double only at the end, so a daily total of exactly 100.0 mm is in a
``[100, 200]`` band whatever the summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.operators.common import broadcast_if_small, exact_sum
from stationkit.operators.filters import filter_years, in_band, with_values
from stationkit.operators.temperature import station_max_temp


def _daily_totals_exact(precip: DataFrame) -> DataFrame:
    """``station, date, daily`` (decimal), ``n_readings`` per day with a value."""
    return (
        with_values(precip)
        .groupBy("station", "date")
        .agg(exact_sum("value").alias("daily"), F.count(F.lit(1)).alias("n_readings"))
    )


def station_daily_precip(precip: DataFrame) -> DataFrame:
    """``station, date, daily_precip, n_readings``; every stored row adds."""
    return _daily_totals_exact(precip).select(
        "station", "date", F.col("daily").cast("double").alias("daily_precip"), "n_readings"
    )


def station_max_daily_precip(precip: DataFrame) -> DataFrame:
    """``station, max_daily_precip, wettest_date`` (earliest date on ties).

    One aggregate over the daily totals: the maximum of
    ``(total, -day number)`` carries the earliest wettest date with it.
    """
    best = F.max(F.struct(F.col("daily"), (-F.unix_date("date")).alias("neg_day")))
    return (
        _daily_totals_exact(precip)
        .groupBy("station")
        .agg(best.alias("best"))
        .select(
            "station",
            F.col("best.daily").cast("double").alias("max_daily_precip"),
            F.date_from_unix_date(-F.col("best.neg_day")).alias("wettest_date"),
        )
    )


def station_total_precip(precip: DataFrame) -> DataFrame:
    """``station, total_precip``: all-time total, repeats counted."""
    return (
        with_values(precip)
        .groupBy("station")
        .agg(exact_sum("value").cast("double").alias("total_precip"))
    )


def station_monthly_precip(
    precip: DataFrame, years: tuple[int, int] | None = (1993, 2016)
) -> DataFrame:
    """``year, month, station, monthly_precip`` (a month of zeros gives 0.0)."""
    return (
        with_values(filter_years(precip, years))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "station")
        .agg(exact_sum("value").cast("double").alias("monthly_precip"))
    )


def station_top_wet_days(precip: DataFrame, k: int = 3) -> DataFrame:
    """``station, rank, date, daily_precip`` for each station's ``k`` wettest days.

    Ranked by daily total descending, then earlier date. ``row_number() <= k``
    plans as a ``WindowGroupLimit`` before the shuffle, so only ``k`` days per
    station and map task move.
    """
    w = Window.partitionBy("station").orderBy(F.col("daily").desc(), F.col("date").asc())
    return (
        _daily_totals_exact(precip)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "station",
            "rank",
            "date",
            F.col("daily").cast("double").alias("daily_precip"),
        )
    )


def yearly_wettest_days(
    precip: DataFrame, years: tuple[int, int] | None = None
) -> DataFrame:
    """``year, date, station, daily_precip``: each year's wettest station-days.

    Daily totals are exact; every station-day equal to its year's largest
    total is kept (ties between stations or days included). The yearly
    maxima are one row per year, broadcast after a size check and joined
    back to the daily totals on ``(year, total)``.
    """
    daily = _daily_totals_exact(filter_years(precip, years)).select(
        F.year("date").alias("year"), "date", "station", "daily"
    )
    wettest = daily.groupBy("year").agg(F.max("daily").alias("daily"))
    return daily.join(broadcast_if_small(wettest), ["year", "daily"]).select(
        "year", "date", "station", F.col("daily").cast("double").alias("daily_precip")
    )


def station_peak_pairs(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """``station, max_daily_precip, max_temp`` for stations in both tables.

    Both sides are per-station aggregates hash-partitioned on ``station``, so
    the inner join reuses that partitioning instead of shuffling again.
    """
    wettest = (
        _daily_totals_exact(precip)
        .groupBy("station")
        .agg(F.max("daily").alias("max_daily"))
    )
    return wettest.join(station_max_temp(temps), "station").select(
        "station",
        F.col("max_daily").cast("double").alias("max_daily_precip"),
        "max_temp",
    )


def screen_stations(
    temps: DataFrame,
    precip: DataFrame,
    temp_band: tuple[float, float] = (25.0, 30.0),
    precip_band: tuple[float, float] = (100.0, 200.0),
) -> DataFrame:
    """Stations with both all-time peaks inside inclusive bands.

    The peaks need not share a day. Catalyst pushes the band filters below
    the join onto each aggregate.
    """
    return station_peak_pairs(temps, precip).where(
        in_band("max_temp", temp_band) & in_band("max_daily_precip", precip_band)
    )


def screening_band_sweep(
    temps: DataFrame,
    precip: DataFrame,
    temp_bands: list[tuple[float, float]],
    precip_bands: list[tuple[float, float]],
) -> DataFrame:
    """``temp_low, temp_high, precip_low, precip_high, n_stations`` per band pair.

    One pass over the station peaks: each band pair is a conditional count,
    so the peaks are computed once and never joined to a band table. Band
    pairs with no station give 0.
    """
    aggs = []
    for t_lo, t_hi in temp_bands:
        for p_lo, p_hi in precip_bands:
            inside = in_band("max_temp", (t_lo, t_hi)) & in_band(
                "max_daily_precip", (p_lo, p_hi)
            )
            aggs.append(F.count_if(inside).alias(f"{t_lo}|{t_hi}|{p_lo}|{p_hi}"))
    counts = station_peak_pairs(temps, precip).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t_lo)).alias("temp_low"),
                F.lit(float(t_hi)).alias("temp_high"),
                F.lit(float(p_lo)).alias("precip_low"),
                F.lit(float(p_hi)).alias("precip_high"),
                F.col(f"`{t_lo}|{t_hi}|{p_lo}|{p_hi}`").alias("n_stations"),
            )
            for t_lo, t_hi in temp_bands
            for p_lo, p_hi in precip_bands
        ]
    )
    return counts.select(F.inline(rows))
