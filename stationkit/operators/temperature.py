"""Temperature reports: yearly extremes, warm-month counts, station means.

Every aggregate here is algebraic (min, max, sum, count) or a distinct count
planned as two hash aggregates, so Spark combines map-side before the
shuffle: a station holding a large share of all readings never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.functions.calendar import hour_of
from stationkit.operators.common import broadcast_if_small, exact_mean, exact_sum, top_rows
from stationkit.operators.filters import filter_at_least, filter_years, with_values


def yearly_extremes(
    temps: DataFrame, years: tuple[int, int] | None = (1950, 2014)
) -> DataFrame:
    """Highest and lowest value per calendar year: ``year, max_temp, min_temp``.

    ``years=None`` applies no year filter. Nulls are ignored, so repeated
    rows change nothing.
    """
    return (
        with_values(filter_years(temps, years))
        .groupBy(F.year("date").alias("year"))
        .agg(F.max("value").alias("max_temp"), F.min("value").alias("min_temp"))
    )


def yearly_extreme_readings(
    temps: DataFrame, extreme: str = "min", years: tuple[int, int] | None = None
) -> DataFrame:
    """Every reading equal to its year's minimum (or maximum).

    Returns ``year, value, station`` with ties between stations and repeated
    rows kept (a multiset). The yearly extremes are a partial aggregate (one
    row per year), broadcast after a size check and equi-joined back on
    ``(year, value)``: however many readings tie at an extreme, they are
    matched in parallel by the scan tasks, never gathered into one group.
    """
    if extreme not in ("min", "max"):
        raise ValueError("extreme must be 'min' or 'max'")
    readings = with_values(filter_years(temps, years)).select(
        F.year("date").alias("year"), "value", "station"
    )
    pick = F.min("value") if extreme == "min" else F.max("value")
    extremes = readings.groupBy("year").agg(pick.alias("value"))
    return readings.join(broadcast_if_small(extremes), ["year", "value"]).select(
        "year", "value", "station"
    )


def monthly_warm_counts(
    temps: DataFrame,
    threshold: float = 10.0,
    years: tuple[int, int] | None = (1950, 2014),
) -> DataFrame:
    """``year, month, n_readings, n_stations`` over warm readings.

    A reading is warm when its value is at least ``threshold``. Months with
    no warm reading are absent. ``n_stations`` is an exact distinct count.
    """
    return (
        filter_at_least(filter_years(temps, years), threshold)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct("station").alias("n_stations"),
        )
    )


def monthly_warm_readings(
    temps: DataFrame, threshold: float = 10.0, years: tuple[int, int] | None = (1950, 2014)
) -> DataFrame:
    """``year, month, n_readings``: warm rows per month, repeats counted."""
    return (
        filter_at_least(filter_years(temps, years), threshold)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def monthly_warm_stations(
    temps: DataFrame, threshold: float = 10.0, years: tuple[int, int] | None = (1950, 2014)
) -> DataFrame:
    """``year, month, n_stations``: distinct stations with a warm reading."""
    return (
        filter_at_least(filter_years(temps, years), threshold)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count_distinct("station").alias("n_stations"))
    )


def monthly_warm_share(temps: DataFrame, threshold: float = 10.0) -> DataFrame:
    """``year, month, n_valid, n_warm, share`` for every month with a value."""
    warm = (F.col("value") >= F.lit(float(threshold))).cast("long")
    return (
        with_values(temps)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_valid"), F.sum(warm).alias("n_warm"))
        .withColumn("share", F.col("n_warm") / F.col("n_valid"))
    )


def station_monthly_mean(
    temps: DataFrame, years: tuple[int, int] | None = (1960, 2014)
) -> DataFrame:
    """``year, month, station, avg_temp``: plain mean of all readings.

    Every stored row counts once, whatever its time of day, so this is not a
    mean of daily means. The mean is an exact decimal sum over the count.
    """
    return (
        with_values(filter_years(temps, years))
        .groupBy(
            F.year("date").alias("year"), F.month("date").alias("month"), "station"
        )
        .agg(exact_mean("value").alias("avg_temp"))
    )


def top_station_monthly_means(
    temps: DataFrame, n: int = 1000, years: tuple[int, int] | None = (1960, 2014)
) -> DataFrame:
    """The ``n`` warmest station-months, ties broken by year, month, station."""
    return top_rows(
        station_monthly_mean(temps, years),
        ["avg_temp", "year", "month", "station"],
        [False, True, True, True],
        n,
    )


def station_max_temp(temps: DataFrame) -> DataFrame:
    """``station, max_temp``: all-time highest value per station."""
    return with_values(temps).groupBy("station").agg(F.max("value").alias("max_temp"))


def station_yearly_extremes(temps: DataFrame) -> DataFrame:
    """``station, year, max_temp, min_temp, n_valid``."""
    return (
        with_values(temps)
        .groupBy("station", F.year("date").alias("year"))
        .agg(
            F.max("value").alias("max_temp"),
            F.min("value").alias("min_temp"),
            F.count(F.lit(1)).alias("n_valid"),
        )
    )


def station_daily_range(temps: DataFrame) -> DataFrame:
    """``station, date, min_temp, max_temp, avg_temp, n_valid`` per day.

    Every time of day counts, ``24:00:00`` included, on its own date.
    """
    return (
        with_values(temps)
        .groupBy("station", "date")
        .agg(
            F.min("value").alias("min_temp"),
            F.max("value").alias("max_temp"),
            exact_mean("value").alias("avg_temp"),
            F.count(F.lit(1)).alias("n_valid"),
        )
    )


def station_month_anomaly(temps: DataFrame) -> DataFrame:
    """Each station-month against the station's normal for that calendar month.

    The normal is the plain mean of the station's monthly means over all
    years that have one, computed with a window over the monthly means
    (one row per year in each station and calendar month), so the readings
    are scanned and aggregated once.
    """
    monthly = station_monthly_mean(temps, years=None)
    w = Window.partitionBy("station", "month")
    return monthly.select(
        "station",
        "year",
        "month",
        "avg_temp",
        F.avg("avg_temp").over(w).alias("normal_temp"),
        F.count(F.lit(1)).over(w).alias("n_years"),
    ).select(
        "station",
        "year",
        "month",
        "avg_temp",
        "normal_temp",
        (F.col("avg_temp") - F.col("normal_temp")).alias("anomaly"),
        "n_years",
    )


def station_reading_coverage(temps: DataFrame) -> DataFrame:
    """Per station and year: readings, valid readings, distinct days, span."""
    return temps.groupBy("station", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("value").alias("n_valid"),
        F.count_distinct("date").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def reading_calendar_keys(temps: DataFrame) -> DataFrame:
    """Every reading plus ``year, month, day, hour`` (hour from ``HH``)."""
    return temps.select(
        "station",
        "date",
        "time",
        "value",
        "quality",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        hour_of("time").alias("hour"),
    )


__all__ = [
    "exact_sum",
    "monthly_warm_counts",
    "monthly_warm_readings",
    "monthly_warm_share",
    "monthly_warm_stations",
    "reading_calendar_keys",
    "station_daily_range",
    "station_max_temp",
    "station_month_anomaly",
    "station_monthly_mean",
    "station_reading_coverage",
    "station_yearly_extremes",
    "top_station_monthly_means",
    "yearly_extreme_readings",
    "yearly_extremes",
]
