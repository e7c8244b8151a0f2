"""Region lists and regional averages.

A region's stations are the distinct ids listed under it: listing a station
twice changes nothing (semi-join semantics). The membership list is a
dimension bounded by the network size, so it is broadcast after a size
check and the readings are never shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.operators.common import broadcast_if_small, exact_mean, exact_sum
from stationkit.operators.filters import filter_years, with_values


def region_station_list(region_stations: DataFrame) -> DataFrame:
    """``region, station, n_listed``: one row per distinct listed pair."""
    return region_stations.groupBy("region", "station").agg(
        F.count(F.lit(1)).alias("n_listed")
    )


def region_members(region_stations: DataFrame, region: str) -> DataFrame:
    """Distinct station ids listed under ``region`` (exact name match)."""
    return region_stations.where(F.col("region") == F.lit(region)).select("station").distinct()


def region_semi_join(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Readings of listed stations; repeated ids in the list have no effect."""
    return readings.join(broadcast_if_small(members), "station", "left_semi")


def region_inner_join(readings: DataFrame, listing: DataFrame) -> DataFrame:
    """Inner join to a raw listing: a station listed k times repeats k times."""
    return readings.join(broadcast_if_small(listing.select("station")), "station", "inner")


def _station_month_totals(readings: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    return (
        with_values(filter_years(readings, years))
        .groupBy("station", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(exact_sum("value").alias("total"))
    )


def regional_monthly_precip(
    precip: DataFrame,
    region_stations: DataFrame,
    region: str = "Lindmark",
    years: tuple[int, int] | None = (1993, 2016),
) -> DataFrame:
    """``year, month, avg_precip``: mean of the region's station totals.

    The divisor is the number of region stations with a value that month;
    a total of zero counts, a silent station does not.
    """
    members = region_members(region_stations, region)
    totals = _station_month_totals(region_semi_join(precip, members), years)
    return totals.groupBy("year", "month").agg(
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("avg_precip")
    )


def regional_monthly_precip_inner_join(
    precip: DataFrame,
    region_stations: DataFrame,
    region: str = "Lindmark",
    years: tuple[int, int] | None = (1993, 2016),
) -> DataFrame:
    """As :func:`regional_monthly_precip`, through an inner join to the raw list.

    A station listed k times contributes each reading k times, so its total
    is multiplied by k; each station still counts once in the divisor.
    """
    listing = region_stations.where(F.col("region") == F.lit(region))
    totals = _station_month_totals(region_inner_join(precip, listing), years)
    return totals.groupBy("year", "month").agg(
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("avg_precip")
    )


def regional_precip_all_regions(
    precip: DataFrame,
    region_stations: DataFrame,
    years: tuple[int, int] | None = (1993, 2016),
) -> DataFrame:
    """``region, year, month, avg_precip, n_stations`` for every region at once.

    Station-month totals are computed once, then joined to the distinct
    (region, station) pairs: the fan-out to regions happens on the small
    aggregate, not on the readings. A station in two regions counts in both.
    """
    pairs = region_stations.select("region", "station").distinct()
    totals = _station_month_totals(precip, years)
    return (
        totals.join(broadcast_if_small(pairs), "station")
        .groupBy("region", "year", "month")
        .agg(
            (F.sum("total").cast("double") / F.count(F.lit(1))).alias("avg_precip"),
            F.count(F.lit(1)).alias("n_stations"),
        )
    )


def region_yearly_precip(
    precip: DataFrame,
    region_stations: DataFrame,
    region: str = "Lindmark",
    years: tuple[int, int] | None = (1993, 2016),
) -> DataFrame:
    """``year, avg_precip, n_stations``: mean of station yearly totals."""
    members = region_members(region_stations, region)
    totals = (
        with_values(filter_years(region_semi_join(precip, members), years))
        .groupBy("station", F.year("date").alias("year"))
        .agg(exact_sum("value").alias("total"))
    )
    return totals.groupBy("year").agg(
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("avg_precip"),
        F.count(F.lit(1)).alias("n_stations"),
    )


def region_monthly_mean_temperature(
    temps: DataFrame, region_stations: DataFrame, region: str = "Lindmark"
) -> DataFrame:
    """``year, month, avg_temp, n_stations``: mean of station monthly means."""
    members = region_members(region_stations, region)
    means = (
        with_values(region_semi_join(temps, members))
        .groupBy("station", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(exact_mean("value").alias("station_mean"))
    )
    return means.groupBy("year", "month").agg(
        F.avg("station_mean").alias("avg_temp"), F.count(F.lit(1)).alias("n_stations")
    )
