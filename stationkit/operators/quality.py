"""Data-quality checks over the readings, the station file and region lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.operators.common import broadcast_if_small, by_station_day

READING_COLUMNS = ["station", "date", "time", "value", "quality"]


def _tagged(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Both reading tables in one frame with a ``source`` column."""
    return temps.select(F.lit("temperature").alias("source"), *READING_COLUMNS).unionByName(
        precip.select(F.lit("precipitation").alias("source"), *READING_COLUMNS)
    )


def readings_unknown_station(
    temps: DataFrame, precip: DataFrame, stations: DataFrame
) -> DataFrame:
    """``source, station, n_rows, first_date, last_date`` for unlisted stations.

    Readings are aggregated per station first (map-side), then the small
    per-station summary is anti-joined to the station list.
    """
    per_station = _tagged(temps, precip).groupBy("source", "station").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known = broadcast_if_small(stations.select("station"))
    return per_station.join(known, "station", "left_anti").select(
        "source", "station", "n_rows", "first_date", "last_date"
    )


def _of_both(temps: DataFrame, precip: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``found`` gives for each of the two tables, with their ``source``."""
    parts = [
        found(rows.select(*READING_COLUMNS)).select(F.lit(source).alias("source"), "*")
        for source, rows in (("temperature", temps), ("precipitation", precip))
    ]
    return parts[0].unionByName(parts[1])


def repeated_readings(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Stored rows that occur at least twice, with ``copies``.

    Grouping treats nulls as equal, so two rows with the same null time are
    copies. Rows move once, however many of them are repeated. Each table's
    rows are counted while the plan is built; for Parquet tables the file
    footers tell.
    """

    def repeated(rows: DataFrame) -> DataFrame:
        copies = by_station_day(rows, rows.count()).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        return copies.where(F.col("copies") >= 2)

    return _of_both(temps, precip, repeated)


def conflicting_readings(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """``(source, station, date, time)`` keys holding two or more distinct values.

    Equal values of a key are counted first, and then the values of the key.
    Grouping turns ``-0.0`` into ``0.0``, so values are also kept as stored.
    Both happen where the rows of a station's day lie, so rows move once,
    however many keys conflict. Each table's rows are counted while the plan is
    built; for Parquet tables the file footers tell.
    """
    keys = ["station", "date", "time"]

    def conflicting(rows: DataFrame) -> DataFrame:
        usable = rows.where(F.col("time").isNotNull() & F.col("value").isNotNull()).select(*keys, "value")
        values = by_station_day(usable, rows.count()).groupBy(*keys, "value").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("as_stored")
        )
        found = values.groupBy(*keys).agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("as_stored").alias("min_value"),
            F.max("as_stored").alias("max_value"),
        )
        return found.where(F.col("n_values") >= 2)

    return _of_both(temps, precip, conflicting)


def region_list_problems(region_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Listed pairs that are repeated, unknown or shared between regions."""
    pairs = region_stations.groupBy("region", "station").agg(
        F.count(F.lit(1)).alias("n_listed")
    )
    per_station = Window.partitionBy("station")
    known = stations.select("station", F.lit(True).alias("known"))
    return (
        pairs.withColumn("n_regions", F.count(F.lit(1)).over(per_station))
        .join(broadcast_if_small(known), "station", "left")
        .select(
            "region",
            "station",
            "n_listed",
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
            "n_regions",
        )
        .where((F.col("n_listed") > 1) | ~F.col("known") | (F.col("n_regions") > 1))
    )
