"""Parsing the raw station file of unknown width.

Each line is split on ``;`` with no quoting, so a ``"`` is an ordinary
character. Fields: 0 station id, 1 name, 2 sensor height, 3 latitude,
4 longitude, then any number of further fields, which are ignored.

A line is usable when it has at least five fields, field 0 (trimmed) is a
whole number and fields 3 and 4 (trimmed) are decimal numbers written with a
point. When one station id has several usable lines the one with the smallest
line number wins, so the result does not depend on line order.

The station file is a dimension: it grows with the network (tens of
thousands of stations), never with the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def split_station_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when usable)."""
    fields = F.split(F.col("line"), ";", -1)
    n = F.size(fields)
    raw_id = F.trim(F.try_element_at(fields, F.lit(1)))
    raw_lat = F.trim(F.try_element_at(fields, F.lit(4)))
    raw_lon = F.trim(F.try_element_at(fields, F.lit(5)))
    station = F.when(raw_id.rlike(WHOLE_NUMBER), raw_id.try_cast("bigint"))
    reason = (
        F.when(n < 5, F.lit("fewer than five fields"))
        .when(station.isNull(), F.lit("station id is not a whole number"))
        .when(~raw_lat.rlike(DECIMAL_NUMBER), F.lit("latitude is not a decimal number"))
        .when(~raw_lon.rlike(DECIMAL_NUMBER), F.lit("longitude is not a decimal number"))
    )
    return lines.select(
        "line_no",
        "line",
        station.alias("station"),
        F.try_element_at(fields, F.lit(2)).alias("name"),
        raw_lat.try_cast("double").alias("latitude"),
        raw_lon.try_cast("double").alias("longitude"),
        reason.alias("reason"),
    )


def usable_station_lines(lines: DataFrame) -> DataFrame:
    """Usable lines: ``line_no, station, name, latitude, longitude``."""
    return (
        split_station_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_no", "station", "name", "latitude", "longitude")
    )


def unusable_station_lines(lines: DataFrame) -> DataFrame:
    """Lines that give no station: ``line_no, line, reason``."""
    return (
        split_station_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_no", "line", "reason")
    )


def parse_station_list(lines: DataFrame) -> DataFrame:
    """One row per station id: ``station, name, latitude, longitude``.

    The smallest usable line number wins for a repeated id. Written as one
    aggregate (minimum of a struct led by ``line_no``) rather than a window,
    so duplicates collapse map-side.
    """
    best = F.min(F.struct("line_no", "name", "latitude", "longitude")).alias("best")
    return (
        usable_station_lines(lines)
        .groupBy("station")
        .agg(best)
        .select(
            "station",
            F.col("best.name").alias("name"),
            F.col("best.latitude").alias("latitude"),
            F.col("best.longitude").alias("longitude"),
        )
    )


def station_coordinates(lines: DataFrame) -> DataFrame:
    """``station, latitude, longitude`` of every known station."""
    return parse_station_list(lines).select("station", "latitude", "longitude")


def station_list_conflicts(lines: DataFrame) -> DataFrame:
    """Station ids on two or more usable lines.

    ``n_positions`` counts distinct parsed ``(latitude, longitude)`` pairs and
    ``first_line_no`` is the line :func:`parse_station_list` keeps.
    """
    return (
        usable_station_lines(lines)
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("latitude", "longitude").alias("n_positions"),
            F.min("line_no").alias("first_line_no"),
        )
        .where(F.col("n_lines") >= 2)
    )
