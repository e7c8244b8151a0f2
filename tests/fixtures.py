"""A small hand-made network with the awkward cases the jobs must handle.

All rows are made up for the tests: station names, values and quality flags
are invented.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationkit import schemas

D = dt.date

TEMPERATURE_ROWS = [
    (102170, D(1949, 12, 31), "18:00:00", 36.0, "G"),
    (102170, D(1950, 1, 1), "06:00:00", -5.0, "G"),
    (102170, D(2000, 2, 29), "06:00:00", -3.0, "G"),
    (102170, D(2000, 7, 1), "06:00:00", 10.0, "G"),
    (102170, D(2000, 7, 1), "12:00:00", 25.0, "G"),
    (102170, D(2000, 7, 1), "15:00:00", 25.0, "Y"),
    (102170, D(2000, 7, 2), "06:00:00", 9.9, "G"),
    (85250, D(2000, 7, 1), "23:00:00", 9.9, "G"),
    (85250, D(2014, 12, 31), "00:00:00", 30.0, "G"),
    (85250, D(2015, 1, 1), "12:00:00", 1.0, "G"),
]

PRECIPITATION_ROWS = [
    (85250, D(2000, 7, 1), "06:00:00", 60.0, "G"),
    (85250, D(2000, 7, 1), "07:00:00", 40.0, "G"),
    (85250, D(2000, 7, 2), "06:00:00", 90.0, "G"),
    (85250, D(2000, 8, 1), "06:00:00", 20.0, "G"),
    (102170, D(2000, 7, 1), "06:00:00", 150.0, "G"),
    (86340, D(2000, 7, 1), "06:00:00", 0.0, "G"),
]

# Extra fields and a stray quote are deliberate.
STATION_LINES = [
    (1, "102170;Alpha;x;59.3293;18.0686;extra;extra"),
    (2, '85250;"Beta;x;58.4274;14.826'),
    (3, "86340;Gamma;x;58.6;16.1"),
]

REGION_ROWS = [
    (85250, "Testregion", "Beta"),
    (86340, "Testregion", "Gamma"),
]


def temperature(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPERATURE_ROWS, schemas.READINGS)


def precipitation(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRECIPITATION_ROWS, schemas.READINGS)


def station_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STATION_LINES, schemas.STATION_LINES)


def region_stations(spark: SparkSession, rows=REGION_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.REGION_STATIONS)
