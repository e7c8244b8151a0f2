"""Readers for the typed tables, with their declared schemas.

Parquet is the native layout: readers pass the declared schema so a file with
a drifting layout fails at read time instead of deep inside a job. The text
readers accept the same tables as semicolon-separated files with no header
and no quoting, the form in which readings are first delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationkit import schemas


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Temperature or precipitation readings from Parquet."""
    return spark.read.schema(schemas.READINGS).parquet(path)


def read_temperature(spark: SparkSession, path: str) -> DataFrame:
    return read_readings(spark, path)


def read_precipitation(spark: SparkSession, path: str) -> DataFrame:
    return read_readings(spark, path)


def read_readings_text(spark: SparkSession, path: str) -> DataFrame:
    """Readings from ``station;date;time;value;quality`` text files.

    Malformed values fail the read (``FAILFAST``); files of doubtful quality
    go through :mod:`stationkit.sources.reading_files` instead, which
    quarantines bad lines.
    """
    return (
        spark.read.schema(schemas.READINGS)
        .option("sep", ";")
        .option("quote", "")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_station_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw station file, one numbered line per row."""
    return spark.read.schema(schemas.STATION_LINES).parquet(path)


def read_station_text(spark: SparkSession, path: str) -> DataFrame:
    """A raw station text file as ``line_no, line``.

    ``line_no`` is a position key that increases with the line's position in
    the file, which is all the station parser needs ("the earliest line
    wins"); it is not a dense 1..n numbering, which would need a single task.
    """
    from pyspark.sql import functions as F

    return spark.read.text(path).select(
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def read_region_stations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REGION_STATIONS).parquet(path)


def read_region_text(spark: SparkSession, path: str, region: str) -> DataFrame:
    """A region's station list delivered as text, as ``station, region, station_name``.

    Lines are split on ``;``; field 0 (trimmed) is the station id and lines
    whose field 0 is not a whole number are skipped. Field 1, when present,
    is kept as the station name.
    """
    from pyspark.sql import functions as F

    fields = F.split(F.col("value"), ";", -1)
    raw_id = F.trim(F.try_element_at(fields, F.lit(1)))
    return (
        spark.read.text(path)
        .select(
            F.when(raw_id.rlike(r"^[0-9]+$"), raw_id.try_cast("bigint")).alias("station"),
            F.lit(region).alias("region"),
            F.try_element_at(fields, F.lit(2)).alias("station_name"),
        )
        .where(F.col("station").isNotNull())
    )


def read_prediction_targets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PREDICTION_TARGETS).parquet(path)


def read_reading_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.READING_LINES).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Tables live as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


TABLE_READERS = {
    "temperature_readings": read_readings,
    "precipitation_readings": read_readings,
    "station_lines": read_station_lines,
    "region_stations": read_region_stations,
    "prediction_targets": read_prediction_targets,
    "reading_lines": read_reading_lines,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder, read with its declared schema."""
    return TABLE_READERS[table](spark, table_path(data_dir, table))
