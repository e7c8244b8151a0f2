"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Temperature and precipitation readings share one layout.
READINGS = T.StructType(
    [
        T.StructField("station", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("time", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("quality", T.StringType(), True),
    ]
)

# The station file as delivered: one raw line per row.
STATION_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

REGION_STATIONS = T.StructType(
    [
        T.StructField("station", T.LongType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("station_name", T.StringType(), True),
    ]
)

PREDICTION_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType(), True),
        T.StructField("place", T.StringType(), True),
        T.StructField("target_lat", T.DoubleType(), True),
        T.StructField("target_lon", T.DoubleType(), True),
        T.StructField("target_date", T.DateType(), True),
        T.StructField("target_hour", T.IntegerType(), True),
    ]
)

# Raw reading files as they land, one line per row.
READING_LINES = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Parsed stations: id, name and coordinates in decimal degrees.
STATIONS = T.StructType(
    [
        T.StructField("station", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

# Parsed reading files keep their origin next to the typed reading.
PARSED_READINGS = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        *READINGS.fields,
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
