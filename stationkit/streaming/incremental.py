"""Reports kept up to date as readings arrive (Structured Streaming).

Each job reads a table as a file stream and keeps running aggregates in Spark's
state store. Every micro-batch writes the whole current result as a plain Parquet
table. Progress lives in a checkpoint below the shared folder:

- a restart resumes from the last committed batch, so rows are neither lost
  nor counted twice;
- batch ``n`` writes to the folder ``batch=n``, so a batch replayed after a
  failure replaces its own earlier output; the result is the latest folder.

No watermark is set: late rows, however old, update their own group and
nothing is dropped. State holds one entry per group (station-day, station-
month or year), which is bounded by the network and the calendar, not by the
number of readings. For large networks run these jobs with the RocksDB
state store provider. Folders of earlier batches may be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationkit import schemas
from stationkit.operators.common import broadcast_if_small, exact_sum
from stationkit.operators.regions import region_members
from stationkit.session import folder_tag, numbered_children, path_kind, state_path
from stationkit.sources.ingest import append_new_lines, delivered_readings_path, read_valid
from stationkit.sources.reading_files import parse_reading_lines
from stationkit.sources.tables import read_table, table_path

# Files taken per micro-batch: large enough that a big delivery runs as few
# batches (each commits state once), small enough to bound a batch's size.
STREAM_FILES_PER_BATCH = 256

# Version of the checkpoint and result-table layout. It is part of every job
# folder name, so a release that changes the layout starts fresh state
# instead of resuming state it cannot read.
STATE_LAYOUT_VERSION = 4
REGION = "Lindmark"
PRECIP_YEARS = (1993, 2016)
WARM_THRESHOLD = 10.0


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: T.StructType
) -> DataFrame:
    """A table's Parquet files as a stream, in micro-batches of files.

    A table stored as a folder streams its files as they land in it; a table
    stored as a single ``<table>.parquet`` file is picked out of the data
    folder by name.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", STREAM_FILES_PER_BATCH)
    if path_kind(spark, path) == "dir":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def _job_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable per job and input, so a rerun resumes from its checkpoint."""
    return state_path(spark, "streams", f"{name}-v{STATE_LAYOUT_VERSION}-{folder_tag(data_dir)}")


CATCH_UP = {"availableNow": True}


def _run(writer, trigger: dict | None) -> StreamingQuery:
    """Starts a stream. With the default trigger it processes everything that
    has arrived, then stops (a scheduled catch-up run); any other trigger,
    such as ``{"processingTime": "1 minute"}``, leaves it running and
    returns the query."""
    query = writer.trigger(**(trigger or CATCH_UP)).start()
    if trigger is None or trigger == CATCH_UP:
        query.awaitTermination()
    return query


def write_result(path: str):
    """Writes the current result of a batch as a table of its own below ``path``."""

    def write(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def current_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that the latest finished batch wrote below ``path``; no rows before the first one."""
    for batch in reversed(numbered_children(spark, path, "batch")):
        if path_kind(spark, f"{path}/batch={batch}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{path}/batch={batch}")
    return spark.createDataFrame([], schema)


def maintained(groups: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Runs a streaming aggregate over what has arrived and returns its current result."""
    writer = (
        groups.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(write_result(f"{folder}/table"))
    )
    _run(writer, trigger)
    return current_result(groups.sparkSession, f"{folder}/table", groups.schema)


def run_appends(
    rows: DataFrame, write_batch, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Runs a stateless stream through ``write_batch``."""
    writer = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return _run(writer, trigger)


def streaming_monthly_warm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, month, n_readings, n_stations`` over a stream of temperature rows.

    State is kept per (year, month, station), so the distinct station count
    stays exact: the result table rolls the station rows up per month.
    """
    folder = _job_folder(spark, "monthly_warm_counts", data_dir)
    readings = read_table_stream(spark, data_dir, "temperature_readings", schemas.READINGS)
    counts = (
        readings.where(F.col("value") >= F.lit(WARM_THRESHOLD))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "station")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    table = maintained(counts, folder)
    return table.groupBy("year", "month").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_stations")
    )


def streaming_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, max_temp, min_temp`` maintained from a stream of readings."""
    folder = _job_folder(spark, "yearly_extremes", data_dir)
    readings = read_table_stream(spark, data_dir, "temperature_readings", schemas.READINGS)
    extremes = (
        readings.where(F.col("value").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .agg(F.max("value").alias("max_temp"), F.min("value").alias("min_temp"))
    )
    return maintained(extremes, folder)


def streaming_station_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``station, date, daily_precip, n_readings`` maintained from a stream."""
    folder = _job_folder(spark, "station_daily_precipitation", data_dir)
    readings = read_table_stream(spark, data_dir, "precipitation_readings", schemas.READINGS)
    daily = (
        readings.where(F.col("value").isNotNull())
        .groupBy("station", "date")
        .agg(
            exact_sum("value").alias("total"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )
    table = maintained(daily, folder)
    return table.select(
        "station", "date", F.col("total").cast("double").alias("daily_precip"), "n_readings"
    )


def streaming_station_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, month, station, avg_temp`` kept current from a stream of readings.

    State holds an exact decimal sum and a count per station-month, so the
    mean is the plain mean of every stored reading, as in the batch report,
    here over all years. Late rows update their own month.
    """
    folder = _job_folder(spark, "station_monthly_mean", data_dir)
    readings = read_table_stream(spark, data_dir, "temperature_readings", schemas.READINGS)
    sums = (
        readings.where(F.col("value").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "station")
        .agg(
            exact_sum("value").alias("total"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    table = maintained(sums, folder)
    return table.select(
        "year", "month", "station", (F.col("total").cast("double") / F.col("n")).alias("avg_temp")
    )


def streaming_regional_monthly_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, month, avg_precip`` for one region, maintained from a stream.

    The region list is a static dimension joined to the stream (broadcast
    after a size check); state is kept per station and month.
    """
    import datetime as dt

    folder = _job_folder(spark, "regional_monthly_precip", data_dir)
    members = region_members(read_table(spark, data_dir, "region_stations"), REGION)
    readings = read_table_stream(spark, data_dir, "precipitation_readings", schemas.READINGS)
    first, last = PRECIP_YEARS
    totals = (
        readings.where(
            F.col("value").isNotNull()
            & F.col("date").between(F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31)))
        )
        .join(broadcast_if_small(members), "station", "left_semi")
        .groupBy("station", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(exact_sum("value").alias("total"))
    )
    table = maintained(totals, folder)
    return table.groupBy("year", "month").agg(
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("avg_precip")
    )


def streaming_reading_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds delivered reading lines to the lasting readings tables as they arrive.

    The tables are those that the batch loads fill. A batch adds only lines that
    they don't hold yet, so a replayed batch repeats nothing. Returns all valid
    rows of both kinds: one per valid line.
    """
    folder = _job_folder(spark, "reading_file_ingest", data_dir)
    lines = read_table_stream(spark, data_dir, "reading_lines", schemas.READING_LINES)
    path = delivered_readings_path(spark, data_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_lines(batch.sparkSession, batch, path)

    run_appends(parse_reading_lines(lines), write, f"{folder}/checkpoint")
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], T.StructType([T.StructField("kind", T.StringType()), *schemas.PARSED_READINGS.fields]))
    return read_valid(spark, path)
