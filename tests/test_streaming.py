"""Streaming jobs: batch after batch, restart, and no double counting."""

from __future__ import annotations

import os
import tempfile

from stationkit import schemas
from stationkit.operators import precipitation as P
from stationkit.operators import temperature as T
from stationkit.plans import jobs
from stationkit.sources import ingest
from stationkit.sources.tables import read_table
from stationkit.streaming import incremental


def _land(spark, source, folder, table, parts):
    """Writes ``parts`` DataFrames as successive deliveries of ``table``."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def _split(df, n):
    weights = [1.0] * n
    return df.randomSplit(weights, seed=7)


def test_stream_resumes_without_loss_or_double_counting(spark, small_dir, monkeypatch):
    # One file per micro-batch, so each run spans several batches.
    monkeypatch.setattr(incremental, "STREAM_FILES_PER_BATCH", 1)
    temps = read_table(spark, small_dir, "temperature_readings")
    precip = read_table(spark, small_dir, "precipitation_readings")
    folder = tempfile.mkdtemp(prefix="stream-input-")
    t_parts, p_parts = _split(temps, 4), _split(precip, 4)

    # First two deliveries, then a run; then the rest, then a rerun that
    # resumes from the checkpoint.
    _land(spark, temps, folder, "temperature_readings", t_parts[:2])
    _land(spark, precip, folder, "precipitation_readings", p_parts[:2])
    first = incremental.streaming_yearly_extremes(spark, folder).collect()
    assert first
    _land(spark, temps, folder, "temperature_readings", t_parts[2:])
    _land(spark, precip, folder, "precipitation_readings", p_parts[2:])

    extremes = sorted(tuple(r) for r in incremental.streaming_yearly_extremes(spark, folder).collect())
    assert extremes == sorted(tuple(r) for r in T.yearly_extremes(temps, None).collect())

    counts = incremental.streaming_monthly_warm_counts(spark, folder)
    expected = T.monthly_warm_counts(temps, 10.0, None)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))

    daily = incremental.streaming_station_daily_precipitation(spark, folder)
    assert sorted(map(tuple, daily.collect())) == sorted(
        map(tuple, P.station_daily_precip(precip).collect())
    )

    # A rerun with nothing new changes nothing.
    again = incremental.streaming_monthly_warm_counts(spark, folder)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, expected.collect()))


def test_replayed_batches_replace_their_own_output(spark):
    from stationkit.sources.ingest import read_quarantine, read_valid, write_landed
    from stationkit.sources.reading_files import parse_reading_lines

    folder = tempfile.mkdtemp(prefix="replay-")
    write = incremental.write_result(os.path.join(folder, "table"))
    first = spark.createDataFrame([(2000, 5.0), (2001, 6.0)], "year INT, max_temp DOUBLE")
    again = spark.createDataFrame([(2000, 7.0), (2001, 6.0)], "year INT, max_temp DOUBLE")
    assert incremental.current_result(spark, os.path.join(folder, "table"), first.schema).count() == 0
    write(first, 0)
    write(first, 0)  # the same batch replayed after a failure
    write(again, 1)
    os.makedirs(os.path.join(folder, "table", "batch=2"))  # a batch that was stopped while writing
    latest = incremental.current_result(spark, os.path.join(folder, "table"), first.schema)
    assert sorted(map(tuple, latest.collect())) == [(2000, 7.0), (2001, 6.0)]

    # Made-up delivered lines: one valid, one rejected.
    lines = spark.createDataFrame(
        [("temperature-readings-1.csv", 1, "1;2000-01-01;12:00:00;1.5;G"),
         ("temperature-readings-1.csv", 2, "header")],
        schemas.READING_LINES,
    )
    landed = os.path.join(folder, "landed", "batch=0")
    write_landed(parse_reading_lines(lines), landed, mode="overwrite")
    write_landed(parse_reading_lines(lines), landed, mode="overwrite")
    assert read_valid(spark, landed).count() == 1
    assert read_quarantine(spark, landed).count() == 1


def test_stream_and_loads_fill_the_same_tables(spark):
    # Made-up delivered lines of two deliveries; the second repeats a line of the first.
    folder = tempfile.mkdtemp(prefix="deliveries-")
    name = "temperature-readings-1.csv"
    first = [(name, 1, "1;2000-01-01;12:00:00;1.5;G"), (name, 2, "header")]
    second = [*first, (name, 3, "1;2000-01-02;12:00:00;2.5;G"), ("precipitation-readings-1.csv", 1, "1;2000-01-02;06:00:00;0.5;")]
    table = os.path.join(folder, "reading_lines.parquet")
    spark.createDataFrame(first, schemas.READING_LINES).coalesce(1).write.parquet(table)
    assert jobs.load_temperature_files(spark, folder).count() == 1
    assert incremental.streaming_reading_file_ingest(spark, folder).count() == 1
    spark.createDataFrame(second[2:], schemas.READING_LINES).coalesce(1).write.mode("append").parquet(table)
    assert incremental.streaming_reading_file_ingest(spark, folder).count() == 3
    assert jobs.load_temperature_files(spark, folder).count() == 2
    assert jobs.load_precipitation_files(spark, folder).count() == 1
    rejected = ingest.read_quarantine(spark, ingest.delivered_readings_path(spark, folder)).collect()
    assert [(r.file, r.line_no, r.line) for r in rejected] == [(name, 2, "header")]
