"""Values keep their digits: sums, far forecasts, quoted reports, loads without valid lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from stationkit import schemas
from stationkit.operators import forecast
from stationkit.operators.temperature import station_monthly_mean
from stationkit.sources.ingest import ingest_parsed
from stationkit.sources.reading_files import parse_reading_lines
from stationkit.sources.sinks import read_report, write_report


def _readings(spark, rows):
    return spark.createDataFrame(rows, schemas.READINGS)


def test_mean_keeps_two_decimals(spark):
    day = dt.date(2000, 1, 1)
    temps = _readings(spark, [(1, day, "06:00:00", 1.25, "G"), (1, day, "12:00:00", 1.25, "G")])
    assert [r.avg_temp for r in station_monthly_mean(temps, None).collect()] == [1.25]


def test_far_station_gives_no_product_forecast(spark):
    rows = [(1, dt.date(2000, 1, 1), "06:00:00", 10.3, "G")] * 2000
    coords = spark.createDataFrame([(1, 0.0, 0.0)], "station long, latitude double, longitude double")
    # Degrees north of the station: beyond the last nonzero weight, and just within it.
    targets = spark.createDataFrame(
        [(1, 12.28, 0.0, dt.date(2001, 1, 6), 18), (2, 12.0, 0.0, dt.date(2001, 1, 1), 6)],
        "target_id long, target_lat double, target_lon double, target_date date, target_hour int",
    )
    spec = forecast.PRODUCT_KERNEL
    km_reach = 12.28 * 111.125 / spec.h_distance
    found = {r.target_id: r.prediction for r in forecast.predict(_readings(spark, rows), coords, targets, spec).collect()}
    assert km_reach < 27.4 and found[1] is None
    assert found[2] is None or abs(found[2] - 10.3) < 1e-9


def test_text_report_keeps_separators_and_quotes(spark):
    rows = [(1, 'a;b'), (2, 'say "x"'), (3, "plain")]
    df = spark.createDataFrame(rows, "n long, line string").coalesce(1)
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    write_report(df, path)
    assert "\0" not in "".join(r.value for r in spark.read.text(path).collect())
    assert sorted(map(tuple, read_report(spark, path, df.schema).collect())) == rows


def test_delivery_without_valid_lines_loads_nothing(spark):
    lines = spark.createDataFrame(
        [("temperature-readings-000001.csv", 1, "junk")], "file string, line_no long, line string"
    )
    path = os.path.join(tempfile.mkdtemp(prefix="landed-"), "t")
    assert ingest_parsed(spark, parse_reading_lines(lines), "temperature", path).count() == 0
