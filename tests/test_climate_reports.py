"""Climate reports over stored and newly delivered readings."""

from __future__ import annotations

import os
import tempfile

from stationkit import schemas
from stationkit.plans import jobs
from tests import fixtures


def _folder(spark, lines):
    folder = tempfile.mkdtemp(prefix="reports-")
    tables = {
        "temperature_readings": fixtures.temperature(spark),
        "precipitation_readings": fixtures.precipitation(spark),
        "region_stations": fixtures.region_stations(spark),
        "reading_lines": spark.createDataFrame(lines, schemas.READING_LINES),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _reports(spark, folder):
    return {tuple(r)[:5]: r.value for r in jobs.climate_reports_from_files(spark, folder).collect()}


def test_reports_follow_deliveries(spark):
    # Made-up delivered lines.
    file = "temperature-readings-1.csv"
    folder = _folder(spark, [(file, 1, "no reading")])
    before = _reports(spark, folder)
    single = {
        ("yearly_extremes_report", m, r.year, 0, 0): r[m]
        for r in jobs.yearly_extremes_report(spark, folder).collect() for m in ("max_temp", "min_temp")
    }
    assert {k: v for k, v in before.items() if k[0] == "yearly_extremes_report"} == single
    assert ("station_screening_report", "max_daily_precip", 0, 0, 85250) in before

    more = [(file, 2, "85250;2000-07-03;12:00:00;41.5;G"), ("precipitation-readings-1.csv", 1, "85250;2000-07-01;08:00:00;150.0;")]
    spark.createDataFrame(more, schemas.READING_LINES).write.mode("append").parquet(os.path.join(folder, "reading_lines.parquet"))
    after = _reports(spark, folder)
    assert after[("yearly_extremes_report", "max_temp", 2000, 0, 0)] == 41.5
    july = ("monthly_warm_readings_report", "n_readings", 2000, 7, 0)
    assert after[july] == before[july] + 1
    assert ("station_screening_report", "max_daily_precip", 0, 0, 85250) not in after
    assert _reports(spark, folder) == after
