"""Text sources and sinks: exact round trips, and failures on malformed input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stationkit.sources.sinks import read_report, write_report
from stationkit.sources.stations import parse_station_list
from stationkit.sources.tables import read_readings_text, read_station_text
from stationkit.sources.views import register_views
from tests import fixtures as fx


def test_readings_text_round_trip(spark):
    temps = fx.temperature(spark)
    folder = os.path.join(tempfile.mkdtemp(prefix="text-"), "readings")
    write_report(temps, folder)
    back = read_readings_text(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, temps.collect()))


def test_report_folder_is_never_overwritten(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="text-"), "report")
    df = spark.createDataFrame([(2000, 1.5, -2.5)], "year INT, max_temp DOUBLE, min_temp DOUBLE")
    write_report(df, folder)
    with pytest.raises(Exception):
        write_report(df, folder)
    assert [tuple(r) for r in read_report(spark, folder, df.schema).collect()] == [(2000, 1.5, -2.5)]


def test_malformed_reading_text_fails(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        # Made-up line with a decimal comma, which a typed read must reject.
        fh.write("102170;2000-07-01;12:00:00;25,0;G\n")
    with pytest.raises(Exception):
        read_readings_text(spark, folder).collect()


def test_station_text_file_parses_like_the_table(spark):
    folder = tempfile.mkdtemp(prefix="stations-")
    with open(os.path.join(folder, "stations.csv"), "w") as fh:
        fh.write("\n".join(line for _, line in fx.STATION_LINES) + "\n")
    parsed = parse_station_list(read_station_text(spark, folder))
    expected = parse_station_list(fx.station_lines(spark))
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, expected.collect()))


def test_registered_views_answer_sql(spark):
    register_views(temperature_readings=fx.temperature(spark))
    got = spark.sql(
        "SELECT year(date) AS year, max(value) AS m FROM temperature_readings GROUP BY 1"
    ).where(F.col("year") == 2000)
    assert [tuple(r) for r in got.collect()] == [(2000, 25.0)]


def test_region_text_list_feeds_the_regional_report(spark):
    from stationkit.operators.regions import regional_monthly_precip
    from stationkit.sources.tables import read_region_text

    folder = tempfile.mkdtemp(prefix="region-")
    with open(os.path.join(folder, "stations-testregion.csv"), "w") as fh:
        # Made-up region list: a header, a repeated id and a blank line.
        fh.write("id;name\n85250;Beta\n86340;Gamma\n85250;Beta again\n\n")
    region = read_region_text(spark, folder, "Testregion")
    assert sorted(r.station for r in region.collect()) == [85250, 85250, 86340]
    got = sorted(map(tuple, regional_monthly_precip(fx.precipitation(spark), region, "Testregion", None).collect()))
    assert got == [(2000, 7, 95.0), (2000, 8, 20.0)]
