"""Station file and delivered reading files: what is usable and what is not."""

from __future__ import annotations

import datetime as dt

from stationkit import schemas
from stationkit.sources.reading_files import parse_reading_lines, quarantined_lines, valid_readings
from stationkit.sources.stations import (
    parse_station_list,
    station_list_conflicts,
    unusable_station_lines,
)

# Made-up station lines, each exercising one rule of the format.
STATION_LINES = [
    (1, "100;First;2.0;59.5;18.25;1941-01-01 00:00:00;2016-12-31 23:59:59;10.0"),
    (2, '200;"Quoted;2.0;58.0;15.0'),
    (3, "300;Short;2.0;58.0"),
    (4, "400;Comma;2.0;58.0;15,5"),
    (5, "500;NoLat;2.0;;15.5"),
    (6, "   "),
    (7, ""),
    (8, "100;Later copy;2.0;60.0;18.0"),
    (9, " 600 ;Padded;2.0; 57.5 ; 12.5 ;"),
    (10, "x700;Letter;2.0;57.5;12.5"),
    (0, "100;Earliest;2.0;59.5;18.25"),
]


def test_station_list_rules(spark):
    lines = spark.createDataFrame(STATION_LINES, schemas.STATION_LINES)
    got = {r.station: (r.name, r.latitude, r.longitude) for r in parse_station_list(lines).collect()}
    assert got == {
        100: ("Earliest", 59.5, 18.25),
        200: ('"Quoted', 58.0, 15.0),
        600: ("Padded", 57.5, 12.5),
    }
    bad = {r.line_no for r in unusable_station_lines(lines).collect()}
    assert bad == {3, 4, 5, 6, 7, 10}


def test_station_conflicts(spark):
    lines = spark.createDataFrame(STATION_LINES, schemas.STATION_LINES)
    got = [tuple(r) for r in station_list_conflicts(lines).collect()]
    assert got == [(100, 3, 2, 0)]


# Made-up delivered lines with the usual faults of hand-kept files.
READING_LINES = [
    ("temperature-readings-000001.csv", 1, "﻿station;date;time;value;quality"),
    ("temperature-readings-000001.csv", 2, "﻿102170;2000-07-01;12:00:00;25.0;G"),
    ("temperature-readings-000001.csv", 3, "102170;2000-07-01;13:00:00;-3.5;Y\r"),
    ("temperature-readings-000001.csv", 4, "102170;2000-07-01;14:00:00; 7.5 ;G"),
    ("temperature-readings-000001.csv", 5, "102170;2000-07-01;15:00:00;7,5;G"),
    ("temperature-readings-000001.csv", 6, "102170;2000-07-01;16:00:00;NA;G"),
    ("temperature-readings-000001.csv", 7, "102170;2015-04-31;16:00:00;1.0;G"),
    ("temperature-readings-000001.csv", 8, "102170;2000-07-01;24:00:00;1.0;"),
    ("temperature-readings-000001.csv", 9, "102170;2000-07-01;25:00:00;1.0;G"),
    ("temperature-readings-000001.csv", 10, "S102170;2000-07-01;12:00:00;1.0;G"),
    ("temperature-readings-000001.csv", 11, "102170;2000-07-01;12:00:00;1.0"),
    ("temperature-readings-000001.csv", 12, "102170;2000-07-01;12:00:00;1.0;G;extra"),
    ("temperature-readings-000001.csv", 13, ""),
    ("temperature-readings-000001.csv", 14, "x" * 5000),
    ("temperature-readings-000001.csv", 15, "102170;2000-07-01;13:00:00;-3.5;Y\r\r"),
    ("precipitation-readings-000001.csv", 1, "85250;2000-07-01;06:00:00;-1.0;Y"),
    ("notes.csv", 1, "85250;2000-07-01;06:00:00;1.0;G"),
]


def test_reading_line_rules(spark):
    lines = spark.createDataFrame(READING_LINES, schemas.READING_LINES)
    parsed = parse_reading_lines(lines)
    temps = {r.line_no: tuple(r)[2:] for r in valid_readings(parsed, "temperature").collect()}
    d = dt.date(2000, 7, 1)
    assert temps == {
        2: (102170, d, "12:00:00", 25.0, "G"),
        3: (102170, d, "13:00:00", -3.5, "Y"),
        4: (102170, d, "14:00:00", 7.5, "G"),
        8: (102170, d, "24:00:00", 1.0, None),
        # Only one trailing carriage return is removed; quality is free text.
        15: (102170, d, "13:00:00", -3.5, "Y\r"),
    }
    precip = [tuple(r)[2:] for r in valid_readings(parsed, "precipitation").collect()]
    assert precip == [(85250, d, "06:00:00", -1.0, "Y")]
    bad = quarantined_lines(parsed).collect()
    assert {(r.file, r.line_no) for r in bad} == {
        (f, n) for f, n, _ in READING_LINES
    } - {(f"temperature-readings-000001.csv", n) for n in temps} - {
        ("precipitation-readings-000001.csv", 1)
    }
    assert all(r.reason for r in bad)
