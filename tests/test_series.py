"""Hourly series and breaks in monthly series, on invented readings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from stationkit import schemas
from stationkit.operators import series

D = dt.date(2001, 3, 31)


def test_hours_between_readings(spark):
    rows = [
        (1, D, "22:30:00", 1.0, "G"), (1, D, "24:00:00", 4.0, "G"), (1, D, "24:00:00", 6.0, "Y"),
        (1, dt.date(2001, 4, 1), "12:00:00", 17.0, "G"), (1, dt.date(2001, 4, 2), "00:00:01", 0.0, "G"),
        (1, D, "25:00:00", 9.0, "G"), (1, D, "23:00:00", None, "G"), (1, D, None, 9.0, "G"), (2, D, "07:15:00", 3.0, "G"),
    ]
    found = {(r.station, r.date, r.hour): (r.value, r.filled) for r in series.hourly_series(spark.createDataFrame(rows, schemas.READINGS)).collect()}
    assert found.pop((1, D, 23)) == (pytest.approx(1 + 4 / 3, abs=1e-8), True)
    april = dt.date(2001, 4, 1)
    assert found == {(1, april, h): (5.0 + h, h not in (0, 12)) for h in range(13)}


def test_hours_across_spans(spark):
    # One reading every five hours for a year crosses the border of every span.
    start = dt.datetime(1969, 6, 1)
    times = [start + dt.timedelta(hours=5 * i) for i in range(1753)]
    rows = [(7, t.date(), t.strftime("%H:%M:%S"), float(i), "G") for i, t in enumerate(times)]
    found = series.hourly_series(spark.createDataFrame(rows, schemas.READINGS)).orderBy("date", "hour").collect()
    assert [r.value for r in found] == pytest.approx([h / 5 for h in range(5 * 1752 + 1)])
    assert sum(not r.filled for r in found) == 1753


def _starts_by_definition(values: list[float], at: int = 0) -> list[int]:
    n, best, cut = len(values), 0.0, None
    for k in range(12, n - 11):
        m, a, b = np.mean(values), np.mean(values[:k]), np.mean(values[k:])
        shift = (k * (a - m) ** 2 + (n - k) * (b - m) ** 2) / np.var(values)
        if shift > best + 1e-9:
            best, cut = shift, k
    if best < 12:
        return []
    return [*_starts_by_definition(values[:cut], at), at + cut, *_starts_by_definition(values[cut:], at + cut)]


def test_shifts_equal_the_definition():
    random = np.random.default_rng(5)
    for _ in range(20):
        levels = np.repeat(random.normal(0, 1.5, 5), random.integers(5, 60, 5))
        values = levels + random.normal(0, 0.5, len(levels))
        assert series.segment_starts(values) == [0, *_starts_by_definition(list(values))]
    assert series.segment_starts(np.full(50, 0.1)) == [0] and series.segment_starts(np.array([])) == [0]


def test_a_planted_shift_is_found_and_removed(spark):
    # Three stations share the weather; the first is moved to a place 2 degrees warmer in May 2004.
    random = np.random.default_rng(6)
    months = [(y, m) for y in range(2000, 2009) for m in range(1, 13)]
    weather = {k: 10 * np.sin(k[1] / 2) + random.normal(0, 2) for k in months}
    rows = [
        (s, dt.date(y, m, 15), "12:00:00", round(float(weather[y, m] + random.normal(0, 0.05)) + 2 * (s == 1 and (y, m) >= (2004, 5)), 3), "G")
        for s in (1, 2, 3, 4) for y, m in months
    ]
    coords = spark.createDataFrame(
        [(1, 58.0, 15.0), (2, 58.2, 15.0), (3, 58.0, 15.3), (4, 10.0, 15.0)], "station long, latitude double, longitude double"
    )
    temps = spark.createDataFrame(rows, schemas.READINGS)
    found = {(r.station, r.year, r.month): r for r in series.homogenised_months(temps, coords).collect()}
    assert len(found) == len(rows)
    for y, m in months:
        moved, alone = found[1, y, m], found[4, y, m]
        assert moved.segment == 1 + ((y, m) >= (2004, 5))
        assert moved.adjusted_temp == pytest.approx(weather[y, m] + 2, abs=0.5)
        assert alone.segment == 1 and alone.adjusted_temp == alone.avg_temp
    assert series.homogenised_months(temps.where("false"), coords).count() == 0
