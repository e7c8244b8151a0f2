"""Climate zones: planted groups are found, and few or equal profiles are handled."""

from __future__ import annotations

import datetime as dt
import math

from stationkit.operators.zones import climate_zones

SCHEMA = "station long, date date, time string, value double, quality string"


def _year(station: int, level: float, swing: float) -> list[tuple]:
    day = lambda m: dt.date(2001, m, 15)
    wave = lambda m: round(level - swing * math.cos((m - 1) * math.pi / 6), 3)
    return [(station, day(m), "12:00:00", wave(m), "G") for m in range(1, 13)]


def test_planted_zones_are_found(spark):
    # Made-up stations: six climates far apart, ten stations close to each.
    climates = [(-5, 20), (0, 5), (5, 15), (10, 3), (15, 12), (25, 1)]
    rows = [r for c, (level, swing) in enumerate(climates) for i in range(10) for r in _year(10 * c + i, level + i % 5 / 10, swing)]
    rows += _year(99, 3.0, 1.0)[:11]
    found = climate_zones(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 60
    for r in found:
        assert r.zone == 6 - r.station // 10
        assert abs(r.distance - abs(r.station % 5 / 10 - 0.2) * math.sqrt(12)) < 1e-6


def test_few_profiles_are_their_own_zones(spark):
    rows = [r for s, level in enumerate([3.0, 8.0, 3.0, -2.0]) for r in _year(s, level, 4.0)]
    found = {r.station: (r.zone, r.distance) for r in climate_zones(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: (2, 0.0), 1: (1, 0.0), 2: (2, 0.0), 3: (3, 0.0)}
    assert climate_zones(spark.createDataFrame([], SCHEMA)).count() == 0
