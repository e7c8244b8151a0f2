"""Held-out forecast errors against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from stationkit import schemas
from stationkit.functions.kernels import MONTH_START_OFFSETS
from stationkit.operators.evaluation import bandwidth_selection, holdout_cells

# A made-up network of four stations with a few readings each, including a
# repeated row, a null value and a reading at 24:00.
STATIONS = {1: (59.0, 16.0), 2: (59.3, 16.4), 3: (58.7, 15.5), 4: (60.1, 17.0)}
D = dt.date
READINGS = [
    (1, D(2000, 1, 3), "06:00:00", -4.0, "G"),
    (1, D(2000, 1, 3), "06:00:00", -4.0, "G"),
    (1, D(2001, 7, 20), "12:00:00", 18.5, "G"),
    (2, D(1999, 1, 14), "07:00:00", -6.5, "G"),
    (2, D(2000, 7, 1), "13:00:00", 21.0, "Y"),
    (2, D(2000, 7, 2), "24:00:00", 12.0, "G"),
    (3, D(2003, 12, 30), "00:00:00", -1.5, "G"),
    (3, D(2000, 7, 15), "12:00:00", None, "G"),
    (3, D(2002, 6, 28), "18:00:00", 15.0, "G"),
    (4, D(2001, 1, 1), "23:00:00", -9.0, "G"),
]
GRID = {"h_distance": (50.0, 200.0), "h_date": (7.0, 30.0), "h_time": (2.0,)}


def _km(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lo2) - math.radians(lo1)) / 2
    ) ** 2
    return 2 * 6367.0 * math.asin(math.sqrt(min(h, 1.0)))


def _season(d):
    return MONTH_START_OFFSETS[d.month - 1] + d.day


def _brute_force(s0, month, hour, hd, hdate, ht):
    n0 = MONTH_START_OFFSETS[month - 1] + 15
    num = den = 0.0
    for st, d, t, v, _ in READINGS:
        if st == s0 or v is None:
            continue
        dd = abs(_season(d) - n0)
        dd = 366 - dd if dd > 183 else dd
        dh = abs(int(t[:2]) - hour)
        dh = min(dh, 24 - dh)
        w = (
            math.exp(-((_km(STATIONS[st], STATIONS[s0]) / hd) ** 2))
            + math.exp(-((dd / hdate) ** 2))
            + math.exp(-((dh / ht) ** 2))
        )
        num += w * v
        den += w
    return num / den


def _frames(spark):
    temps = spark.createDataFrame(READINGS, schemas.READINGS)
    coords = spark.createDataFrame(
        [(s, la, lo) for s, (la, lo) in STATIONS.items()],
        "station BIGINT, latitude DOUBLE, longitude DOUBLE",
    )
    return temps, coords


def test_holdout_predictions_match_brute_force(spark):
    temps, coords = _frames(spark)
    cells = holdout_cells(temps, coords, coords.select("station"), GRID).collect()
    assert cells
    seen = set()
    for c in cells:
        expected = _brute_force(c.station, c.m, c.hour, c.h_distance, c.h_date, c.h_time)
        assert c.prediction == pytest.approx(expected, rel=1e-9), c
        seen.add((c.station, c.m, c.hour))
    # Every (station, month, hour) with a value is scored, once per bandwidth pair.
    expected_cells = {
        (s, d.month, int(t[:2])) for s, d, t, v, _ in READINGS if v is not None
    }
    assert seen == expected_cells
    assert len(cells) == len(expected_cells) * 4


def test_selection_ranks_every_bandwidth_triple(spark):
    temps, coords = _frames(spark)
    ranked = bandwidth_selection(temps, coords, GRID).orderBy("rank").collect()
    assert [r.rank for r in ranked] == [1, 2, 3, 4]
    assert all(r.n_obs == 9 and r.n_stations == 4 for r in ranked)
    assert [r.rmse for r in ranked] == sorted(r.rmse for r in ranked)
