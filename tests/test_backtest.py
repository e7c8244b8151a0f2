"""The backtest of the kernel forecast against a forecast of every single reading."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from stationkit import schemas
from stationkit.functions.kernels import MONTH_START_OFFSETS
from stationkit.operators import backtest
from stationkit.operators.forecast import KernelSpec

COORDS = "station long, latitude double, longitude double"


def _readings(rng, stations, n):
    # Made-up temperatures over four years, with repeats, odd hours and leap days.
    dates = [dt.date(1999, 12, 30) + dt.timedelta(int(d)) for d in rng.integers(0, 1500, n)] + [dt.date(2000, 2, 29), dt.date(2000, 3, 1)] * 3
    hours = rng.integers(0, 25, len(dates))
    rows = [
        (int(rng.choice(stations)), d, f"{h:02d}:00:00", float(round(rng.normal(8, 9), 1)), "G") for d, h in zip(dates, hours)
    ]
    return rows + rows[:10] + [(stations[0], dates[0], None, 3.0, "G"), (stations[0], dates[0], "12:00:00", None, "G"), (99, dates[0], "12:00:00", 1.0, "G")]


def test_errors_equal_single_forecasts(spark):
    rng = np.random.default_rng(11)
    places = [(1, 58.0, 15.0), (2, 58.3, 15.2), (3, 59.9, 17.0), (4, 67.0, 22.0), (5, -40.0, 179.9)]
    rows = _readings(rng, [1, 2, 3, 4, 5], 120)
    temps = spark.createDataFrame(rows, schemas.READINGS)
    coords = spark.createDataFrame(places, COORDS)
    kernels = [KernelSpec(), KernelSpec(h_date=3.0), KernelSpec(h_distance=400.0, h_time=5.0)]
    found = {(r.station, r.h_distance, r.h_date, r.h_time): (r.n_obs, r.rmse, r.bias) for r in backtest.backtest_errors(temps, coords, kernels).collect()}

    where = {s: (lat, lon) for s, lat, lon in places}
    usable = [r for r in rows if r[2] and r[3] is not None and r[0] in where]
    season = lambda d: MONTH_START_OFFSETS[d.month - 1] + d.day
    rad = np.radians

    def weight(k, a, b):
        (p, q), (u, v) = where[a[0]], where[b[0]]
        h = np.sin(rad(u - p) / 2) ** 2 + np.cos(rad(p)) * np.cos(rad(u)) * np.sin(rad(v - q) / 2) ** 2
        km = 2 * 6367 * np.arcsin(np.sqrt(h))
        days = abs(season(a[1]) - season(b[1]))
        hours = abs(int(a[2][:2]) - int(b[2][:2]))
        gaps = km / k.h_distance, min(days, 366 - days) / k.h_date, min(hours, 24 - hours) / k.h_time
        return sum(np.exp(-(x**2)) for x in gaps)

    expected = {}
    for k in kernels:
        for a in usable:
            past = [(weight(k, a, b), b[3]) for b in usable if b[1] < a[1]]
            if past:
                error = sum(w * v for w, v in past) / sum(w for w, _ in past) - a[3]
                expected.setdefault((a[0], k.h_distance, k.h_date, k.h_time), []).append(error)
    assert set(found) == set(expected)
    for key, errors in expected.items():
        n, rmse, bias = found[key]
        assert n == len(errors) and abs(bias) <= rmse
        assert (rmse, bias) == pytest.approx((np.sqrt(np.mean(np.square(errors))), np.mean(errors)), rel=1e-9, abs=1e-9)


def test_no_readings_no_errors(spark):
    none = spark.createDataFrame([], schemas.READINGS)
    coords = spark.createDataFrame([(1, 58.0, 15.0)], COORDS)
    assert backtest.backtest_errors(none, coords, [KernelSpec()]).count() == 0
