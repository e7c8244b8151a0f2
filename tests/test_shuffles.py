"""Readings move between machines once, however many there are. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from stationkit.operators import backtest, common, quality
from stationkit.operators.forecast import KernelSpec

DAY = dt.date(2001, 5, 6)
READINGS = "station long, date date, time string, value double, quality string"
PLACES = "station long, latitude double, longitude double"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def temps(spark):
    rows = [(1, "06:00:00", 5.0), (1, "06:00:00", 5.0), (1, "06:00:00", 7.0), (2, "06:00:00", -0.0), (2, None, 1.0)]
    return spark.createDataFrame([(s, DAY, t, v, "G") for s, t, v in rows], READINGS)


def test_repeated_readings_move_once(spark):
    found = quality.repeated_readings(temps(spark), temps(spark).limit(0))
    assert [tuple(r) for r in found.collect()] == [("temperature", 1, DAY, "06:00:00", 5.0, "G", 2)]
    p = plan(quality.repeated_readings(temps(spark), temps(spark)))
    assert p.count("Exchange hashpartitioning(station") == p.count("Exchange") == 2 and "Join" not in p


def test_conflicting_readings_move_once(spark):
    found = quality.conflicting_readings(temps(spark), temps(spark).limit(0))
    assert [tuple(r) for r in found.collect()] == [("temperature", 1, DAY, "06:00:00", 3, 2, 5.0, 7.0)]
    p = plan(quality.conflicting_readings(temps(spark), temps(spark)))
    assert p.count("Exchange hashpartitioning(station") == p.count("Exchange") == 2 and "Join" not in p


def odd_readings(spark):
    """600 days of a pair of readings each, and rows with nulls, signed zeros and NaN."""
    days = [(1, DAY + dt.timedelta(i), "06:00:00", float(v), "G") for i in range(600) for v in (i % 2, 1)]
    odd = [(2, "06:00:00", 0.0), (2, "06:00:00", -0.0), (3, "06:00:00", float("nan")), (3, "06:00:00", 1.0), (None, "06:00:00", 1.0), (None, "06:00:00", 2.0), (4, None, 1.0), (4, None, 1.0), (5, "06:00:00", None), (5, "06:00:00", None)]
    return spark.createDataFrame(days + [(s, DAY, t, v, None) for s, t, v in odd], READINGS)


def test_tasks_that_seek_conflicts_get_few_rows_each(spark, monkeypatch):
    whole = quality.conflicting_readings(odd_readings(spark), temps(spark))
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    parts = quality.conflicting_readings(odd_readings(spark), temps(spark))
    assert re.findall(r"hashpartitioning\(station#\d+L?, date#\d+, (\d+)\)", plan(parts)) == ["13", "8"]
    rows = sorted(map(str, parts.collect()))
    assert rows == sorted(map(str, whole.collect())) and len(rows) == 300 + 3
    assert {(r.station, r.n_rows, str(r.max_value)) for r in parts.where("station is null or station = 3").collect()} == {(None, 2, "2.0"), (3, 2, "nan")}


def test_tasks_that_seek_copies_get_few_rows_each(spark, monkeypatch):
    whole = quality.repeated_readings(odd_readings(spark), temps(spark))
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    parts = quality.repeated_readings(odd_readings(spark), temps(spark))
    assert re.findall(r"hashpartitioning\(station#\d+L?, date#\d+, (\d+)\)", plan(parts)) == ["13", "8"]
    rows = sorted(map(str, parts.collect()))
    assert rows == sorted(map(str, whole.collect())) and len(rows) == 300 + 4
    assert {(r.station, r.time, r.value, r.copies) for r in parts.where("quality is null").collect()} == {(2, "06:00:00", 0.0, 2), (4, None, 1.0, 2), (5, "06:00:00", None, 2)}


def test_backtest_moves_readings_once_for_all_kernels(spark):
    coords = spark.createDataFrame([(1, 58.0, 15.0), (2, 59.0, 16.0)], PLACES)
    kernels = [KernelSpec(), KernelSpec(h_date=3.0), KernelSpec(h_distance=90.0), KernelSpec(h_time=5.0)]
    p = plan(backtest.backtest_errors(temps(spark), coords, kernels))
    assert p.count("ShuffledHashJoin") == 1 and "SortMergeJoin" not in p and "Union" not in p
