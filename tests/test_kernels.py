"""Gaps, weights, distances and forecasts on the hand-made network."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationkit.functions.geo import great_circle_km
from stationkit.functions.kernels import (
    date_gap_circular,
    date_gap_leap_year,
    date_gap_month31,
    hour_gap_circular,
    hour_gap_forward,
)
from stationkit.operators.forecast import KernelSpec, predict, predict_hours
from stationkit.operators.weights import hour_weights
from stationkit.sources.stations import station_coordinates
from tests import fixtures as fx

D = dt.date


@pytest.mark.parametrize(
    "a,b,circular,month31,leap",
    [
        (D(1999, 12, 31), D(2000, 1, 1), 2, 371, 365),
        (D(2000, 2, 29), D(2000, 3, 1), 0, 3, 1),
        (D(1999, 2, 28), D(1999, 3, 1), 1, 4, 2),
        (D(1999, 7, 4), D(2000, 7, 4), 0, 0, 0),
    ],
)
def test_date_gaps(spark, a, b, circular, month31, leap):
    row = spark.range(1).select(
        date_gap_circular(F.lit(a), F.lit(b)).alias("c"),
        date_gap_month31(F.lit(a), F.lit(b)).alias("m"),
        date_gap_leap_year(F.lit(a), F.lit(b)).alias("l"),
    ).first()
    assert (row.c, row.m, row.l) == (circular, month31, leap)


def test_hour_gaps_wrap_at_midnight(spark):
    df = spark.createDataFrame([(h,) for h in (0, 11, 13, 23, 24)], "h INT")
    got = df.select(
        "h", hour_gap_circular("h", F.lit(12)).alias("c"), hour_gap_forward("h", F.lit(12)).alias("f")
    ).collect()
    assert [(r.h, r.c, r.f) for r in got] == [(0, 12, 12), (11, 1, 23), (13, 1, 1), (23, 11, 11), (24, 12, 12)]


def test_hour_weights_null_for_missing_or_impossible_hours(spark):
    temps = spark.createDataFrame(
        [(1, D(2000, 1, 1), t, 1.0, "G") for t in ("12:00:00", "25:00:00", None, "x")],
        fx.temperature(spark).schema,
    )
    got = [(r.time, r.hour, r.weight) for r in hour_weights(temps, 12, 2.0).collect()]
    assert got[0] == ("12:00:00", 12, 1.0)
    assert all(h is None and w is None for _, h, w in got[1:])


def test_distance_between_two_stations_and_with_swapped_axes(spark):
    row = spark.range(1).select(
        great_circle_km(58.4274, 14.826, 59.3293, 18.0686).alias("km"),
        great_circle_km(58.4274, 14.826, 59.3293, 18.0686, swap_axes=True).alias("swapped"),
    ).first()
    assert row.km == pytest.approx(211.464429, abs=1e-6)
    assert row.swapped == pytest.approx(372.930608, abs=1e-6)


def _point(spark, spec, hours):
    coords = station_coordinates(fx.station_lines(spark))
    got = predict_hours(fx.temperature(spark), coords, 59.0, 16.0, D(2000, 7, 1), hours, spec)
    return {r.target_hour: r.prediction for r in got.collect()}


@pytest.mark.parametrize(
    "spec,midnight,noon",
    [
        (KernelSpec(), 16.193874, 19.035210),
        (KernelSpec(swap_axes=True), 16.239481, 19.102910),
        (KernelSpec(combine="product"), 9.900001, 24.998326),
        (KernelSpec(date_gap="leap_year", hour_gap="forward", swap_axes=True), 17.472980, 19.104247),
    ],
)
def test_forecast_values(spark, spec, midnight, noon):
    spec = KernelSpec(
        combine=spec.combine,
        h_distance=50.0,
        h_date=7.0,
        h_time=2.0,
        date_gap=spec.date_gap,
        hour_gap=spec.hour_gap,
        swap_axes=spec.swap_axes,
    )
    got = _point(spark, spec, [0, 24, 12])
    assert got[0] == pytest.approx(midnight, abs=1e-6)
    assert got[24] == pytest.approx(midnight, abs=1e-6)
    assert got[12] == pytest.approx(noon, abs=1e-6)


def test_target_without_history_gets_null(spark):
    coords = station_coordinates(fx.station_lines(spark))
    targets = spark.createDataFrame(
        [(1, 59.0, 16.0, D(1900, 1, 1), 12), (2, 59.0, 16.0, D(2000, 7, 1), 12)],
        "target_id BIGINT, target_lat DOUBLE, target_lon DOUBLE, target_date DATE, target_hour INT",
    )
    got = {r.target_id: r.prediction for r in predict(fx.temperature(spark), coords, targets).collect()}
    assert got[1] is None
    assert got[2] == pytest.approx(19.035210, abs=1e-6)


@pytest.mark.parametrize(
    "spec", [KernelSpec(), KernelSpec(combine="product", h_date=3.0), KernelSpec(combine="product", date_gap="elapsed", h_date=900.0)],
    ids=["sum", "product", "elapsed"],
)
def test_targets_on_several_dates_see_only_their_own_history(spark, spec):
    coords = station_coordinates(fx.station_lines(spark))
    temps = fx.temperature(spark)
    dates = [D(1950, 1, 1), D(2000, 7, 1), D(2014, 12, 31)]
    targets = spark.createDataFrame(
        [(i, 59.0, 16.0, d, 12) for i, d in enumerate(dates)],
        "target_id BIGINT, target_lat DOUBLE, target_lon DOUBLE, target_date DATE, target_hour INT",
    )
    together = {r.target_id: r.prediction for r in predict(temps, coords, targets, spec).collect()}
    for i, d in enumerate(dates):
        alone = predict_hours(temps, coords, 59.0, 16.0, d, [12], spec).first().prediction
        assert together[i] == pytest.approx(alone, rel=1e-12)


def test_far_stations_are_pruned_without_changing_the_forecast(spark):
    import math

    from stationkit import schemas
    from stationkit.functions.kernels import MONTH_START_OFFSETS

    # Made-up network: two nearby stations and one about 1,800 km north,
    # beyond the distance at which a 50 km weight underflows to zero.
    places = {1: (59.0, 16.0), 2: (59.3, 16.4), 3: (75.0, 16.0)}
    rows = [
        (1, D(2000, 6, 30), "12:00:00", 14.0, "G"),
        (2, D(2000, 6, 28), "09:00:00", 11.5, "G"),
        (3, D(2000, 6, 30), "12:00:00", -2.0, "G"),
        (3, D(1999, 7, 1), "13:00:00", 1.0, "G"),
    ]
    temps = spark.createDataFrame(rows, schemas.READINGS)
    coords = spark.createDataFrame(
        [(s, la, lo) for s, (la, lo) in places.items()], "station BIGINT, latitude DOUBLE, longitude DOUBLE"
    )
    for spec in (KernelSpec(), KernelSpec(combine="product", h_date=3.0)):
        got = predict_hours(temps, coords, 59.1, 16.1, D(2000, 7, 1), [12], spec).first().prediction

        def km(a, b):
            p1, p2 = math.radians(a[0]), math.radians(b[0])
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                (math.radians(b[1]) - math.radians(a[1])) / 2
            ) ** 2
            return 2 * 6367.0 * math.asin(math.sqrt(h))

        def day(d):
            return MONTH_START_OFFSETS[d.month - 1] + d.day

        num = den = 0.0
        for st, d, t, v, _ in rows:
            gd = abs(day(d) - day(D(2000, 7, 1)))
            gd = 366 - gd if gd > 183 else gd
            gh = abs(int(t[:2]) - 12)
            gh = min(gh, 24 - gh)
            a = math.exp(-((km(places[st], (59.1, 16.1)) / spec.h_distance) ** 2))
            b = math.exp(-((gd / spec.h_date) ** 2))
            c = math.exp(-((gh / spec.h_time) ** 2))
            w = a + b + c if spec.combine == "sum" else a * b * c
            num += w * v
            den += w
        assert got == pytest.approx(num / den, rel=1e-12)
