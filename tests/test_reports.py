"""Reports on the hand-made network, with expectations worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stationkit.operators import precipitation as P
from stationkit.operators import regions as R
from stationkit.operators import temperature as T
from stationkit.operators.common import order_report, top_rows
from tests import fixtures as fx


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_yearly_extremes_keep_both_year_bounds(spark):
    got = rows(T.yearly_extremes(fx.temperature(spark), (1950, 2014)))
    assert got == [(1950, -5.0, -5.0), (2000, 25.0, -3.0), (2014, 30.0, 30.0)]


def test_yearly_extremes_without_filter_keep_every_year(spark):
    got = rows(T.yearly_extremes(fx.temperature(spark), None))
    assert [r[0] for r in got] == [1949, 1950, 2000, 2014, 2015]


def test_yearly_maximum_keeps_repeats_and_ties(spark):
    got = rows(T.yearly_extreme_readings(fx.temperature(spark), "max", (2000, 2000)))
    assert got == [(2000, 25.0, 102170), (2000, 25.0, 102170)]


def test_warm_counts_include_ten_and_exclude_nine_point_nine(spark):
    temps = fx.temperature(spark)
    assert rows(T.monthly_warm_readings(temps)) == [(2000, 7, 3), (2014, 12, 1)]
    assert rows(T.monthly_warm_stations(temps)) == [(2000, 7, 1), (2014, 12, 1)]


def test_monthly_mean_is_a_mean_of_readings(spark):
    got = rows(T.station_monthly_mean(fx.temperature(spark)))
    assert got == [
        (2000, 2, 102170, -3.0),
        (2000, 7, 85250, 9.9),
        (2000, 7, 102170, 17.475),
        (2014, 12, 85250, 30.0),
    ]


def test_screening_uses_daily_totals_and_inclusive_edges(spark):
    got = rows(P.screen_stations(fx.temperature(spark), fx.precipitation(spark)))
    assert got == [(85250, 100.0, 30.0)]


def test_regional_mean_counts_zero_totals_not_silent_stations(spark):
    region = fx.region_stations(spark)
    got = rows(R.regional_monthly_precip(fx.precipitation(spark), region, "Testregion", (1993, 2016)))
    assert got == [(2000, 7, 95.0), (2000, 8, 20.0)]


def test_listing_a_station_twice_changes_nothing_in_the_semi_join(spark):
    twice = fx.region_stations(spark, fx.REGION_ROWS + [(85250, "Testregion", "BETA ")])
    precip = fx.precipitation(spark)
    semi = rows(R.regional_monthly_precip(precip, twice, "Testregion", (1993, 2016)))
    inner = rows(R.regional_monthly_precip_inner_join(precip, twice, "Testregion", (1993, 2016)))
    assert semi == [(2000, 7, 95.0), (2000, 8, 20.0)]
    assert inner == [(2000, 7, 190.0), (2000, 8, 40.0)]


def test_region_names_match_exactly(spark):
    region = fx.region_stations(spark)
    got = R.regional_monthly_precip(fx.precipitation(spark), region, "testregion", None)
    assert got.count() == 0


def test_wettest_day_takes_the_earliest_date_on_ties(spark):
    precip = spark.createDataFrame(
        [
            (1, dt.date(2001, 5, 2), "06:00:00", 5.0, "G"),
            (1, dt.date(2001, 5, 1), "06:00:00", 5.0, "G"),
            (1, dt.date(2001, 5, 3), "06:00:00", 1.0, None),
            (1, dt.date(2001, 5, 3), "07:00:00", None, None),
        ],
        fx.precipitation(spark).schema,
    )
    assert rows(P.station_max_daily_precip(precip)) == [(1, 5.0, dt.date(2001, 5, 1))]
    top = rows(P.station_top_wet_days(precip, 3))
    assert top == [
        (1, 1, dt.date(2001, 5, 1), 5.0),
        (1, 2, dt.date(2001, 5, 2), 5.0),
        (1, 3, dt.date(2001, 5, 3), 1.0),
    ]


def test_band_sweep_counts_every_band_pair(spark):
    sweep = P.screening_band_sweep(
        fx.temperature(spark),
        fx.precipitation(spark),
        [(25.0, 30.0), (30.0, 40.0)],
        [(100.0, 200.0)],
    )
    # 85250 peaks at 30.0 (in both bands); 102170 at 36.0 with a 150 mm day.
    assert rows(sweep) == [(25.0, 30.0, 100.0, 200.0, 1), (30.0, 40.0, 100.0, 200.0, 2)]


def test_order_report_sorts_with_tie_breakers(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, 2.0)], "k INT, v DOUBLE")
    assert [tuple(r) for r in order_report(df, ["v"], False).collect()] == [
        (2, 3.0),
        (1, 2.0),
        (3, 2.0),
    ]
    assert [tuple(r) for r in top_rows(df, ["v"], True, 2).collect()] == [(1, 2.0), (3, 2.0)]


@pytest.mark.parametrize("threshold", [5.0, 10.0, 20.0])
def test_warm_stations_never_exceed_warm_readings(spark, threshold):
    temps = fx.temperature(spark)
    readings = dict(((y, m), n) for y, m, n in rows(T.monthly_warm_readings(temps, threshold, None)))
    stations = dict(((y, m), n) for y, m, n in rows(T.monthly_warm_stations(temps, threshold, None)))
    assert readings.keys() == stations.keys()
    assert all(1 <= stations[k] <= readings[k] for k in readings)
