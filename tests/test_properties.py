"""Properties that must hold whatever the data: sampling, weights, ranges."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationkit.functions.kernels import date_gap_circular
from stationkit.operators.filters import sample_readings
from stationkit.operators.forecast import predict_hours
from stationkit.operators.weights import date_weights, distance_weights, hour_weights
from stationkit.sources.stations import station_coordinates
from stationkit.sources.tables import read_table
from tests import fixtures as fx


def test_sample_does_not_depend_on_partitioning(spark, small_dir):
    temps = read_table(spark, small_dir, "temperature_readings")
    a = sample_readings(temps).collect()
    b = sample_readings(temps.repartition(7, "date")).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    kept = {(r.station, r.date, r.time) for r in a}
    # Rows sharing a key are kept or dropped together.
    whole = temps.where(F.struct("station", "date", "time").isNotNull()).collect()
    for r in whole:
        if (r.station, r.date, r.time) in kept:
            assert any(x == r for x in a)


def test_sample_share_is_near_the_fraction(spark, data_root):
    temps = read_table(spark, f"{data_root}/sf0.1", "temperature_readings")
    keys = temps.select("station", "date", "time").distinct()
    n = keys.count()
    kept = sample_readings(keys).count()
    assert abs(kept / n - 0.1) <= 0.005


def test_weights_lie_between_zero_and_one(spark, small_dir):
    temps = read_table(spark, small_dir, "temperature_readings")
    coords = station_coordinates(read_table(spark, small_dir, "station_lines"))
    for df in (
        hour_weights(temps, 12, 2.0, "circular"),
        hour_weights(temps, 12, 2.0, "forward"),
        date_weights(temps, dt.date(2010, 6, 4), 7.0, "circular"),
        distance_weights(coords, 58.4274, 14.826, 50.0),
    ):
        bad = df.where((F.col("weight") < 0) | (F.col("weight") > 1)).count()
        assert bad == 0


def test_prediction_lies_within_history(spark):
    coords = station_coordinates(fx.station_lines(spark))
    temps = fx.temperature(spark)
    got = predict_hours(temps, coords, 59.0, 16.0, dt.date(2000, 7, 1), list(range(25))).collect()
    values = [v for _, d, _, v, _ in fx.TEMPERATURE_ROWS if d <= dt.date(2000, 7, 1)]
    assert all(min(values) <= r.prediction <= max(values) for r in got)


@settings(max_examples=25, deadline=None)
@given(
    a=st.dates(min_value=dt.date(1941, 1, 1), max_value=dt.date(2016, 12, 31)),
    b=st.dates(min_value=dt.date(1941, 1, 1), max_value=dt.date(2016, 12, 31)),
)
def test_seasonal_gap_is_symmetric_and_bounded(spark, a, b):
    row = spark.range(1).select(
        date_gap_circular(F.lit(a), F.lit(b)).alias("ab"),
        date_gap_circular(F.lit(b), F.lit(a)).alias("ba"),
    ).first()
    assert row.ab == row.ba
    assert 0 <= row.ab <= 183
