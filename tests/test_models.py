"""The temperature model and the return levels of rain."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stationkit import schemas
from stationkit.operators import extremes, model
from stationkit.sources.stations import station_coordinates
from stationkit.sources.tables import read_table

LAST = dt.date(2010, 6, 4)


def test_model_beats_monthly_means_and_can_be_read_again(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    temps = read_table(spark, folder, "temperature_readings")
    coords = station_coordinates(read_table(spark, folder, "station_lines"))
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "temperature")
    found = model.predictions_after(temps, coords, LAST, path).cache()
    readings = model.usable_readings(temps, coords)
    later = readings.where(F.col("date") > F.lit(LAST))
    assert found.count() == later.count() > 0 and found.where("prediction is null").count() == 0

    means = readings.where(F.col("date") <= F.lit(LAST)).groupBy(F.month("date").alias("m")).agg(F.avg("value").alias("p"))
    rmse = lambda df, p: df.select(F.sqrt(F.avg((F.col(p) - F.col("value")) ** 2))).first()[0]
    assert rmse(found, "prediction") < rmse(later.join(means, F.month("date") == F.col("m")), "p")

    again = PipelineModel.load(path).transform(later).agg(F.sum("prediction")).first()[0]
    assert again == pytest.approx(found.agg(F.sum("prediction")).first()[0])
    # Later values teach nothing.
    changed = temps.withColumn("value", F.when(F.col("date") > F.lit(LAST), F.col("value") + 50).otherwise(F.col("value")))
    other = model.predictions_after(changed, coords, LAST, path + "-changed").agg(F.sum("prediction")).first()[0]
    assert other == pytest.approx(again)


def test_few_points_give_the_fit_of_all_readings():
    # Made-up rows, in parts of different sizes, one of them empty and one with a single row.
    rng = np.random.default_rng(5)
    rows = pd.DataFrame(rng.normal(60, 9, (5000, 4)) @ rng.normal(0, 1, (4, 4)), columns=["a", "b", "c", "value"]).assign(w=1.0)
    parts = [rows[:1], rows[1:1], rows[1:3], rows[3:2000], rows[2000:]]
    (points,) = model._condensed(parts)
    assert len(points) == 8 and points["w"].sum() == pytest.approx(5000)
    x, few = rows.to_numpy()[:, :4], points.to_numpy()[:, :4]
    assert np.average(few, axis=0, weights=points["w"]) == pytest.approx(x.mean(axis=0))
    assert np.cov(few.T, aweights=points["w"], ddof=0) == pytest.approx(np.cov(x.T, ddof=0))


def test_no_history_no_model(spark):
    none = spark.createDataFrame([], schemas.READINGS)
    coords = spark.createDataFrame([(1, 58.0, 15.0)], "station long, latitude double, longitude double")
    with pytest.raises(ValueError):
        model.predictions_after(none, coords, LAST, "unused")


def _moments(x):
    x, n = np.sort(x), len(x)
    i = np.arange(n)
    b = [x.mean(), (x * i).mean() / (n - 1), (x * i * (i - 1)).mean() / ((n - 1) * (n - 2))]
    return b[0], 2 * b[1] - b[0], 6 * b[2] - 6 * b[1] + b[0]


@pytest.mark.parametrize("k", [-0.3, -1e-9, 0.0, 1e-5, 0.2, 1.5])
def test_levels_of_a_known_distribution(k):
    # Drawn evenly over all probabilities from a distribution with location 40 and scale 9.
    p = (np.arange(200_000) + 0.5) / 200_000
    quantile = lambda p: 40 + 9 * ((1 - (-np.log(p)) ** k) / k if k else -np.log(-np.log(p)))
    levels = extremes.extreme_value_levels(*_moments(quantile(p)), [2, 10, 50, 100])
    assert levels == pytest.approx([quantile(1 - 1 / n) for n in (2, 10, 50, 100)], rel=2e-3)
    assert levels == sorted(levels)


def test_levels_have_the_moments_of_their_sample():
    l1, l2, l3 = _moments(np.random.default_rng(3).gumbel(50, 12, 30))
    # Moments of the fitted distribution, added up over many of its quantiles.
    n = 1 << 17
    years = 1 / (1 - (np.arange(n) + 0.5) / n)
    found = _moments(np.array(extremes.extreme_value_levels(l1, l2, l3, list(years))))
    assert found == pytest.approx((l1, l2, l3), rel=5e-3, abs=5e-3)


def test_rain_levels_of_stations(spark):
    # Made-up yearly maxima: varied, all equal but one, and too few.
    rows = []
    for year in range(1990, 2005):
        day = dt.date(year, 7, 1)
        rows += [(1, day, "06:00:00", 20.0 + year * 7 % 31, "G"), (2, day, "06:00:00", 30.0 + (year == 2000), "G")]
        rows += [(3, day, "06:00:00", 10.0 + year % 3, "G")] * (year < 1999) + [(1, day + dt.timedelta(9), "06:00:00", 1.0, "G")]
    found = extremes.rain_return_levels(spark.createDataFrame(rows, schemas.READINGS)).collect()
    levels = {(r.station, r.return_years): r.level for r in found}
    assert set(levels) == {(s, y) for s in (1, 2) for y in (2, 10, 50, 100)} and {r.n_years for r in found} == {15}
    assert all(levels[2, y] is None for y in (2, 10, 50, 100))
    expected = extremes.extreme_value_levels(*_moments(np.array([20.0 + y * 7 % 31 for y in range(1990, 2005)])), [2, 10, 50, 100])
    assert [levels[1, y] for y in (2, 10, 50, 100)] == pytest.approx(expected)
