"""Approximate statistics against exact brute-force answers and their bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stationkit.operators import approx
from stationkit.operators import temperature as T
from stationkit.operators.precipitation import station_daily_precip
from stationkit.sources.tables import read_table


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_station_estimates_within_bounds(spark, data_root):
    temps = read_table(spark, _folder(data_root), "temperature_readings")
    est = {(r.year, r.month): r.n_stations_est for r in approx.approx_monthly_warm_stations(temps).collect()}
    exact = {(r.year, r.month): r.n_stations for r in T.monthly_warm_stations(temps).collect()}
    assert est.keys() == exact.keys()
    close = 0
    for k, n in exact.items():
        e = est[k]
        if n <= 10:
            assert e == n, (k, n, e)
        assert abs(e - n) <= 0.15 * n, (k, n, e)
        close += abs(e - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def _rank_ok(values_df, est_df, keys, est_col, q, tol):
    """True when every estimate sits at a rank within tolerance of q * n."""
    joined = values_df.join(est_df, keys)
    ranks = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("v") < F.col(est_col)).cast("long")).alias("below"),
        F.sum((F.col("v") <= F.col(est_col)).cast("long")).alias("upto"),
        F.max((F.col("v") == F.col(est_col)).cast("int")).alias("present"),
    )
    target = F.col("n") * F.lit(q)
    slack = F.greatest(F.lit(1.0), F.col("n") * F.lit(tol))
    # Some rank r in [below + 1, upto] must lie within slack of q * n.
    bad = ranks.where(
        (F.col("present") != 1)
        | (F.col("below") + 1 > target + slack)
        | (F.col("upto") < target - slack)
    )
    return bad.count() == 0


def test_monthly_median_estimates_are_values_near_the_middle(spark, data_root):
    temps = read_table(spark, _folder(data_root), "temperature_readings")
    keys = ["year", "month", "station"]
    values = temps.where(F.col("value").isNotNull()).select(
        F.year("date").alias("year"), F.month("date").alias("month"), "station", F.col("value").alias("v")
    )
    est = approx.approx_station_monthly_median(temps)
    exact_n = values.groupBy(*keys).count()
    assert est.join(exact_n, keys).where(F.col("n_valid") != F.col("count")).count() == 0
    assert _rank_ok(values, est.select(*keys, "median_est"), keys, "median_est", 0.5, 0.01)


def test_daily_precipitation_quantiles_within_bounds(spark, data_root):
    precip = read_table(spark, _folder(data_root), "precipitation_readings")
    daily = station_daily_precip(precip).select("station", F.col("daily_precip").alias("v"))
    est = approx.approx_daily_precip_quantiles(precip)
    for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert _rank_ok(daily, est.select("station", col), ["station"], col, q, 0.01), col
    assert est.where((F.col("p50") > F.col("p90")) | (F.col("p90") > F.col("p99"))).count() == 0


def test_yearly_percentiles_within_bounds(spark, data_root):
    temps = read_table(spark, _folder(data_root), "temperature_readings")
    values = temps.where(F.col("value").isNotNull()).select(F.year("date").alias("year"), F.col("value").alias("v"))
    est = approx.approx_yearly_percentiles(temps)
    for col, q in (("p01", 0.01), ("p99", 0.99)):
        assert _rank_ok(values, est.select("year", col), ["year"], col, q, 0.005), col
