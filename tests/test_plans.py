"""Physical plans: pushdown, pruning, broadcasts and no Python in the tasks."""

from __future__ import annotations

import pytest

from stationkit.plans import jobs
from stationkit.operators import regions, temperature
from stationkit.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_range_reaches_the_parquet_scan(spark, small_dir):
    temps = read_table(spark, small_dir, "temperature_readings")
    p = plan(temperature.yearly_extremes(temps, (1950, 2014)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,1950-01-01)" in p
    assert "ReadSchema: struct<date:date,value:double>" in p


def test_tied_extremes_join_a_broadcast_of_yearly_extremes(spark, small_dir):
    temps = read_table(spark, small_dir, "temperature_readings")
    p = plan(temperature.yearly_extreme_readings(temps, "min"))
    assert "BroadcastHashJoin" in p
    assert "Window" not in p


def test_region_list_is_broadcast(spark, small_dir):
    precip = read_table(spark, small_dir, "precipitation_readings")
    region = read_table(spark, small_dir, "region_stations")
    p = plan(regions.regional_monthly_precip(precip, region, "Lindmark"))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


@pytest.mark.parametrize(
    "job",
    [
        jobs.kernel_forecast_targets_sum,
        jobs.kernel_forecast_targets_product,
        jobs.station_monthly_mean_report,
        jobs.load_temperature_files,
        jobs.nearest_stations,
    ],
)
def test_no_python_evaluation_in_jobs(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_forecast_reads_the_history_at_most_once(spark, small_dir):
    # The marginal totals are materialised from one scan; the final plan
    # reads them, not the readings.
    p = plan(jobs.kernel_forecast_targets_sum(spark, small_dir))
    assert p.count("temperature_readings.parquet") <= 1
    p = plan(jobs.kernel_forecast_targets_product(spark, small_dir))
    assert p.count("temperature_readings.parquet") <= 1
