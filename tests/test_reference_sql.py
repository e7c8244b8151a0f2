"""Every job against its reference SQL, on the smallest tables and on the odd ones."""

from __future__ import annotations

import os

import pytest

from stationkit.plans import jobs
from stationkit.plans import reference_sql as sql
from stationkit.streaming import incremental
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (jobs.yearly_extremes_report, sql.YEARLY_EXTREMES_1950_2014),
    (jobs.yearly_extremes_all_years, sql.YEARLY_EXTREMES_ALL_YEARS),
    (jobs.yearly_coldest_stations_report, sql.YEARLY_COLDEST_READINGS),
    (jobs.yearly_warmest_stations_report, sql.YEARLY_WARMEST_READINGS),
    (jobs.monthly_warm_readings_report, sql.MONTHLY_WARM_READINGS_1950_2014),
    (jobs.monthly_warm_stations_report, sql.MONTHLY_WARM_STATIONS_1950_2014),
    (jobs.monthly_warm_counts_all_years, sql.MONTHLY_WARM_COUNTS_ALL_YEARS),
    (jobs.station_monthly_mean_report, sql.STATION_MONTHLY_MEAN_1960_2014),
    (jobs.station_screening_report, sql.STATION_SCREENING_25_30_100_200),
    (jobs.regional_monthly_precip_report, sql.REGION_MONTHLY_PRECIP_LINDMARK),
    (jobs.station_yearly_extremes, sql.STATION_YEARLY_EXTREMES),
    (jobs.station_daily_temperature_range, sql.STATION_DAILY_TEMPERATURE_RANGE),
    (jobs.monthly_warm_reading_share, sql.MONTHLY_WARM_READING_SHARE),
    (jobs.region_monthly_mean_temperature, sql.REGION_MONTHLY_MEAN_TEMPERATURE_LINDMARK),
    (jobs.regional_precip_all_regions, sql.REGION_MONTHLY_PRECIP_ALL_REGIONS),
    (jobs.region_yearly_precipitation, sql.REGION_YEARLY_PRECIP_LINDMARK),
    (jobs.station_top_wet_days, sql.STATION_TOP_3_WET_DAYS),
    (jobs.station_month_temperature_anomaly, sql.STATION_MONTH_TEMPERATURE_ANOMALY),
    (jobs.screening_band_sweep, sql.SCREENING_BAND_SWEEP),
    (jobs.station_distances, sql.STATION_DISTANCES_FROM_POINT),
    (jobs.station_distance_weights, sql.STATION_DISTANCE_WEIGHTS_FROM_POINT),
    (jobs.hour_weights_circular, sql.HOUR_WEIGHTS_CIRCULAR_12),
    (jobs.hour_weights_forward, sql.HOUR_WEIGHTS_FORWARD_12),
    (jobs.date_weights_circular, sql.DATE_WEIGHTS_CIRCULAR_2010_06_04),
    (jobs.date_weights_month31, sql.DATE_WEIGHTS_MONTH31_2013_07_04),
    (jobs.date_weights_leap_year, sql.DATE_WEIGHTS_LEAP_YEAR_2013_07_04),
    (jobs.date_weights_elapsed, sql.DATE_WEIGHTS_ELAPSED_1990_07_04),
    (jobs.nearest_stations, sql.NEAREST_5_STATIONS),
    (jobs.stations_within_radius, sql.STATIONS_WITHIN_100_KM),
    (jobs.parse_station_list_report, sql.PARSED_STATION_LIST),
    (jobs.load_temperature_files, sql.VALID_TEMPERATURE_FILE_LINES),
    (jobs.load_precipitation_files, sql.VALID_PRECIPITATION_FILE_LINES),
    (jobs.region_station_list, sql.REGION_STATION_LIST),
    (jobs.named_view_yearly_extremes, sql.YEARLY_EXTREMES_1950_2014),
    (jobs.readings_unknown_station, sql.READINGS_OF_UNKNOWN_STATIONS),
    (jobs.repeated_readings, sql.REPEATED_READINGS),
    (jobs.conflicting_readings, sql.CONFLICTING_READINGS),
    (jobs.station_conflicts, sql.STATION_LIST_CONFLICTS),
    (jobs.region_list_problems, sql.REGION_LIST_PROBLEMS),
    (jobs.station_reading_coverage, sql.STATION_READING_COVERAGE),
    (jobs.kernel_forecast_sum_report, sql.KERNEL_FORECAST_SUM_58_4274_14_826_2010_06_04),
    (jobs.kernel_forecast_product_report, sql.KERNEL_FORECAST_PRODUCT_59_3293_18_0686_2010_10_17),
    (jobs.kernel_forecast_month31_sampled_report, sql.KERNEL_FORECAST_MONTH31_SAMPLED_2013_07_04),
    (jobs.kernel_forecast_forward_sampled_report, sql.KERNEL_FORECAST_FORWARD_SAMPLED_2013_07_04),
    (jobs.kernel_forecast_targets_sum, sql.KERNEL_FORECAST_TARGETS_SUM),
    (jobs.kernel_forecast_targets_product, sql.KERNEL_FORECAST_TARGETS_PRODUCT),
    (jobs.kernel_forecast_grid, sql.KERNEL_FORECAST_GRID_2010_06_04_12H),
    (jobs.kernel_weight_profile_job, sql.KERNEL_WEIGHT_PROFILE_1990_07_04_22H),
    (jobs.reading_calendar_keys, sql.READING_CALENDAR_KEYS),
    (jobs.sample_temperature_readings, sql.SAMPLE_10_PERCENT_SEED_42),
    (jobs.station_peak_pairs, sql.STATION_PEAK_PAIRS),
    (jobs.yearly_wettest_days, sql.YEARLY_WETTEST_STATION_DAYS),
    (jobs.regional_monthly_precip_inner_join, sql.REGION_MONTHLY_PRECIP_LINDMARK_INNER_JOIN),
    (jobs.readings_with_coordinates, sql.READINGS_WITH_COORDINATES),
    (jobs.station_max_temperature, sql.STATION_MAX_TEMPERATURE),
    (jobs.station_daily_precipitation, sql.STATION_DAILY_PRECIPITATION),
    (jobs.station_max_daily_precipitation, sql.STATION_MAX_DAILY_PRECIPITATION),
    (jobs.station_total_precipitation, sql.STATION_TOTAL_PRECIPITATION),
    (jobs.station_monthly_precipitation, sql.STATION_MONTHLY_PRECIPITATION_1993_2016),
    (jobs.top_station_monthly_means, sql.TOP_1000_STATION_MONTHLY_MEANS),
    (jobs.neighbour_temperature_check, sql.NEIGHBOUR_TEMPERATURES_100_KM),
    (jobs.monthly_climate_maps, sql.MONTHLY_CLIMATE_MAPS_100_KM),
    (jobs.hourly_temperature_series, sql.HOURLY_TEMPERATURES_12_HOUR_GAPS),
    (jobs.dry_and_warm_spells, sql.LONGEST_DRY_AND_WARM_SPELLS),
    (jobs.station_seasonal_normals, sql.STATION_SEASONAL_NORMALS_7_DAYS),
    (jobs.region_warming_trend, sql.REGION_WARMING_TREND),
    (jobs.clean_reading_history, sql.CLEAN_READING_HISTORY),
    (jobs.climate_reports_from_files, sql.CLIMATE_REPORTS_WITH_DELIVERED_FILES),
    (incremental.streaming_monthly_warm_counts, sql.MONTHLY_WARM_COUNTS_ALL_YEARS),
    (incremental.streaming_yearly_extremes, sql.YEARLY_EXTREMES_ALL_YEARS),
    (incremental.streaming_station_daily_precipitation, sql.STATION_DAILY_PRECIPITATION),
    (incremental.streaming_reading_file_ingest, sql.VALID_READING_FILE_LINES),
    (incremental.streaming_regional_monthly_precip, sql.REGION_MONTHLY_PRECIP_LINDMARK),
    (incremental.streaming_station_monthly_mean, sql.STATION_MONTHLY_MEAN_ALL_YEARS),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, statement):
    con = duck_for(folder)
    expected = con.execute(statement).fetchall()
    names = [d[0] for d in con.description]
    result = job(spark, folder)
    assert result.columns == names
    assert_same_rows(result.collect(), expected)
