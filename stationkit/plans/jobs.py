"""Complete jobs: read a data folder, run the operators, return the result.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``temperature_readings.parquet``, ``station_lines.parquet``
and so on). Parameters are the module constants below. Jobs that produce a
report also write it as a new ``;``-separated text folder below the shared
folder named by ``spark.checkpoint.dir`` and return the rows as written.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.operators import (
    approx,
    backtest,
    climatology,
    evaluation,
    extremes,
    maps,
    model,
    neighbours,
    precipitation,
    quality,
    regions,
    series,
    temperature,
    weights,
    zones,
)
from stationkit.operators.common import order_report
from stationkit.operators.filters import sample_readings
from stationkit.operators.forecast import (
    MAP_LATS,
    MAP_LONS,
    PRODUCT_KERNEL,
    SUM_KERNEL,
    KernelSpec,
    forecast_grid,
    grid_targets,
    kernel_weight_profile,
    predict,
    predict_hours,
)
from stationkit.session import output_path
from stationkit.sources.reading_files import lines_of_kind, parse_reading_lines
from stationkit.sources.ingest import append_new_lines, delivered_readings_path, ingest_parsed, read_valid
from stationkit.sources.sinks import read_report, write_and_reload_report, write_report
from stationkit.sources.stations import (
    parse_station_list,
    station_coordinates,
    station_list_conflicts,
    unusable_station_lines,
)
from stationkit.sources.tables import read_table
from stationkit.sources.views import register_views

# Report parameters.
EXTREMES_YEARS = (1950, 2014)
WARM_THRESHOLD = 10.0
WARM_YEARS = (1950, 2014)
MEAN_YEARS = (1960, 2014)
TEMP_BAND = (25.0, 30.0)
PRECIP_BAND = (100.0, 200.0)
REGION = "Lindmark"
PRECIP_YEARS = (1993, 2016)
DRY_DAY_MM = 1.0
RETURN_YEARS = (2, 10, 50, 100)
TOP_MONTHS = 1000
TOP_WET_DAYS = 3
SWEEP_TEMP_BANDS = [(20.0, 25.0), (25.0, 30.0), (30.0, 35.0)]
SWEEP_PRECIP_BANDS = [(50.0, 100.0), (100.0, 200.0), (200.0, 400.0)]

# Forecast parameters: a point south-west of Stockholm and one in Stockholm
# (latitude, longitude), target dates and hours in output order.
POINT = (58.4274, 14.826)
STOCKHOLM = (59.3293, 18.0686)
RADIUS_KM = 100.0
NEAREST_K = 5
SUM_REPORT_DATE = dt.date(2010, 6, 4)
SUM_REPORT_HOURS = [24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]
PRODUCT_REPORT_DATE = dt.date(2010, 10, 17)
PRODUCT_REPORT_HOURS = [0, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]
MONTH31_REPORT_DATE = dt.date(2013, 7, 4)
MONTH31_REPORT_HOURS = [24, 22]
FORWARD_REPORT_DATE = dt.date(2013, 7, 4)
FORWARD_REPORT_HOURS = [0, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]
GRID_DATE = dt.date(2010, 6, 4)
GRID_HOUR = 12
PROFILE_DATE = dt.date(1990, 7, 4)
PROFILE_HOUR = 22
WEIGHT_HOUR = 12
CIRCULAR_DATE = dt.date(2010, 6, 4)
DRAFT_DATE = dt.date(2013, 7, 4)
ELAPSED_DATE = dt.date(1990, 7, 4)
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42

CLIMATE_ZONES = 6
NEIGHBOUR_KM = 100.0
LONGEST_GAP_HOURS = 12
BACKTEST_KERNELS = [SUM_KERNEL, KernelSpec(h_date=3.0)]

MONTH31_KERNEL = KernelSpec(date_gap="month31")
FORWARD_KERNEL = KernelSpec(date_gap="leap_year", hour_gap="forward")


def _temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperature_readings")


def _precip(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "precipitation_readings")


def _station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_lines")


def _coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_coordinates(_station_lines(spark, data_dir))


def _region_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_stations")


def _report(
    spark: SparkSession, name: str, df: DataFrame, by: list[str], ascending: list[bool] | bool
) -> DataFrame:
    """Writes ``df`` sorted as a new text report and returns the written rows."""
    ordered = order_report(df, by, ascending)
    if isinstance(ascending, bool):
        ascending = [ascending] * len(by)
    order = [F.col(c).asc() if a else F.col(c).desc() for c, a in zip(by, ascending)]
    order += [F.col(c).asc() for c in df.columns if c not in by]
    return write_and_reload_report(spark, ordered, output_path(spark, "reports", name), order)


# ---------------------------------------------------------------- reports


class ReadingTables(NamedTuple):
    """The tables that the climate reports are made from."""

    temperature: DataFrame
    precipitation: DataFrame
    region_stations: DataFrame


#: The climate reports: rows, columns to sort by, and whether ascending.
CLIMATE_REPORTS = {
    "yearly_extremes": (lambda t: temperature.yearly_extremes(t.temperature, EXTREMES_YEARS), ["max_temp"], False),
    "monthly_warm_readings": (
        lambda t: temperature.monthly_warm_readings(t.temperature, WARM_THRESHOLD, WARM_YEARS), ["n_readings"], False
    ),
    "monthly_warm_stations": (
        lambda t: temperature.monthly_warm_stations(t.temperature, WARM_THRESHOLD, WARM_YEARS), ["n_stations"], False
    ),
    "station_monthly_mean": (lambda t: temperature.station_monthly_mean(t.temperature, MEAN_YEARS), ["avg_temp"], False),
    "station_screening": (
        lambda t: precipitation.screen_stations(t.temperature, t.precipitation, TEMP_BAND, PRECIP_BAND),
        ["max_daily_precip"], False,
    ),
    "regional_monthly_precip": (
        lambda t: regions.regional_monthly_precip(t.precipitation, t.region_stations, REGION, PRECIP_YEARS),
        ["year", "month"], True,
    ),
}


def _reading_tables(spark: SparkSession, data_dir: str) -> ReadingTables:
    return ReadingTables(_temps(spark, data_dir), _precip(spark, data_dir), _region_stations(spark, data_dir))


def _climate_report(spark: SparkSession, name: str, tables: ReadingTables) -> DataFrame:
    rows, by, ascending = CLIMATE_REPORTS[name]
    return _report(spark, name, rows(tables), by, ascending)


def yearly_extremes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly highest and lowest temperature, 1950-2014, as a text report."""
    return _climate_report(spark, "yearly_extremes", _reading_tables(spark, data_dir))


def yearly_extremes_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly highest and lowest temperature of every year present."""
    df = temperature.yearly_extremes(_temps(spark, data_dir), None)
    return _report(spark, "yearly_extremes_all_years", df, ["max_temp"], False)


def yearly_coldest_stations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading equal to its year's minimum, ties and repeats kept."""
    df = temperature.yearly_extreme_readings(_temps(spark, data_dir), "min")
    return _report(spark, "yearly_coldest_stations", df, ["value"], True)


def yearly_warmest_stations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading equal to its year's maximum, ties and repeats kept."""
    df = temperature.yearly_extreme_readings(_temps(spark, data_dir), "max")
    return _report(spark, "yearly_warmest_stations", df, ["value"], True)


def monthly_warm_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings at or above 10 degrees per month of 1950-2014."""
    return _climate_report(spark, "monthly_warm_readings", _reading_tables(spark, data_dir))


def monthly_warm_stations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations with a reading at or above 10 degrees per month."""
    return _climate_report(spark, "monthly_warm_stations", _reading_tables(spark, data_dir))


def monthly_warm_counts_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm readings and warm stations per month, all years."""
    df = temperature.monthly_warm_counts(_temps(spark, data_dir), WARM_THRESHOLD, None)
    return order_report(df, ["n_readings"], True)


def station_monthly_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean temperature per station and month, 1960-2014."""
    return _climate_report(spark, "station_monthly_mean", _reading_tables(spark, data_dir))


def station_screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with peak temperature 25-30 and wettest day 100-200 mm."""
    return _climate_report(spark, "station_screening", _reading_tables(spark, data_dir))


def regional_monthly_precip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly precipitation over one region's stations, 1993-2016."""
    return _climate_report(spark, "regional_monthly_precip", _reading_tables(spark, data_dir))


def climate_reports_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads delivered files and makes all climate reports over old and new readings.

    New lines are added to the lasting readings tables first. Each report is then
    written as a new text folder over the stored readings and all delivered ones.
    Returns one row for every value in the reports, ``year``, ``month`` and
    ``station`` being 0 where a report has no such column.
    """
    path = delivered_readings_path(spark, data_dir)
    append_new_lines(spark, parse_reading_lines(read_table(spark, data_dir, "reading_lines")), path)
    stored = _reading_tables(spark, data_dir)
    delivered = lambda kind: read_valid(spark, path, kind).select(*stored.temperature.columns)
    tables = ReadingTables(
        stored.temperature.unionByName(delivered("temperature")),
        stored.precipitation.unionByName(delivered("precipitation")),
        stored.region_stations,
    )
    found = None
    for name in CLIMATE_REPORTS:
        report = _climate_report(spark, name, tables)
        measures = [c for c in report.columns if c not in {"year", "month", "station"}]
        key = lambda c, kind: (F.col(c) if c in report.columns else F.lit(0)).cast(kind).alias(c)
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures)))
        rows = report.select(
            F.lit(f"{name}_report").alias("report"), key("year", "int"), key("month", "int"), key("station", "long"), values.alias("x")
        ).select("report", "x.measure", "year", "month", "station", "x.value")
        found = rows if found is None else found.unionByName(rows)
    return found


def named_view_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the tables by name and runs the yearly extremes through SQL."""
    register_views(
        temperature_readings=_temps(spark, data_dir),
        precipitation_readings=_precip(spark, data_dir),
        station_lines=_station_lines(spark, data_dir),
        region_stations=_region_stations(spark, data_dir),
    )
    first, last = EXTREMES_YEARS
    return spark.sql(
        f"""
        SELECT year(date) AS year, max(value) AS max_temp, min(value) AS min_temp
        FROM temperature_readings
        WHERE date BETWEEN DATE'{first}-01-01' AND DATE'{last}-12-31' AND value IS NOT NULL
        GROUP BY year(date)
        ORDER BY max_temp DESC, year
        """
    )


# ---------------------------------------------------------------- temperature


def station_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature per station and year, with the count of valid readings."""
    return temperature.station_yearly_extremes(_temps(spark, data_dir))


def station_daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lowest, highest and plain mean temperature per station."""
    return temperature.station_daily_range(_temps(spark, data_dir))


def monthly_warm_reading_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's temperature readings at or above 10 degrees."""
    return temperature.monthly_warm_share(_temps(spark, data_dir), WARM_THRESHOLD)


def station_month_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-month against the station's normal for that calendar month."""
    return temperature.station_month_anomaly(_temps(spark, data_dir))


def station_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, valid readings, distinct days and date span per station and year."""
    return temperature.station_reading_coverage(_temps(spark, data_dir))


def reading_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature reading with year, month, day and hour derived."""
    return temperature.reading_calendar_keys(_temps(spark, data_dir))


def station_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time highest temperature per station."""
    return temperature.station_max_temp(_temps(spark, data_dir))


def top_station_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 warmest station-months of 1960-2014 by plain mean temperature."""
    return temperature.top_station_monthly_means(_temps(spark, data_dir), TOP_MONTHS, MEAN_YEARS)


def sample_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% sample of temperature readings (seed 42), kept by reading key."""
    return sample_readings(_temps(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


# ---------------------------------------------------------------- precipitation


def station_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precipitation total per station and day, with the number of readings summed."""
    return precipitation.station_daily_precip(_precip(spark, data_dir))


def station_max_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest daily precipitation total per station and the earliest date it fell."""
    return precipitation.station_max_daily_precip(_precip(spark, data_dir))


def station_total_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact all-time precipitation total per station."""
    return precipitation.station_total_precip(_precip(spark, data_dir))


def station_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precipitation total per station and month, 1993-2016."""
    return precipitation.station_monthly_precip(_precip(spark, data_dir), PRECIP_YEARS)


def station_top_wet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's three wettest days by daily total."""
    return precipitation.station_top_wet_days(_precip(spark, data_dir), TOP_WET_DAYS)


def yearly_wettest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's wettest station-days by daily precipitation total, ties kept."""
    return precipitation.yearly_wettest_days(_precip(spark, data_dir))


def station_peak_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's all-time highest temperature beside its wettest daily total."""
    return precipitation.station_peak_pairs(_temps(spark, data_dir), _precip(spark, data_dir))


def screening_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stations pass the peak screening for each pair of bands."""
    return precipitation.screening_band_sweep(
        _temps(spark, data_dir), _precip(spark, data_dir), SWEEP_TEMP_BANDS, SWEEP_PRECIP_BANDS
    )


def dry_and_warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's longest dry and longest warm spell of every year."""
    return extremes.longest_spells(_temps(spark, data_dir), _precip(spark, data_dir), DRY_DAY_MM, WARM_THRESHOLD)


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wettest day that each station must expect in 2, 10, 50 and 100 years."""
    return extremes.rain_return_levels(_precip(spark, data_dir), RETURN_YEARS)


# ---------------------------------------------------------------- regions


def region_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations listed under each region, with how often each is listed."""
    return regions.region_station_list(_region_stations(spark, data_dir))


def region_monthly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly temperature over one region's stations, each station weighted equally."""
    return regions.region_monthly_mean_temperature(
        _temps(spark, data_dir), _region_stations(spark, data_dir), REGION
    )


def regional_precip_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly precipitation over each region's stations, every region at once."""
    return regions.regional_precip_all_regions(
        _precip(spark, data_dir), _region_stations(spark, data_dir), PRECIP_YEARS
    )


def region_yearly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly precipitation total over one region's stations."""
    return regions.region_yearly_precip(
        _precip(spark, data_dir), _region_stations(spark, data_dir), REGION, PRECIP_YEARS
    )


def regional_monthly_precip_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional monthly precipitation through an inner join: a station listed twice weighs twice."""
    return regions.regional_monthly_precip_inner_join(
        _precip(spark, data_dir), _region_stations(spark, data_dir), REGION, PRECIP_YEARS
    )


# ---------------------------------------------------------------- stations and quality


def parse_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids, names and coordinates from the raw station file (earliest usable line wins)."""
    return parse_station_list(_station_lines(spark, data_dir))


def parse_station_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the station file and reports its unusable lines.

    The unusable lines, with line number and reason, are written as a new
    text report; the parsed stations are returned.
    """
    lines = _station_lines(spark, data_dir)
    problems = order_report(unusable_station_lines(lines), ["line_no"], True)
    write_report(problems, output_path(spark, "reports", "unusable_station_lines"))
    return parse_station_list(lines)


def station_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids on two or more usable lines of the station file."""
    return station_list_conflicts(_station_lines(spark, data_dir))


def readings_unknown_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of stations missing from the station list, per table and station."""
    return quality.readings_unknown_station(
        _temps(spark, data_dir), _precip(spark, data_dir), parse_stations(spark, data_dir)
    )


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored more than once, with their number of copies."""
    return quality.repeated_readings(_temps(spark, data_dir), _precip(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, date and time keys that carry two or more different values."""
    return quality.conflicting_readings(_temps(spark, data_dir), _precip(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's temperature beside what stations within 100 km measured at the same time."""
    return neighbours.neighbour_check(_temps(spark, data_dir), _coords(spark, data_dir), NEIGHBOUR_KM)


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's temperature at full hours, with gaps of up to 12 hours filled."""
    return series.hourly_series(_temps(spark, data_dir), LONGEST_GAP_HOURS)


def homogenised_monthly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperatures without the shifts that moves and new sensors left."""
    return series.homogenised_months(_temps(spark, data_dir), _coords(spark, data_dir), NEIGHBOUR_KM)


def monthly_climate_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and precipitation of every past month on the forecast map's grid."""
    points = grid_targets(spark, MAP_LATS, MAP_LONS, GRID_DATE, GRID_HOUR).select(
        F.round("target_lat", 6).alias("lat"), F.round("target_lon", 6).alias("lon")
    )
    return maps.monthly_maps(_temps(spark, data_dir), _precip(spark, data_dir), _coords(spark, data_dir), points, NEIGHBOUR_KM)


def station_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations in six climate zones by the course of their temperature through the year."""
    return zones.climate_zones(_temps(spark, data_dir), CLIMATE_ZONES)


def region_list_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region list entries that are repeated, unknown or shared between regions."""
    return quality.region_list_problems(
        _region_stations(spark, data_dir), parse_stations(spark, data_dir)
    )


def load_reading_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Adds one kind's delivered files to its lasting readings table and returns the table.

    Invalid lines go to a quarantine table beside it, with their reason. Lines
    that an earlier load already added are not added again.
    """
    lines = lines_of_kind(read_table(spark, data_dir, "reading_lines"), kind)
    return ingest_parsed(spark, parse_reading_lines(lines), kind, delivered_readings_path(spark, data_dir))


def load_temperature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from delivered temperature files; bad lines are quarantined."""
    return load_reading_files(spark, data_dir, "temperature")


def load_precipitation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from delivered precipitation files; bad lines are quarantined."""
    return load_reading_files(spark, data_dir, "precipitation")


# ---------------------------------------------------------------- distances and weights


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from every station to the forecast point."""
    return weights.station_distances(_coords(spark, data_dir), *POINT)


def station_distance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian distance weight of every station for the forecast point (h = 50 km)."""
    return weights.distance_weights(_coords(spark, data_dir), *POINT, SUM_KERNEL.h_distance)


def hour_weights_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-distance weight of every temperature reading for hour 12."""
    return weights.hour_weights(_temps(spark, data_dir), WEIGHT_HOUR, SUM_KERNEL.h_time, "circular")


def hour_weights_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided hour weight of every temperature reading, counting forward from hour 12."""
    return weights.hour_weights(_temps(spark, data_dir), WEIGHT_HOUR, SUM_KERNEL.h_time, "forward")


def date_weights_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal day-gap weight of every temperature reading for 4 June, year ignored."""
    return weights.date_weights(_temps(spark, data_dir), CIRCULAR_DATE, SUM_KERNEL.h_date, "circular")


def date_weights_month31(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal weight on 31 * month + day, no wrap at New Year, for 4 July."""
    return weights.date_weights(_temps(spark, data_dir), DRAFT_DATE, SUM_KERNEL.h_date, "month31")


def date_weights_leap_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal weight with both dates placed in the year 2000, for 4 July."""
    return weights.date_weights(_temps(spark, data_dir), DRAFT_DATE, SUM_KERNEL.h_date, "leap_year")


def date_weights_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency weight by real elapsed days to 4 July 1990."""
    return weights.date_weights(_temps(spark, data_dir), ELAPSED_DATE, SUM_KERNEL.h_date, "elapsed")


def readings_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings of known stations with their coordinates attached."""
    return weights.readings_with_coordinates(_temps(spark, data_dir), _coords(spark, data_dir))


def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations within 100 km of the forecast point, with their reading counts."""
    return weights.stations_within_radius(
        _coords(spark, data_dir), _temps(spark, data_dir), *POINT, RADIUS_KM
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stations nearest to each prediction target."""
    targets = read_table(spark, data_dir, "prediction_targets")
    return weights.nearest_stations(_coords(spark, data_dir), targets, NEAREST_K)


# ---------------------------------------------------------------- forecasts


def _forecast_report(
    spark: SparkSession,
    data_dir: str,
    name: str,
    point: tuple[float, float],
    date: dt.date,
    hours: list[int],
    spec: KernelSpec,
    sample_fraction: float | None = None,
) -> DataFrame:
    preds = predict_hours(
        _temps(spark, data_dir),
        _coords(spark, data_dir),
        point[0],
        point[1],
        date,
        hours,
        spec,
        sample_fraction=sample_fraction,
        seed=SAMPLE_SEED,
    )
    # The result is a handful of rows sorted by their position in the hour
    # list; a sorted write keeps that order in the part files.
    path = output_path(spark, "reports", name)
    write_report(preds, path)
    return read_report(spark, path, preds.schema)


def kernel_forecast_sum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum-kernel forecast through one day at one place, written as a text report."""
    return _forecast_report(
        spark, data_dir, "kernel_forecast_sum", POINT, SUM_REPORT_DATE, SUM_REPORT_HOURS, SUM_KERNEL
    )


def kernel_forecast_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-kernel forecast through one day in Stockholm, written as a text report."""
    return _forecast_report(
        spark,
        data_dir,
        "kernel_forecast_product",
        STOCKHOLM,
        PRODUCT_REPORT_DATE,
        PRODUCT_REPORT_HOURS,
        PRODUCT_KERNEL,
    )


def kernel_forecast_month31_sampled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum-kernel forecast on a 10% sample with the month-times-31 seasonal gap."""
    return _forecast_report(
        spark,
        data_dir,
        "kernel_forecast_month31_sampled",
        POINT,
        MONTH31_REPORT_DATE,
        MONTH31_REPORT_HOURS,
        MONTH31_KERNEL,
        SAMPLE_FRACTION,
    )


def kernel_forecast_forward_sampled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum-kernel forecast on a 10% sample with leap-year day gaps and forward hour gaps."""
    return _forecast_report(
        spark,
        data_dir,
        "kernel_forecast_forward_sampled",
        POINT,
        FORWARD_REPORT_DATE,
        FORWARD_REPORT_HOURS,
        FORWARD_KERNEL,
        SAMPLE_FRACTION,
    )


def kernel_forecast_targets_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum-kernel prediction for every row of the targets table, in one pass."""
    targets = read_table(spark, data_dir, "prediction_targets")
    return predict(_temps(spark, data_dir), _coords(spark, data_dir), targets, SUM_KERNEL)


def kernel_forecast_targets_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-kernel prediction for every row of the targets table."""
    targets = read_table(spark, data_dir, "prediction_targets")
    return predict(_temps(spark, data_dir), _coords(spark, data_dir), targets, PRODUCT_KERNEL)


def kernel_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum-kernel map of predicted temperature over a latitude-longitude grid."""
    return forecast_grid(_temps(spark, data_dir), _coords(spark, data_dir), GRID_DATE, GRID_HOUR)


def kernel_weight_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean kernel weight per distance, hour and day gap from one target."""
    return kernel_weight_profile(
        _temps(spark, data_dir), _coords(spark, data_dir), *POINT, PROFILE_DATE, PROFILE_HOUR
    )


def kernel_bandwidth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bandwidth triples ranked by leave-one-station-out forecast error."""
    return evaluation.bandwidth_selection(_temps(spark, data_dir), _coords(spark, data_dir))


def kernel_forecast_station_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error at each station of one region, with its own readings withheld."""
    holdout = regions.region_members(_region_stations(spark, data_dir), REGION)
    return evaluation.station_holdout_errors(
        _temps(spark, data_dir), _coords(spark, data_dir), holdout
    )


def kernel_forecast_leave_out_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per station when every reading is forecast from earlier days only."""
    return backtest.backtest_errors(_temps(spark, data_dir), _coords(spark, data_dir), BACKTEST_KERNELS)


def temperature_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and stores a temperature model, and predicts every later reading with it."""
    path = output_path(spark, "models", "temperature")
    return model.predictions_after(_temps(spark, data_dir), _coords(spark, data_dir), SUM_REPORT_DATE, path)


# ---------------------------------------------------------------- approximate statistics


def approx_monthly_warm_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct warm stations per month (HyperLogLog sketch)."""
    return approx.approx_monthly_warm_stations(_temps(spark, data_dir), WARM_THRESHOLD, WARM_YEARS)


def approx_station_monthly_median_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median temperature per station and month."""
    return approx.approx_station_monthly_median(_temps(spark, data_dir))


def approx_daily_precip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each station's daily totals."""
    return approx.approx_daily_precip_quantiles(_precip(spark, data_dir))


def approx_yearly_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st and 99th percentile temperature of each year."""
    return approx.approx_yearly_percentiles(_temps(spark, data_dir))



def station_seasonal_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's normal temperature on every calendar day, smoothed over a week."""
    return climatology.seasonal_normals(_temps(spark, data_dir))


def region_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each region has warmed or cooled, in degrees per decade."""
    return climatology.warming_trends(_temps(spark, data_dir), _region_stations(spark, data_dir))


def clean_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement of both kinds once, as a new table.

    Incomplete and contradictory rows go to a ``quarantine`` table beside it,
    with their reason.
    """
    temps, precip = _temps(spark, data_dir), _precip(spark, data_dir)
    folder = output_path(spark, "tables", "clean-readings")
    found = climatology.measurements(temps, precip)
    found.write.partitionBy("conflicting").parquet(f"{folder}/measurements")
    stored = spark.read.schema(found.schema).parquet(f"{folder}/measurements")
    rejected = climatology.rejected_readings(climatology.all_readings(temps, precip), stored.where("conflicting"))
    rejected.write.parquet(f"{folder}/quarantine")
    return stored.where("not conflicting").drop("conflicting", "variants")
