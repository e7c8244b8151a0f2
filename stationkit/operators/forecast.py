"""Kernel regression of temperature (Nadaraya-Watson).

A prediction for a target place, date and hour is ``sum(w * value) / sum(w)``
over the history: every temperature reading dated on or before the target
date (the whole target day included, so this is not a leak-free forecast)
with a value, a time of day and a station with known coordinates. The weight
of a reading combines three Gaussian weights ``exp(-(gap / h)^2)``: distance
from its station to the place, seasonal day gap and hour gap.

How it scales
-------------
The history is the large table and the targets are a small list. Pairing
every reading with every target would multiply the readings by the number of
targets, so the readings are instead reduced once to small aggregates whose
size depends on the network, not on the history length:

* The distinct target dates are numbered and cut the history into *bands*. A
  reading belongs to the earliest target date on or after its own date.
* Totals are carried forward from band to band, so that each target date has
  one total per key over everything it may see, and is joined by its number.
* Sum kernel (``a + b + c``): ``sum(w * v)`` splits exactly into
  ``sum_s a(s) V_s + sum_n b(n) V_n + sum_h c(h) V_h``. One scan with
  grouping sets yields totals by station, by seasonal day and by hour (at
  most stations + 366 + 25 rows per band).
* Product kernel (``a * b * c``): the weight does not split, so readings are
  reduced to cells keyed by station, seasonal day and hour. Each target date
  first sums the cells of its own season, then the distinct target *sites*
  (place and date) weight the stations, and the hour weight is applied last
  to at most 25 per-hour totals of each site.

Only these aggregates meet the (size-checked, broadcast) targets, and the
final sums are per-target aggregates.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationkit.functions.calendar import has_clock_hour
from stationkit.functions.geo import EARTH_RADIUS_KM, great_circle_km
from stationkit.functions.kernels import date_gap, gaussian, hour_gap
from stationkit.operators.common import broadcast_if_small
from stationkit.operators.filters import sample_readings
from stationkit.session import shared_dir

TARGET_COLUMNS = ["target_id", "target_lat", "target_lon", "target_date", "target_hour"]


@dataclass(frozen=True)
class KernelSpec:
    """How readings are weighted against a target.

    ``combine`` is ``sum`` or ``product``; ``date_gap`` one of ``circular``,
    ``month31``, ``leap_year``, ``elapsed``; ``hour_gap`` ``circular`` or
    ``forward``. ``swap_axes`` reads latitudes as longitudes (and back) in
    the distance, reproducing forecasts that swapped the two.
    """

    combine: str = "sum"
    h_distance: float = 50.0
    h_date: float = 7.0
    h_time: float = 2.0
    date_gap: str = "circular"
    hour_gap: str = "circular"
    swap_axes: bool = False


SUM_KERNEL = KernelSpec()
PRODUCT_KERNEL = KernelSpec(combine="product", h_date=3.0)


def kernel_history(temps: DataFrame, coords: DataFrame) -> DataFrame:
    """Readings usable as history: value, time with an hour 0-24, known station.

    Returns ``station, date, time, hour, value``; the station list is
    broadcast into a semi-join after a size check.
    """
    known = broadcast_if_small(coords.select("station"))
    # The filter tests the raw time string, so the hour below is derived once
    # per row instead of being inlined into the filter as well.
    return (
        temps.where(F.col("value").isNotNull() & has_clock_hour("time"))
        .select(
            "station", "date", "time", F.substring("time", 1, 2).cast("int").alias("hour"), "value"
        )
        .join(known, "station", "left_semi")
    )


def target_bands(targets: DataFrame) -> DataFrame:
    """``band, band_date, prev_date``: distinct target dates, numbered from 1, and the one before each.

    Ordering the distinct target dates runs over the small target list only.
    """
    w = Window.orderBy("band_date")
    dates = targets.select(F.col("target_date").alias("band_date")).where("band_date is not null").distinct()
    return dates.select(F.row_number().over(w).alias("band"), "band_date", F.lag("band_date").over(w).alias("prev_date"))


def assign_bands(history: DataFrame, bands: DataFrame) -> DataFrame:
    """Adds ``band``, the number of the earliest target date on or after each reading.

    Readings after the last target date are dropped. The lookup is an
    equi-join on ``date`` against a calendar of the days between the first
    and last target dates (bounded by that span, broadcast after a size
    check); earlier readings fall into the first band by comparison with a
    scalar subquery.
    """
    first = bands.select(F.min("band_date")).scalar()
    last = bands.select(F.max("band_date")).scalar()
    calendar = bands.where(F.col("prev_date").isNotNull()).select(
        F.explode(F.sequence(F.date_add("prev_date", 1), F.col("band_date"))).alias("date"),
        F.col("band").alias("_band"),
    )
    joined = history.where(F.col("date") <= last).join(
        broadcast_if_small(calendar), "date", "left"
    )
    band = F.when(F.col("date") <= first, 1).otherwise(F.col("_band"))
    return joined.withColumn("band", band).drop("_band").where("band is not null")


def carried_forward(totals: DataFrame, keys: list[str], bands: DataFrame) -> DataFrame:
    """``totals`` (``band, sum_v, n`` and ``keys``) summed over all bands so far.

    Each row holds for the target dates numbered ``band`` to ``last_band``,
    until the next band that adds to its key. So a target date finds one row
    per key, however many dates come before it.
    """
    order = Window.partitionBy(*keys).orderBy("band")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.lead("band").over(order) - 1, bands.select(F.max("band")).scalar())
    return totals.select(
        *keys, "band", last.alias("last_band"), F.sum("sum_v").over(so_far).alias("sum_v"), F.sum("n").over(so_far).alias("n")
    )


def _season_key(spec: KernelSpec) -> tuple[list[Column], list[str]]:
    """Columns the date gap depends on (month and day, or the date) and their names."""
    if spec.date_gap == "elapsed":
        return [F.col("date").alias("k_date")], ["k_date"]
    return (
        [F.month("date").alias("k_month"), F.dayofmonth("date").alias("k_day")],
        ["k_month", "k_day"],
    )


def _season_date(spec: KernelSpec) -> Column:
    """A date with the season key's month and day (year 2000 has 29 February)."""
    if spec.date_gap == "elapsed":
        return F.col("k_date")
    return F.make_date(F.lit(2000), F.col("k_month"), F.col("k_day"))


def _season_gap(spec: KernelSpec, target_date: Column) -> Column:
    if spec.date_gap == "elapsed":
        return date_gap("elapsed", F.col("k_date"), target_date)
    # The gaps other than elapsed depend on month and day only; placing the
    # target's month-day in 2000 keeps 29 February valid.
    tgt = F.make_date(F.lit(2000), F.month(target_date), F.dayofmonth(target_date))
    return date_gap(spec.date_gap, _season_date(spec), tgt)


def _numbered(targets: DataFrame, bands: DataFrame) -> DataFrame:
    """``targets`` with the number ``band`` of their date, broadcast if small."""
    numbers = bands.select("band", F.col("band_date").alias("target_date"))
    return broadcast_if_small(targets.join(broadcast_if_small(numbers), "target_date"))


# exp(-x^2) is exactly 0.0 in double precision once x exceeds about 27.297,
# so a station farther than this many distance bandwidths from a target
# contributes exactly nothing.
ZERO_WEIGHT_BANDWIDTHS = 27.3
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _dates_by_season(bands: DataFrame, spec: KernelSpec) -> DataFrame:
    """Each target date once for every season key with a weight above 0.

    ``season_weight`` is ``exp(-season_exponent)``, lifted by half of ``WEIGHT_LIFT``.
    """
    reach = int(ZERO_WEIGHT_BANDWIDTHS * spec.h_date)
    if spec.date_gap == "elapsed":
        days = F.sequence(F.date_sub("band_date", reach), F.col("band_date"))
    else:
        days = F.sequence(F.lit(dt.date(2000, 1, 1)), F.lit(dt.date(2000, 12, 31)))
    season, names = _season_key(spec)
    gap = _season_gap(spec, F.col("band_date"))
    keyed = bands.select(F.col("band").alias("date_band"), "band_date", F.explode(days).alias("date"))
    keyed = keyed.select("date_band", "band_date", *season).withColumn("gap", gap)
    exponent = F.pow(F.col("gap") / spec.h_date, 2)
    return keyed.where(F.col("gap") <= reach).select(
        "date_band", *names, exponent.alias("season_exponent"), _lifted(exponent).alias("season_weight")
    )


# Far from any data, weights come close to the smallest double and lose their
# digits. The season and the distance weight of the product kernel are therefore
# each multiplied by exp(WEIGHT_LIFT / 2), which cancels in the end: every product
# that is not zero as a double is then a normal number, and sums stay finite.
WEIGHT_LIFT = 600.0


def _lifted(exponent: Column) -> Column:
    return F.exp(F.lit(WEIGHT_LIFT / 2) - exponent)


def _near_pairs(rows: DataFrame, targets: DataFrame, spec: KernelSpec) -> DataFrame:
    """Pairs of station rows and targets that can carry a non-zero distance weight.

    An equi-join on the target date's number and on latitude bands as wide as the
    distance beyond which the weight underflows to exactly 0: a latitude
    difference is a lower bound on the great-circle distance, so stations
    two or more bands away are exactly weightless and are never paired.
    With ``swap_axes`` the distance reads longitudes as latitudes, and the
    bands follow.
    """
    band_deg = ZERO_WEIGHT_BANDWIDTHS * spec.h_distance / KM_PER_DEGREE
    station_axis, target_axis = ("longitude", "target_lon") if spec.swap_axes else ("latitude", "target_lat")
    banded_rows = rows.withColumn("lat_band", F.floor(F.col(station_axis) / F.lit(band_deg)))
    centre = F.floor(F.col(target_axis) / F.lit(band_deg))
    near = targets.select("*", F.explode(F.sequence(centre - 1, centre + 1)).alias("lat_band"))
    return banded_rows.join(near, ["band", "lat_band"])


def _distance_weight(spec: KernelSpec) -> Column:
    km = great_circle_km(
        "latitude", "longitude", "target_lat", "target_lon", swap_axes=spec.swap_axes
    )
    return gaussian(km, spec.h_distance)


def _sum_kernel_parts(history: DataFrame, spec: KernelSpec) -> DataFrame:
    """Per-band marginal totals by station, by season key and by hour.

    One scan; Spark expands each row into the three grouping sets before the
    partial aggregation, so only the small totals are shuffled.
    """
    season, season_names = _season_key(spec)
    keyed = history.select("band", "station", *season, "hour", "value")
    sets = [["band", "station"], ["band", *season_names], ["band", "hour"]]
    # Plain double sums: they are multiplied by floating-point weights next,
    # so exact decimal totals would buy nothing here.
    return keyed.groupingSets(sets, "band", "station", *season_names, "hour").agg(
        F.sum("value").alias("sum_v"),
        F.count(F.lit(1)).alias("n"),
    )


def predict(
    temps: DataFrame,
    coords: DataFrame,
    targets: DataFrame,
    spec: KernelSpec = SUM_KERNEL,
    *,
    sample_fraction: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """``target_id, prediction`` for every row of ``targets``.

    ``targets`` has ``target_id, target_lat, target_lon, target_date,
    target_hour``. ``coords`` has ``station, latitude, longitude``. With
    ``sample_fraction`` the history is first reduced to a repeatable sample
    (see ``sample_readings``), before any weighting. A target with no
    history, or whose weights sum to exactly zero, gets a null prediction.
    """
    if spec.combine not in ("sum", "product"):
        raise ValueError("combine must be 'sum' or 'product'")
    shared_dir(temps.sparkSession)  # checkpoint() below needs the shared folder
    if sample_fraction is not None:
        temps = sample_readings(temps, sample_fraction, seed)
    history = kernel_history(temps, coords)
    bands = target_bands(targets)
    banded = assign_bands(history, bands)
    stations = broadcast_if_small(coords.select("station", "latitude", "longitude"))
    hour_w = gaussian(hour_gap(spec.hour_gap, F.col("hour"), F.col("target_hour")), spec.h_time)
    date_w = gaussian(_season_gap(spec, F.col("target_date")), spec.h_date)

    if spec.combine == "sum":
        # The marginal totals are small (stations + 391 rows per band);
        # materialised once, they feed the distance part and the season and
        # hour parts without scanning the readings again.
        season_names = _season_key(spec)[1]
        keys = ["station", *season_names, "hour"]
        totals = carried_forward(_sum_kernel_parts(banded, spec), keys, bands).checkpoint()
        parts = totals.select(*keys, "sum_v", "n", F.explode(F.sequence("band", "last_band")).alias("band"))
        dated = _numbered(targets.select(*TARGET_COLUMNS), bands)
        by_station = _near_pairs(
            parts.where(F.col("station").isNotNull()).join(stations, "station"), dated, spec
        ).select("target_id", _distance_weight(spec).alias("w"), "sum_v", "n")
        w = F.when(F.col(season_names[0]).isNotNull(), date_w).otherwise(hour_w)
        others = (
            parts.where(F.col("station").isNull())
            .join(dated, "band")
            .select("target_id", w.alias("w"), "sum_v", "n")
        )
        terms = by_station.unionByName(others)
    else:
        return _predict_product(banded, stations, targets, bands, spec, hour_w)

    sums = terms.groupBy("target_id").agg(
        F.sum(F.col("w") * F.col("sum_v")).alias("num"),
        F.sum(F.col("w") * F.col("n")).alias("den"),
    )
    prediction = F.when(F.col("den") != 0, F.col("num") / F.col("den"))
    return (
        targets.select("target_id")
        .join(sums, "target_id", "left")
        .select("target_id", prediction.alias("prediction"))
    )


def _predict_product(
    banded: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    bands: DataFrame,
    spec: KernelSpec,
    hour_w: Column,
) -> DataFrame:
    """Product kernel, factored by date and by site.

    The season weight depends on the target date only, so each date sums its
    cells once to totals by station and hour. Targets sharing a place and date
    (a *site*) differ only in the hour weight, so ``sum(a * b * c * v)`` is
    computed as ``sum_h c(h) U_h`` with ``U_h`` the weighted totals of the
    stations at hour ``h``.
    """
    season, season_names = _season_key(spec)
    dates = broadcast_if_small(_dates_by_season(bands, spec))
    in_season = broadcast_if_small(dates.select(*season_names).distinct())
    cells = (
        banded.select("band", "station", *season, "hour", "value")
        .join(in_season, season_names, "left_semi")
        .groupBy("band", "station", *season_names, "hour")
        .agg(F.sum("value").alias("sum_v"), F.count(F.lit(1)).alias("n"))
    )
    by_date = (
        carried_forward(cells, ["station", *season_names, "hour"], bands)
        .join(dates, season_names)
        .where(F.col("date_band").between(F.col("band"), F.col("last_band")))
        .groupBy(F.col("date_band").alias("band"), "station", "hour")
        .agg(
            F.sum(F.col("season_weight") * F.col("sum_v")).alias("sum_v"),
            F.sum(F.col("season_weight") * F.col("n")).alias("n"),
            F.min("season_exponent").alias("season_exponent"),
        )
    )
    site_cols = ["target_lat", "target_lon", "target_date"]
    sites = _numbered(targets.select(*site_cols).distinct(), bands)
    km = great_circle_km("latitude", "longitude", "target_lat", "target_lon", swap_axes=spec.swap_axes)
    per_hour = (
        _near_pairs(by_date.join(stations, "station"), sites, spec)
        .select(*site_cols, "hour", "sum_v", "n", "season_exponent", F.pow(km / spec.h_distance, 2).alias("exponent"))
        .groupBy(*site_cols, "hour")
        .agg(
            F.sum(_lifted(F.col("exponent")) * F.col("sum_v")).alias("u_v"),
            F.sum(_lifted(F.col("exponent")) * F.col("n")).alias("u_n"),
            F.min(F.col("exponent") + F.col("season_exponent")).alias("exponent"),
        )
    )
    sums = (
        targets.select("target_id", "target_hour", *site_cols)
        .join(per_hour, site_cols)
        .groupBy("target_id")
        .agg(
            F.sum(hour_w * F.col("u_v")).alias("num"),
            F.sum(hour_w * F.col("u_n")).alias("den"),
            F.max(hour_w * F.exp(-F.col("exponent"))).alias("largest"),
        )
    )
    prediction = F.when(F.col("largest") != 0, F.col("num") / F.col("den"))
    return (
        targets.select("target_id")
        .join(sums, "target_id", "left")
        .select("target_id", prediction.alias("prediction"))
    )


def point_targets(
    spark: SparkSession, lat: float, lon: float, date: dt.date, hours: list[int]
) -> DataFrame:
    """Targets for one place and date at several hours, ids in list order.

    Made from a range, whose size the optimizer knows, unlike that of a list.
    """
    hour = F.get(F.array(*[F.lit(int(h)) for h in hours]), F.col("id").cast("int"))
    return spark.range(len(hours)).select(
        F.col("id").alias("target_id"), F.lit(float(lat)).alias("target_lat"), F.lit(float(lon)).alias("target_lon"),
        F.lit(date).alias("target_date"), hour.alias("target_hour"),
    )


def predict_hours(
    temps: DataFrame,
    coords: DataFrame,
    lat: float,
    lon: float,
    date: dt.date,
    hours: list[int],
    spec: KernelSpec = SUM_KERNEL,
    *,
    sample_fraction: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """``target_hour, prediction`` through one day at one place, in hour order given.

    All hours come from one scan of the history; the history is cut at
    ``date`` before anything else, so the cut-off reaches the Parquet scan.
    """
    spark = temps.sparkSession
    targets = point_targets(spark, lat, lon, date, hours)
    preds = predict(
        temps.where(F.col("date") <= F.lit(date)),
        coords,
        targets,
        spec,
        sample_fraction=sample_fraction,
        seed=seed,
    )
    return (
        preds.join(targets.select("target_id", "target_hour"), "target_id")
        .orderBy("target_id")
        .select("target_hour", "prediction")
    )


#: The map: first and last latitude and longitude, and the step between points.
MAP_LATS = (55.5, 69.0, 0.5)
MAP_LONS = (11.0, 24.0, 0.5)


def grid_targets(
    spark: SparkSession,
    lats: tuple[float, float, float],
    lons: tuple[float, float, float],
    date: dt.date,
    hour: int,
) -> DataFrame:
    """A regular grid of targets: ``(start, stop, step)`` for each axis, inclusive."""
    n_lat = int(round((lats[1] - lats[0]) / lats[2])) + 1
    n_lon = int(round((lons[1] - lons[0]) / lons[2])) + 1
    ids = spark.range(n_lat * n_lon)
    i = (F.col("id") / n_lon).cast("long")
    j = F.col("id") % n_lon
    return ids.select(
        F.col("id").alias("target_id"),
        (F.lit(lats[0]) + i * F.lit(lats[2])).alias("target_lat"),
        (F.lit(lons[0]) + j * F.lit(lons[2])).alias("target_lon"),
        F.lit(date).alias("target_date"),
        F.lit(hour).cast("int").alias("target_hour"),
    )


def forecast_grid(
    temps: DataFrame,
    coords: DataFrame,
    date: dt.date,
    hour: int,
    lats: tuple[float, float, float] = MAP_LATS,
    lons: tuple[float, float, float] = MAP_LONS,
    spec: KernelSpec = SUM_KERNEL,
) -> DataFrame:
    """``lat, lon, prediction`` over a latitude-longitude grid for one date and hour."""
    targets = grid_targets(temps.sparkSession, lats, lons, date, hour)
    preds = predict(temps.where(F.col("date") <= F.lit(date)), coords, targets, spec)
    return preds.join(targets, "target_id").select(
        F.round("target_lat", 6).alias("lat"), F.round("target_lon", 6).alias("lon"), "prediction"
    )


def kernel_weight_profile(
    temps: DataFrame,
    coords: DataFrame,
    lat: float,
    lon: float,
    date: dt.date,
    hour: int,
    spec: KernelSpec = SUM_KERNEL,
) -> DataFrame:
    """``dimension, gap_bucket, n_readings, avg_weight`` over the history.

    Buckets: ``distance`` by 10 km, ``hour`` by clock gap, ``day`` by
    seasonal gap. ``avg_weight`` is the mean weight of the unbucketed gaps.
    One scan with grouping sets counts the history by station, month-day and
    hour; weights are evaluated on those small totals.
    """
    history = kernel_history(temps.where(F.col("date") <= F.lit(date)), coords)
    counts = (
        history.select(
            "station", F.month("date").alias("k_month"), F.dayofmonth("date").alias("k_day"), "hour"
        )
        .groupingSets([["station"], ["k_month", "k_day"], ["hour"]], "station", "k_month", "k_day", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stations = broadcast_if_small(coords.select("station", "latitude", "longitude"))
    km = great_circle_km("latitude", "longitude", lat, lon, swap_axes=spec.swap_axes)
    tgt = F.make_date(F.lit(2000), F.lit(date.month), F.lit(date.day))
    day_gap = date_gap(spec.date_gap, F.make_date(F.lit(2000), F.col("k_month"), F.col("k_day")), tgt)
    h_gap = hour_gap(spec.hour_gap, F.col("hour"), F.lit(hour))
    is_station = F.col("station").isNotNull()
    is_day = F.col("k_month").isNotNull()
    dimension = F.when(is_station, "distance").when(is_day, "day").otherwise("hour")
    bucket = (
        F.when(is_station, F.floor(km / 10) * 10)
        .when(is_day, day_gap)
        .otherwise(h_gap)
        .cast("int")
    )
    weight = (
        F.when(is_station, gaussian(km, spec.h_distance))
        .when(is_day, gaussian(day_gap, spec.h_date))
        .otherwise(gaussian(h_gap, spec.h_time))
    )
    return (
        counts.join(stations, "station", "left")
        .select(dimension.alias("dimension"), bucket.alias("gap_bucket"), weight.alias("w"), "n")
        .groupBy("dimension", "gap_bucket")
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("avg_weight"),
        )
    )
