"""Approximate statistics with mergeable sketches.

Each sketch is built per task and merged after the shuffle, so memory per
group stays bounded however many readings a group holds (one station may hold
a tenth of all rows, a year a seventieth of the table):

- distinct counts use the HyperLogLog sketch of ``hll_sketch_agg``. At small
  cardinalities it keeps the hashed values themselves, so counts of a few
  stations come out exact;
- quantiles use ``percentile_approx`` (a Greenwald-Khanna summary), whose
  answer is always one of the group's values, with a rank error of at most
  ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.operators.filters import filter_at_least, filter_years, with_values
from stationkit.operators.precipitation import station_daily_precip

# log2 of the number of HLL buckets: 2^14 buckets give a relative standard
# error of about 0.8%.
HLL_LG_K = 14

# Rank error of at most n / QUANTILE_ACCURACY, i.e. 0.1% of the group.
QUANTILE_ACCURACY = 1000


def approx_monthly_warm_stations(
    temps: DataFrame,
    threshold: float = 10.0,
    years: tuple[int, int] | None = (1950, 2014),
    lg_k: int = HLL_LG_K,
) -> DataFrame:
    """``year, month, n_stations_est``: estimated distinct warm stations."""
    return (
        filter_at_least(filter_years(temps, years), threshold)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("station", lg_k)).alias("n_stations_est"))
    )


def approx_station_monthly_median(
    temps: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``year, month, station, median_est, n_valid`` over all years."""
    return (
        with_values(temps)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "station")
        .agg(
            F.percentile_approx("value", 0.5, accuracy).alias("median_est"),
            F.count(F.lit(1)).alias("n_valid"),
        )
    )


def approx_daily_precip_quantiles(
    precip: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``station, n_days, p50, p90, p99`` of each station's daily totals."""
    q = F.percentile_approx("daily_precip", [0.5, 0.9, 0.99], accuracy)
    return (
        station_daily_precip(precip)
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n_days"), q.alias("q"))
        .select(
            "station",
            "n_days",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_yearly_percentiles(
    temps: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``year, n_valid, p01, p99``: robust counterparts of the yearly extremes."""
    q = F.percentile_approx("value", [0.01, 0.99], accuracy)
    return (
        with_values(temps)
        .groupBy(F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_valid"), q.alias("q"))
        .select("year", "n_valid", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p99"))
    )
