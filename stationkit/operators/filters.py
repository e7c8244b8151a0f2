"""Row filters over readings and over aggregated results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.functions.calendar import year_bounds

# A repeatable sample keeps a row when the first 8 hex digits of
# md5("seed|station|date|time") fall below fraction * 2^32.
SAMPLE_HASH_DIGITS = 8


def filter_years(readings: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """Keeps an inclusive range of calendar years; ``None`` keeps everything."""
    if years is None:
        return readings
    first, last = years
    return readings.where(year_bounds(first, last))


def filter_at_least(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Keeps non-null values at or above ``threshold`` (no rounding)."""
    return readings.where(F.col("value") >= F.lit(float(threshold)))


def with_values(readings: DataFrame) -> DataFrame:
    """Keeps rows with a non-null value."""
    return readings.where(F.col("value").isNotNull())


def filter_history(readings: DataFrame, until: dt.date) -> DataFrame:
    """Keeps readings dated on or before ``until`` (the whole day included)."""
    return readings.where(F.col("date") <= F.lit(until))


def in_band(col: str | Column, band: tuple[float, float]) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(float(band[0])), F.lit(float(band[1])))


def filter_bands(df: DataFrame, **bands: tuple[float, float]) -> DataFrame:
    """Keeps rows whose named columns all lie in inclusive bands."""
    cond = F.lit(True)
    for col, band in bands.items():
        cond = cond & in_band(col, band)
    return df.where(cond)


def sample_key_hash(seed: int) -> Column:
    """The sampling hash of a reading, as an integer in ``[0, 2^32)``."""
    key = F.concat_ws(
        "|",
        F.lit(str(seed)),
        F.col("station").cast("string"),
        F.col("date").cast("string"),
        F.col("time"),
    )
    return F.conv(F.substring(F.md5(key), 1, SAMPLE_HASH_DIGITS), 16, 10).cast("bigint")


def sample_threshold(fraction: float) -> int:
    """Hash values below this are kept: ``ceil(fraction * 2^32)``."""
    import math

    return int(math.ceil(fraction * (1 << 32)))


def sample_readings(readings: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample without replacement.

    Whether a row is kept depends only on ``seed`` and its
    ``(station, date, time)``: rows sharing that key are kept or dropped
    together, and the result does not depend on partitioning or row order,
    unlike ``DataFrame.sample``. Each key is kept with probability
    ``fraction``.
    """
    return readings.where(sample_key_hash(seed) < F.lit(sample_threshold(fraction)))
