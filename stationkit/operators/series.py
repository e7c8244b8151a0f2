"""Regular hourly series, and monthly series without the breaks of moved stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.functions.kernels import gaussian
from stationkit.operators.common import broadcast_if_small, exact_mean
from stationkit.operators.neighbours import station_pairs, with_readings
from stationkit.operators.temperature import station_month_anomaly
from stationkit.sources.sinks import stored

HOUR = 3600
#: A station's readings are put in order in spans of so many hours, so that a
#: station with most of the readings still spreads over many tasks.
SPAN_HOURS = 24 * 32
CLOCK = r"\A([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]\z"


def hourly_series(temps: DataFrame, longest_gap: int = 12) -> DataFrame:
    """``station, date, hour, value, filled`` for every full hour that has a reading or can be filled.

    An hour is filled on the straight line between the readings around it if
    those are at most ``longest_gap`` hours apart; longer gaps stay open.
    Several values of one moment count as their mean, and 24:00:00 is midnight
    of the next day. Rows without a date or value or with an impossible time
    are left out.

    Each reading needs only the next one within ``longest_gap``. So readings
    are sorted within spans of time, and those shortly after a span's start
    are also seen by the span before.
    """
    gap, span = longest_gap * HOUR, max(SPAN_HOURS, longest_gap) * HOUR
    part = lambda i: F.substring("time", i, 2).cast("long")
    usable = temps.where(F.col("value").isNotNull() & F.col("date").isNotNull() & F.col("time").rlike(CLOCK))
    moment = F.unix_date("date").cast("long") * 24 * HOUR + part(1) * HOUR + part(4) * 60 + part(7)
    readings = usable.select("station", "value", moment.alias("moment"))
    own = F.floor(F.col("moment") / span)
    spans = readings.select("*", own.alias("own"), F.floor((F.col("moment") - gap) / span).alias("before"))
    spans = spans.select("station", "value", "moment", "own", F.explode(F.array_distinct(F.array("own", "before"))).alias("span"))
    values = spans.repartition("station", "span").groupBy("station", "span", "moment", "own").agg(exact_mean("value").alias("value"))

    following = F.lead(F.struct("moment", "value")).over(Window.partitionBy("station", "span").orderBy("moment"))
    pairs = values.withColumn("next", following).where("own = span")
    first = F.ceil(F.col("moment") / HOUR)
    last = F.when(F.col("next.moment") - F.col("moment") <= gap, F.floor((F.col("next.moment") - 1) / HOUR))
    last = F.coalesce(last, F.floor(F.col("moment") / HOUR))
    hours = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
    rows = pairs.select("*", F.explode(hours).alias("full"))
    since = F.col("full") * HOUR - F.col("moment")
    slope = (F.col("next.value") - F.col("value")) / (F.col("next.moment") - F.col("moment"))
    return rows.select(
        "station",
        F.date_from_unix_date(F.floor(F.col("full") / 24).cast("int")).alias("date"),
        F.pmod("full", F.lit(24)).cast("int").alias("hour"),
        F.when(since == 0, F.col("value")).otherwise(F.round(F.col("value") + slope * since, 9)).alias("value"),
        (since != 0).alias("filled"),
    )


def segment_starts(values: np.ndarray, shortest: int = 12, least: float = 12.0) -> list[int]:
    """Where the level of ``values`` shifts: the first place of every segment, in order.

    The series is cut where the two sides' means differ most for their length,
    measured against its variance, if that reaches ``least``. Both sides are
    then searched likewise. Sides have at least ``shortest`` values; of equally
    good places the earliest counts.
    """
    starts, open_ = [0], [(0, len(values))]
    while open_:
        start, end = open_.pop()
        n = end - start
        if n < 2 * shortest:
            continue
        part = values[start:end] - values[start:end].mean()
        variance = (part**2).mean()
        if variance < 1e-18:
            continue
        n1 = np.arange(shortest, n - shortest + 1)
        sums = part.cumsum()[n1 - 1]
        # The sums of both sides cancel, as the mean was taken off.
        shift = np.round((sums**2 / n1 + sums**2 / (n - n1)) / variance, 9)
        best = int(shift.argmax())
        if shift[best] >= least:
            cut = start + int(n1[best])
            starts.append(cut)
            open_ += [(start, cut), (cut, end)]
    return sorted(starts)


def _adjusted(months: pd.DataFrame) -> pd.DataFrame:
    """One station's months with their segment and the temperature at the last segment's level."""
    months = months.sort_values(["year", "month"], ignore_index=True)
    known = months["difference"].notna().to_numpy()
    values = months.loc[known, "difference"].to_numpy(float)
    starts = segment_starts(values)
    first = np.zeros(len(months), int)
    first[np.flatnonzero(known)[starts[1:]]] = 1
    segment = first.cumsum()
    levels = np.array([part.mean() if len(part) else 0.0 for part in np.split(values, starts[1:])])
    adjusted = months["avg_temp"] + levels[-1] - levels[segment]
    return pd.DataFrame({
        "station": months["station"], "year": months["year"], "month": months["month"], "segment": segment + 1,
        "avg_temp": months["avg_temp"].round(9), "adjusted_temp": adjusted.round(9),
    })


def homogenised_months(temps: DataFrame, coords: DataFrame, km: float = 100.0, h: float = 50.0) -> DataFrame:
    """``station, year, month, segment, avg_temp, adjusted_temp`` of every station-month with readings.

    A station that moves or gets a new sensor shifts against its neighbours,
    while the weather moves them all. So each month's anomaly is compared with
    the mean anomaly of stations at most ``km`` away, weighted by
    ``exp(-(distance / h)^2)``, and that difference is searched for shifts.
    ``adjusted_temp`` brings earlier segments to the level of the last one.
    Stations without neighbours have one segment and keep their means.

    The search sees one row per month of one station, however many readings it has.
    """
    months = station_month_anomaly(temps).select("station", "year", "month", "avg_temp", "anomaly")
    months = stored(months, "station-months")
    pairs = station_pairs(with_readings(coords, months), km).select("station", "other", gaussian(F.col("km"), h).alias("w"))
    others = months.select(F.col("station").alias("other"), "year", "month", F.col("anomaly").alias("theirs"))
    around = others.join(broadcast_if_small(pairs), "other").groupBy("station", "year", "month")
    expected = around.agg((F.sum(F.col("w") * F.col("theirs")) / F.sum("w")).alias("expected"))
    compared = months.join(expected, ["station", "year", "month"], "left").select(
        "station", "year", "month", "avg_temp", (F.col("anomaly") - F.col("expected")).alias("difference")
    )
    return compared.groupBy("station").applyInPandas(
        _adjusted, "station long, year int, month int, segment int, avg_temp double, adjusted_temp double"
    )
