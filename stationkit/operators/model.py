"""A temperature model that is trained once and predicts for any place, date and hour.

It is a linear model of the season and the time of day as waves, whose height and
phase change with latitude. Such a fit depends on its data only through their
number, means and covariances, so one pass replaces the readings of each partition
by a few weighted points that have the same ones. The stored model holds its own preparation of columns, so
it needs only ``latitude, longitude, date, hour`` to predict.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.operators.common import broadcast_if_small
from stationkit.operators.forecast import kernel_history
from stationkit.sources.sinks import stored

YEAR, DAY = 2 * math.pi / 365.25, 2 * math.pi / 24
#: Waves and terms are written so that both SQL and Python with NumPy read them.
WAVES = {
    f"_{f}_{of}_{k}": f"{f}({k * turn} * _{of})"
    for turn, of in ((YEAR, "day"), (DAY, "clock")) for k in (1, 2) for f in ("sin", "cos")
}
SEASON, CLOCK = list(WAVES)[:4], list(WAVES)[4:]
PLACE = ["latitude", "longitude", "latitude * latitude", "latitude * longitude"]
TERMS = [
    *PLACE, *SEASON, *CLOCK,
    *(f"{s} * {p}" for s in SEASON[:2] for p in ("latitude", "longitude")),
    *(f"{c} * {x}" for c in CLOCK[:2] for x in ("latitude", *SEASON[:2])),
]
NAMES = [f"_x{i}" for i in range(len(TERMS))]
#: Each wave is computed once for a reading, though many terms use it.
STATEMENT = f"""
    SELECT *, {", ".join(f"{t} AS {n}" for t, n in zip(TERMS, NAMES))} FROM (
        SELECT *, {", ".join(f"{w} AS {n}" for n, w in WAVES.items())} FROM (SELECT *, dayofyear(date) AS _day, hour AS _clock FROM __THIS__))
"""


def usable_readings(temps: DataFrame, coords: DataFrame) -> DataFrame:
    """``station, date, time, hour, value, latitude, longitude`` of readings the model can use."""
    places = broadcast_if_small(coords.select("station", "latitude", "longitude"))
    return kernel_history(temps, coords).join(places, "station")


def _same_moments(rows: pd.DataFrame) -> pd.DataFrame:
    """Few points with the total weight, the means and the covariances of ``rows``; the last column is the weight."""
    x, weight = rows.iloc[:, :-1].to_numpy(), rows.iloc[:, -1].to_numpy()
    total = weight.sum()
    mean = weight @ x / total
    spread = np.linalg.qr(np.sqrt(weight)[:, None] * (x - mean), mode="r")
    spread *= np.sqrt(len(spread) / total)
    points = pd.DataFrame(np.concatenate([mean + spread, mean - spread]), columns=rows.columns[:-1])
    return points.assign(**{rows.columns[-1]: total / len(points)})


def _with_terms(readings: pd.DataFrame) -> pd.DataFrame:
    """The terms of ``latitude, longitude, _day, _clock, value``, then the value and a weight of 1."""
    known = {"sin": np.sin, "cos": np.cos, **{c: readings[c].to_numpy() for c in readings}}
    for name, wave in WAVES.items():
        known[name] = eval(wave, known)
    terms = {name: eval(term, known) for name, term in zip(NAMES, TERMS)}
    return pd.DataFrame({**terms, "value": known["value"], "_weight": 1.0})


def _condensed(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All ``parts`` as one set of points."""
    points = None
    for part in parts:
        if len(part):
            points = _same_moments(part if points is None else pd.concat([points, part]))
    if points is not None:
        yield points


def train(readings: DataFrame) -> PipelineModel:
    """A model fitted to all ``readings``, from :func:`usable_readings`; there must be one at least."""
    terms = SQLTransformer(statement=STATEMENT)
    vector = VectorAssembler(inputCols=NAMES, outputCol="_terms")
    # A little regularisation keeps networks of few stations solvable.
    line = LinearRegression(featuresCol="_terms", labelCol="value", weightCol="_weight", solver="normal", regParam=1e-6)
    rows = readings.select("latitude", "longitude", F.dayofyear("date").alias("_day"), F.col("hour").alias("_clock"), "value")
    schema = ", ".join(f"{c} double" for c in (*NAMES, "value", "_weight"))
    points = stored(rows.mapInPandas(lambda parts: _condensed(map(_with_terms, parts)), schema), "model-points")
    return PipelineModel([terms, vector, line.fit(vector.transform(points))])


def stored_model(model: PipelineModel, path: str) -> PipelineModel:
    """Writes the model to a new folder and returns it as read from there."""
    model.write().save(path)
    return PipelineModel.load(path)


def predictions_after(temps: DataFrame, coords: DataFrame, last: dt.date, path: str) -> DataFrame:
    """``station, date, time, value, prediction`` of every usable reading dated after ``last``.

    The model learns from those up to ``last`` and is stored at ``path``. Without any
    reading to learn from there is no model, and this fails.
    """
    readings = usable_readings(temps, coords)
    history = readings.where(F.col("date") <= F.lit(last))
    if history.isEmpty():
        raise ValueError(f"no usable reading up to {last} to learn from")
    model = stored_model(train(history), path)
    return model.transform(readings.where(F.col("date") > F.lit(last))).select("station", "date", "time", "value", "prediction")
