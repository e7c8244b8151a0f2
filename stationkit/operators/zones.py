"""Climate zones: stations grouped by how their temperature runs through the year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.operators.temperature import station_monthly_mean
from stationkit.session import shared_dir

MONTHS = range(1, 13)
#: The division with the least spread of so many attempts is taken.
STARTS = 8


def yearly_profiles(temps: DataFrame) -> DataFrame:
    """``station, profile``: the normal temperature of the 12 calendar months.

    A normal is the mean of the station's monthly means over all years.
    Stations without readings in one of the months are left out. Normals are
    rounded to 9 decimals, so that equal ones are equal in every bit.
    """
    monthly = station_monthly_mean(temps, years=None)
    normals = [F.round(F.avg(F.when(F.col("month") == m, F.col("avg_temp"))), 9) for m in MONTHS]
    profiles = monthly.groupBy("station").agg(F.array(*normals).alias("profile"))
    return profiles.where(~F.exists("profile", F.isnull))


def _divided(profiles: DataFrame, k: int) -> DataFrame:
    """``profile, part`` of the distinct ``profiles`` (``profile, n``), in ``k`` parts that aren't empty."""
    if profiles.limit(k + 1).count() <= k:
        return profiles.select("profile", F.row_number().over(Window.orderBy("profile")).alias("part"))
    vectors = profiles.select("profile", F.col("n").cast("double").alias("n"), array_to_vector("profile").alias("x"))
    best, seed = None, 0
    while best is None or seed < STARTS:
        # Random starts are different profiles, so they give k parts also where there are few.
        mode = "random" if seed % 2 else "k-means||"
        means = KMeans(featuresCol="x", weightCol="n", predictionCol="part", k=k, seed=seed, initMode=mode, maxIter=300, tol=1e-6)
        model = means.fit(vectors)
        whole = sum(size > 0 for size in model.summary.clusterSizes) == k
        if whole and (best is None or model.summary.trainingCost < best.summary.trainingCost):
            best = model
        seed += 1
    return best.transform(vectors).select("profile", "part")


def climate_zones(temps: DataFrame, k: int = 6) -> DataFrame:
    """``station, zone, distance`` of every station with a whole yearly profile.

    Profiles are divided into ``k`` zones by k-means; with fewer different
    ones, each is its own zone. ``distance`` is that between the station's
    profile and the mean of its zone's, in degrees. Zone 1 has the highest
    yearly average. Equal profiles are clustered as one with their number as
    weight, so they always share a zone.
    """
    shared_dir(temps.sparkSession)  # checkpoint() below needs the shared folder
    stations = yearly_profiles(temps).checkpoint()
    parts = _divided(stations.groupBy("profile").agg(F.count(F.lit(1)).alias("n")), k)
    placed = stations.join(parts, "profile")
    mean = F.array(*[F.avg(F.get("profile", F.lit(m - 1))) for m in MONTHS])
    means = placed.groupBy("part").agg(mean.alias("mean"))
    average = F.aggregate("mean", F.lit(0.0), lambda total, x: total + x)
    zones = means.select("part", "mean", F.row_number().over(Window.orderBy(average.desc(), "mean")).alias("zone"))
    squares = F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return placed.join(F.broadcast(zones), "part").select("station", "zone", distance.alias("distance"))
