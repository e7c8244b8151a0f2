"""Clustering of integer vectors around centroids, with exact distances.

A Walsh-Hadamard transform keeps distances (times the number of dimensions)
and gathers the coarse shape of most vectors in few coefficients. Differences to
all centroids are added up from the coarsest coefficients on, and centroids
that are already farther than the best one can be are dropped. Only the rest
are compared over all coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import stored

#: Coefficients after which centroids are dropped, as shares of all.
STAGES = (16, 4, 1)
#: Components are held within this, so that squared distances fit 64 bits.
LARGEST = 1 << 24
RUN_ROWS = 20_000


def hadamard(n: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of ``n`` rows, a power of two, those with fewest changes of sign first."""
    h = np.ones((1, 1), np.int64)
    while len(h) < n:
        h = np.block([[h, h], [h, -h]])
    return h[np.argsort((np.diff(h, axis=1) != 0).sum(axis=1), kind="stable")]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid for each row; ties go to the smaller number.

    Both hold transformed vectors, and distances are those of the transforms.
    """
    n = x.shape[1]
    sums = np.zeros((len(x), len(centroids)), np.int64)
    alive = np.ones(sums.shape, bool)
    start, never = 0, np.iinfo(np.int64).max
    for share in STAGES:
        stop = max(n // share, start)
        for j, c in enumerate(centroids):
            rows = np.flatnonzero(alive[:, j])
            sums[rows, j] += ((x[rows, start:stop] - c[start:stop]) ** 2).sum(axis=1)
        if stop < n:
            # The best one so far is this far at most over all coefficients; farther ones are out.
            best = np.where(alive, sums, never).argmin(axis=1)
            rest = ((x[:, stop:] - centroids[best, stop:]) ** 2).sum(axis=1)
            alive &= sums <= (sums[np.arange(len(x)), best] + rest)[:, None]
        start = stop
    sums[~alive] = never
    found = sums.argmin(axis=1)
    return found, sums[np.arange(len(x)), found]


def _runs(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for part in (batch.slice(s, RUN_ROWS) for s in range(0, batch.num_rows, RUN_ROWS)):
            yield part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, n)


def transformed(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, v, t``: vectors as ``floor(scale * x)`` and their transform.

    Left out are vectors of another length, with null, infinite or NaN components, or
    without an id. Components beyond ``LARGEST`` count as ``LARGEST``.
    """
    x = F.col("embedding")
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    held = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) == dimensions) & ~F.exists(x, bad))
    whole = whole.select(F.col("vec_id").cast("long"), F.transform(x, held).alias("v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        h = hadamard(dimensions)
        for ids, v in _runs(batches, dimensions):
            rows = [pa.array(list(m), pa.list_(pa.int64())) for m in (v, v @ h.T)]
            yield pa.RecordBatch.from_arrays([ids, *rows], ["vec_id", "v", "t"])

    return whole.mapInArrow(run, "vec_id long, v array<long>, t array<long>")


def _sums(t: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of transforms of each centroid that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for _, x in _runs(batches, centroids.shape[1]):
            found, _ = nearest(x, centroids)
            counts += np.bincount(found, minlength=len(counts))
            for j in np.unique(found):
                sums[j] += x[found == j].sum(axis=0)
        table = np.concatenate([counts[:, None], sums], axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(table))), pa.array(list(table), pa.list_(pa.int64()))], ["cluster", "sums"]
        )

    parts = t.select("vec_id", "t").mapInArrow(run, "cluster long, sums array<long>")
    parts = parts.select("cluster", F.posexplode("sums").alias("at", "x"))
    total = parts.groupBy("cluster", "at").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("x"))
    found: dict[int, list[int]] = {}
    for r in total.orderBy("cluster", "at").collect():
        found.setdefault(r.cluster, []).append(int(r.x))
    return {j: (row[0], row[1:]) for j, row in found.items() if row[0]}


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every whole vector.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, or all vectors if they are fewer. Each round moves every
    centroid that has vectors to their mean, rounded down. ``distance`` is squared;
    the inertias are its sums over the cluster and over all, the largest 64-bit
    number at most.
    """
    spark = vectors.sparkSession
    t = stored(transformed(vectors, dimensions, scale), "transformed-vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = t.select("v", hashed.alias("hash")).orderBy("hash", "v").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    plain = np.array([r.v for r in first], np.int64)
    h = hadamard(dimensions)
    for _ in range(rounds):
        for j, (n, sums) in _sums(t, plain @ h.T).items():
            # The transform of the transform is the vector times the number of dimensions.
            back = (int(x) // dimensions for x in np.array(sums, object) @ h.astype(object))
            plain[j] = [x // n for x in back]

    moved = plain @ h.T

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _runs(batches, dimensions):
            found, far = nearest(x, moved)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.astype(np.int32)), pa.array(far // dimensions)], ["vec_id", "cluster", "distance"])

    placed = stored(t.select("vec_id", "t").mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.s) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    most = 2**63 - 1
    about = spark.createDataFrame(
        [(j, min(s, most), min(sum(inertia.values()), most), ",".join(map(str, plain[j]))) for j, s in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid string",
    )
    about = about.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
