"""Nearest stations against brute force, including awkward geometry."""

from __future__ import annotations

import math
import random

from stationkit.operators.weights import nearest_stations


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(b[1]) - math.radians(a[1])) / 2
    ) ** 2
    return 2 * 6367.0 * math.asin(math.sqrt(min(h, 1.0)))


def test_nearest_stations_match_brute_force(spark):
    rng = random.Random(7)
    # Made-up stations: a dense cluster, a sparse spread, points on both
    # sides of the antimeridian, near a pole, and two at the same place.
    stations = [(i, rng.uniform(55, 60), rng.uniform(11, 16)) for i in range(1, 40)]
    stations += [(100 + i, rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(30)]
    stations += [(200, 10.0, 179.9), (201, 10.0, -179.9), (202, 89.5, 0.0), (203, 89.4, 120.0)]
    stations += [(300, 57.0, 13.0), (301, 57.0, 13.0)]
    targets = [
        (1, 57.5, 13.5), (2, 10.0, 180.0), (3, 89.9, -60.0), (4, -60.0, 100.0),
        (5, 0.0, 0.0), (6, 57.0, 13.0),
    ]
    sdf = spark.createDataFrame(stations, "station BIGINT, latitude DOUBLE, longitude DOUBLE")
    tdf = spark.createDataFrame(targets, "target_id BIGINT, target_lat DOUBLE, target_lon DOUBLE")
    got = {}
    for r in nearest_stations(sdf, tdf, k=5).collect():
        got.setdefault(r.target_id, []).append((r.rank, r.station, r.km))
    for tid, tlat, tlon in targets:
        ranked = sorted(((_km((la, lo), (tlat, tlon)), s) for s, la, lo in stations))[:5]
        rows = sorted(got[tid])
        assert [r[1] for r in rows] == [s for _, s in ranked], tid
        for (_, _, km), (exp_km, _) in zip(rows, ranked):
            assert abs(km - exp_km) < 1e-6
