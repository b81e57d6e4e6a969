"""Nearest places against comparing all pairs.  All coordinates are made up for the tests."""

import math
import random

from lakeforge.operators import nearest as search
from lakeforge.operators.nearest import nearest


def metres(a, b):
    (x1, y1), (x2, y2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_matches_all_pairs(spark):
    rng = random.Random(8)
    places = [(i, rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(150)]
    places += [(200 + i, 10 + rng.uniform(0, 0.01), 50 + rng.uniform(0, 0.01)) for i in range(150)] + [(400, 179.999, 0.0), (401, 0.0, 90.0)]
    trails = {f"t{k}": [(x + rng.uniform(0, 0.02), y) for _ in range(20)] for k, (x, y) in enumerate(
        [(10.0, 50.0), (12.0, 51.0), (-179.99, 0.0), (77.0, 89.99), *[(rng.uniform(-180, 179), rng.uniform(-90, 90)) for _ in range(30)]])}
    points = spark.createDataFrame([(t, *p) for t, ps in trails.items() for p in ps], "trail string, lng double, lat double")
    got = {r.trail: r for r in nearest(points, spark.createDataFrame(places, "place_id long, lng double, lat double"), "trail", "place_id").collect()}
    for trail, ps in trails.items():
        distance, place = min((metres(p, q), i) for p in ps for i, *q in places)
        assert got[trail].place_id == place and abs(got[trail].distance - distance) < 1e-3


def test_dense_city_is_not_compared_whole(spark, monkeypatch):
    compared = []
    closest = search._closest
    monkeypatch.setattr(search, "_closest", lambda pairs, *args: compared.append(pairs.count()) or closest(pairs, *args))
    rng = random.Random(3)

    def spots(n):  # within some 200 m
        return [(i, 10 + rng.uniform(0, 0.003), 50 + rng.uniform(0, 0.002)) for i in range(n)]

    points, places = spots(1000), spots(1000)
    trails = spark.createDataFrame([(f"t{i % 2}", x, y) for i, x, y in points], "trail string, lng double, lat double")
    got = {r.trail: r for r in nearest(trails, spark.createDataFrame(places, "place_id long, lng double, lat double"), "trail", "place_id").collect()}
    for k in range(2):
        distance, place = min((metres(p, q), i) for j, *p in points if j % 2 == k for i, *q in places)
        assert got[f"t{k}"].place_id == place and abs(got[f"t{k}"].distance - distance) < 1e-3
    assert sum(compared) < 20_000  # of a million pairs
