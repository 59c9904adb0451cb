"""The nearest point of each place against comparing all pairs, on places made up here."""

import math
import random

from gridweather.operators.nearest import nearest_points


def _km(a, b):
    (y1, x1), (y2, x2) = (map(math.radians, p) for p in (a, b))
    chord = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, chord)))


def _compare(spark, sites, points):
    found = nearest_points(spark.createDataFrame(sites, "site_latitude double, site_longitude double"), spark.createDataFrame(points, "t int, latitude double, longitude double"), ["t"])
    rows = found.collect()
    assert len(rows) == len(set(sites)) * len({t for t, *_ in points})
    for r in rows:
        site = r["site_latitude"], r["site_longitude"]
        best = min((round(_km(site, (y, x)), 6), y, x) for t, y, x in points if t == r["t"])
        assert (r["latitude"], r["longitude"]) == best[1:] and abs(r["distance_km"] - best[0]) < 1e-5


def test_sparse_dense_and_far_places(spark):
    rng = random.Random(1)
    region = lambda: (rng.uniform(59.8, 70.1), rng.uniform(19, 32))
    points = [(t, *region()) for t in (1, 2) for _ in range(150)] + [(1, 65 + rng.random() / 50, 25 + rng.random() / 50) for _ in range(300)] + [(3, 60.0, 20.0)]
    sites = [region() for _ in range(80)] + [(65.01, 25.01), (0.0, 0.0), (-45.5, -170.25), (90.0, 10.0), (59.8, 32.0)]
    _compare(spark, [*sites, sites[0]], [*points, points[0]])


def test_whole_globe_with_poles_and_date_line(spark):
    rng = random.Random(2)
    place = lambda: (rng.choice([-90.0, 90.0, 89.9, rng.uniform(-90, 90)]), rng.choice([-180.0, 180.0, 179.9, rng.uniform(-180, 180)]))
    _compare(spark, [place() for _ in range(80)], [(1, *place()) for _ in range(60)])


def test_equally_far_points(spark):
    _compare(spark, [(60.0, 25.0), (60.05, 25.0)], [(1, 60.0, 25.5), (1, 60.0, 24.5), (1, 60.5, 25.0), (1, 59.5, 25.0), (2, 60.1, 25.0), (2, 60.0, 25.0)])
