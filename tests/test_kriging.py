"""Ordinary kriging: distributed steps equal brute force over all stations."""

import contextlib
import datetime as dt
import io
import math
import random

import numpy as np
import pandas as pd

from gridweather.operators import kriging

BOX = (20.0, 60.0, 22.0, 61.5)


def _stations(seed=3, n=60):
    """Made-up stations: a smooth field plus noise over two dates, one station exactly on a node."""
    rng = random.Random(seed)
    rows = []
    for day in (dt.date(2024, 5, 1), dt.date(2024, 5, 2)):
        for _ in range(n):
            lat = round(rng.uniform(59.9, 61.6), 4)
            lon = round(rng.uniform(19.9, 22.1), 4)
            v = 10 + 3 * math.sin(lat * 2) + 2 * math.cos(lon * 3) + rng.gauss(0, 0.3) + (day.day - 1)
            rows.append((day, lat, lon, v))
        rows.append((day, 60.5, 21.0, 7.25))
    return rows


def _km(lat1, lon1, lat2, lon2):
    mid = math.radians((lat1 + lat2) / 2)
    return math.hypot((lat1 - lat2) * kriging.KM_PER_DEG, (lon1 - lon2) * kriging.KM_PER_DEG * math.cos(mid))


def test_semivariogram_matches_all_pairs(spark):
    rows = _stations()
    df = spark.createDataFrame(rows, "date date, latitude double, longitude double, v double")
    got = {r.bin: (r.n_pairs, r.semivariance) for r in kriging.empirical_semivariogram(df, 0.5, 5.0).collect()}
    want: dict[int, list] = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            if a[0] != b[0] or (a[1], a[2]) == (b[1], b[2]):
                continue
            if abs(a[1] - b[1]) <= 0.5 and abs(a[2] - b[2]) <= 0.5:
                k = math.floor(_km(a[1], a[2], b[1], b[2]) / 5.0)
                want.setdefault(k, []).append((a[3] - b[3]) ** 2 / 2)
    assert got.keys() == want.keys()
    for k, g in want.items():
        assert got[k][0] == len(g)
        assert math.isclose(got[k][1], sum(g) / len(g), rel_tol=1e-9)


def test_fit_recovers_exponential_model():
    h = np.arange(2.5, 60, 5.0)
    true = kriging.Variogram(0.2, 1.5, 12.0)
    bins = pd.DataFrame({"bin": range(len(h)), "n_pairs": 100, "lag_km": h, "semivariance": true(h)})
    fit = kriging.fit_exponential(bins)
    assert np.allclose(fit(h), true(h), atol=0.02)


def test_kriging_matches_brute_force_neighbourhoods(spark):
    rows = _stations()
    df = spark.createDataFrame(rows, "date date, latitude double, longitude double, t double")
    grid, model = kriging.ordinary_kriging(df, "t", BOX, 0.25, 0.5)
    got = {(r.date, round(r.latitude, 6), round(r.longitude, 6)): r for r in grid.collect()}
    nodes = [(lat, lon) for lat in np.arange(60.0, 61.5 + 1e-9, 0.25) for lon in np.arange(20.0, 22.0 + 1e-9, 0.25)]
    n_checked = 0
    for day in (dt.date(2024, 5, 1), dt.date(2024, 5, 2)):
        pts = [r for r in rows if r[0] == day]
        for lat0, lon0 in nodes:
            near = [r for r in pts if abs(r[1] - lat0) <= 0.5 and abs(r[2] - lon0) <= 0.5]
            key = (day, round(lat0, 6), round(lon0, 6))
            assert near, "each node of this test has stations"
            est, var = kriging.solve_node(
                lat0, lon0, [r[1] for r in near], [r[2] for r in near], [r[3] for r in near], model
            )
            assert got[key].n_stations == len(near)
            assert math.isclose(got[key].t, est, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(got[key].kriging_variance, var, rel_tol=1e-7, abs_tol=1e-9)
            n_checked += 1
    assert n_checked == len(got)
    assert got[(dt.date(2024, 5, 1), 60.5, 21.0)].t == 7.25


def test_constant_field_stays_constant(spark):
    rows = [(dt.date(2024, 5, 1), 60.0 + 0.07 * i, 20.0 + 0.11 * ((i * 7) % 19), 4.0) for i in range(20)]
    df = spark.createDataFrame(rows, "date date, latitude double, longitude double, t double")
    grid, _ = kriging.ordinary_kriging(df, "t", BOX, 0.25, 0.5)
    vals = [r.t for r in grid.collect()]
    assert vals and all(math.isclose(v, 4.0, abs_tol=1e-9) for v in vals)


def test_fine_grid_path_without_broadcast_gives_same_grid(spark):
    rows = _stations(seed=5, n=30)
    df = spark.createDataFrame(rows, "date date, latitude double, longitude double, t double")
    small, _ = kriging.ordinary_kriging(df, "t", BOX, 0.25, 0.5)
    a = {(r.date, r.latitude, r.longitude): (r.t, r.n_stations) for r in small.collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined, _ = kriging.ordinary_kriging(df, "t", BOX, 0.25, 0.5)
        b = {(r.date, r.latitude, r.longitude): (r.t, r.n_stations) for r in joined.collect()}
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            joined.explain()
        assert "Broadcast" not in plan.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert a.keys() == b.keys()
    for k, (t, n) in a.items():
        assert b[k][1] == n and math.isclose(b[k][0], t, rel_tol=1e-9, abs_tol=1e-9)


def test_per_date_variograms_follow_each_dates_field(spark):
    """Date two is date one's made-up field scaled by 3, so its semivariances are 9 times larger."""
    one = [r for r in _stations(seed=11, n=80) if r[0] == dt.date(2024, 5, 1)]
    two = [(dt.date(2024, 5, 2), lat, lon, 3 * v) for _, lat, lon, v in one]
    rows = one + two
    df = spark.createDataFrame(rows, "date date, latitude double, longitude double, t double")
    grid = kriging.ordinary_kriging_by_date(df, "t", BOX, 0.25, 0.5)
    got = {(r.date, round(r.latitude, 6), round(r.longitude, 6)): r for r in grid.collect()}
    models = {}
    for r in got.values():
        models.setdefault(r.date, (r.nugget, r.sill, r.range_km))
    assert len(models) == 2
    m1, m2 = (kriging.Variogram(*models[d]) for d in sorted(models))
    h = np.array([5.0, 20.0, 40.0])
    assert np.allclose(m2(h), 9 * m1(h), rtol=1e-6)
    for (day, lat0, lon0), r in got.items():
        near = [x for x in rows if x[0] == day and abs(x[1] - lat0) <= 0.5 and abs(x[2] - lon0) <= 0.5]
        est, var = kriging.solve_node(
            lat0, lon0, [x[1] for x in near], [x[2] for x in near], [x[3] for x in near], kriging.Variogram(*models[day])
        )
        assert r.n_stations == len(near)
        assert math.isclose(r.t, est, rel_tol=1e-9, abs_tol=1e-9)


def test_every_node_has_a_value_and_crowds_count_by_block(spark, monkeypatch):
    """Made-up stations: a crowd in one corner, two far away, and nothing in between."""
    rng = random.Random(8)
    day = dt.date(2024, 5, 1)
    rows = [(day, 60 + rng.random() / 5, 20 + rng.random() / 5, 5.0 + rng.gauss(0, 0.1)) for _ in range(900)] + [(day, 61.49, 21.99, 9.0), (day, 61.4, 21.9, 9.5)]
    df = spark.createDataFrame(rows, "date date, latitude double, longitude double, t double")
    wide = (20.0, 60.0, 27.0, 66.0)
    plain = {(r.latitude, r.longitude): r for r in kriging.ordinary_kriging(df, "t", wide, 0.5, 0.5)[0].collect()}
    monkeypatch.setattr(kriging, "CROWDED", 100)
    blocks = {(r.latitude, r.longitude): r for r in kriging.ordinary_kriging(df, "t", wide, 0.5, 0.5)[0].collect()}
    assert len(plain) == len(blocks) == 13 * 15
    for node, r in blocks.items():
        inside = node[0] < 60.3 and node[1] < 20.3
        assert 4.5 < r.t < 10 and abs(r.t - plain[node].t) < (0.1 if inside else 1.5), "far from stations only the range is sure"
    bins = {r.bin: r for r in kriging.empirical_semivariogram(df.withColumnRenamed("t", "v"), 0.5, 5.0).collect()}
    monkeypatch.setattr(kriging, "CROWDED", 1000)
    exact = {r.bin: r for r in kriging.empirical_semivariogram(df.withColumnRenamed("t", "v"), 0.5, 5.0).collect()}
    assert sum(r.n_pairs for r in bins.values()) == sum(r.n_pairs for r in exact.values()) == 900 * 899 // 2 + 1
    assert all(math.isclose(bins[k].semivariance, exact[k].semivariance, rel_tol=0.2) for k in exact if exact[k].n_pairs > 10_000)
