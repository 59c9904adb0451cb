"""Derived products: model accuracy, connected areas and interpolation against brute force."""

import datetime as dt
import math

from pyspark.sql import functions as F

from gridweather.operators.spatial import connected_areas
from gridweather.plans import derived, forecast


def test_daily_temperature_model_holds_out_last_dates(spark, root):
    out = derived.daily_temperature_from_hourly_model(spark, root)
    test = out.where(F.col("is_test") & F.col("label").isNotNull())
    rmse = test.select(F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2))).first()[0]
    assert rmse <= 1.0
    assert out.count() == out.select("date", "latitude", "longitude").distinct().count()
    assert out.where(F.col("predicted").isNull()).count() == 0


def _components_brute(points, dlat, dlon):
    parent = {p: p for p in points}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    for a in points:
        for b in points:
            if a != b and a[0] == b[0] and abs(a[1] - b[1]) <= dlat and abs(a[2] - b[2]) <= dlon:
                parent[find(a)] = find(b)
    groups = {}
    for p in points:
        groups.setdefault(find(p), []).append(p)
    return {p: min((q[1], q[2]) for q in groups[find(p)]) for p in points}


def test_connected_areas_follow_chains(spark):
    import datetime as dt

    d = dt.date(2024, 5, 6)
    pts = [(d, 60.0 + 0.015 * i, 25.0 + 0.02 * i) for i in range(8)]  # one diagonal chain
    pts += [(d, 62.0, 25.0), (d, 62.0, 25.03), (d, 62.02, 25.03), (d, 62.05, 25.0)]  # a clique-ish block and a loner
    pts += [(dt.date(2024, 5, 7), 60.0, 25.0), (dt.date(2024, 5, 7), 60.02, 25.03)]  # edge exactly at both limits
    df = spark.createDataFrame(pts, "date date, latitude double, longitude double")
    got = {
        (r.date, r.latitude, r.longitude): (r.label.latitude, r.label.longitude)
        for r in connected_areas(df, ["date"], 0.02, 0.03).collect()
    }
    assert got == _components_brute(pts, 0.02, 0.03)


def test_connected_areas_on_random_dense_points(spark):
    import datetime as dt
    import random

    rnd = random.Random(7)
    d = dt.date(2024, 5, 6)
    # random points packed densely enough to form chains, clusters and loners
    pts = sorted({(d, round(60 + rnd.random() * 0.3, 4), round(25 + rnd.random() * 0.45, 4)) for _ in range(300)})
    df = spark.createDataFrame(pts, "date date, latitude double, longitude double")
    got = {
        (r.date, r.latitude, r.longitude): (r.label.latitude, r.label.longitude)
        for r in connected_areas(df, ["date"], 0.02, 0.03).collect()
    }
    want = _components_brute(pts, 0.02, 0.03)
    assert got == want
    assert len(set(want.values())) > 5


def test_idw_regrid_matches_brute_force(spark):
    import datetime as dt

    d = dt.date(2024, 5, 6)
    obs = [(d, 60.0, 25.0, 10.0), (d, 60.1, 25.2, 12.0), (d, 60.6, 26.0, 8.0), (d, 61.3, 24.1, 3.0)]
    df = spark.createDataFrame(obs, "date date, latitude double, longitude double, v double")
    box = (24.0, 59.9, 26.0, 61.4)
    got = {(r.latitude, r.longitude): r.v for r in derived.idw_regrid(df, "v", 0.25, 0.5, 2.0, box).collect()}
    want = {}
    for i in range(int((61.4 - 59.9) / 0.25) + 1):
        for j in range(int((26.0 - 24.0) / 0.25) + 1):
            glat, glon = 59.9 + i * 0.25, 24.0 + j * 0.25
            num = den = 0.0
            exact = None
            # a node without stations within half a degree looks twice as far, and so on
            radius = next(r for r in (0.5, 1, 2) if any(abs(la - glat) <= r and abs(lo - glon) <= r for _, la, lo, _ in obs))
            for _, la, lo, v in obs:
                if abs(la - glat) <= radius and abs(lo - glon) <= radius:
                    dist = math.hypot((la - glat) * 111.195, (lo - glon) * 111.195 * math.cos(math.radians(glat)))
                    if dist == 0:
                        exact = v
                    else:
                        num += v / dist**2
                        den += 1 / dist**2
            if exact is not None:
                want[(glat, glon)] = exact
            elif den:
                want[(glat, glon)] = num / den
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)


def test_snow_products_run_on_landed_tables(spark, root):
    depth = derived.snow_depth_from_water_equivalent(spark, root)
    assert depth.where(F.abs(F.col("snow_depth_cm") - F.col("WaterEquivalentOfSnow") / 3.0) > 1e-9).count() == 0
    areas = derived.snow_cover_regions(spark, root)
    assert areas.where(F.col("area_points") < 1).count() == 0
    et = derived.effective_temperature_sum_recompute(spark, root)
    assert et.where("degree_days < 0 or recomputed_sum < 0").count() == 0


def test_snow_cover_regions_match_reference_sql(spark, root, duck):
    from tests.helpers import assert_same_rows, reference_sql

    assert_same_rows(
        derived.snow_cover_regions(spark, root),
        duck,
        reference_sql("gridweather.plans", "snow_cover_regions"),
        ["date", "latitude", "longitude"],
    )


def test_hours_and_days_are_fitted_together(spark):
    """Samples made up for this test: every day has its own level and only some hours."""
    wave = [round(4 * math.sin(h * math.pi / 12), 3) for h in range(24)]
    rows = []
    for day in range(1, 29):
        hours = [range(0, 24, 3), range(24), [1, 2, 4], [5, 7, 8, 10, 11, 13], [14, 16, 17, 19, 20, 22, 23, 0]][day % 5]
        rows += [(f"2024-02-{day:02d} {h:02d}:00:00", 60.0, 25.0, day + wave[h]) for h in hours]
    samples = spark.createDataFrame(rows, "t string, latitude double, longitude double, Temperature double").withColumn("timestamp", F.col("t").cast("timestamp_ntz"))
    found = {r["hour"]: r["anomaly"] for r in derived.diurnal_anomaly(samples).collect()}
    assert set(found) == set(range(24)) and all(math.isclose(found[h], wave[h], abs_tol=1e-6) for h in found)
    third = samples.where("hour(timestamp) % 3 = 0 and day(timestamp) % 5 = 0")
    found = {r["hour"]: r["anomaly"] for r in derived.diurnal_anomaly(third).collect()}
    assert set(found) == set(range(0, 24, 3)) and all(math.isclose(found[h], wave[h], abs_tol=1e-6) for h in found)


def test_forecast_lows_beat_todays(spark, root):
    rows = forecast.frost_forecast(spark, root).collect()
    low = {(r["date"], r["latitude"], r["longitude"]): r["observed_min"] for r in rows}
    assert len(low) == len(rows) and all(r["predicted_min"] is not None for r in rows)
    known = {(r["date"], r["latitude"], r["longitude"]) for r in rows}
    day = dt.timedelta(days=1)
    assert all((r["observed_min"] is None) == ((r["date"] + day, r["latitude"], r["longitude"]) not in known) for r in rows)
    dates = sorted({r["date"] for r in rows})
    assert all(r["is_test"] == (r["date"] + day > dates[int(0.8 * len(dates)) - 1]) for r in rows)
    errors = [(r["predicted_min"] - r["observed_min"], low[r["date"] - day, r["latitude"], r["longitude"]] - r["observed_min"]) for r in rows if r["is_test"] and r["observed_min"] is not None and low.get((r["date"] - day, r["latitude"], r["longitude"])) is not None]
    assert len(errors) > 100 and sum(a * a for a, _ in errors) < 0.81 * sum(b * b for _, b in errors)


def test_a_forecast_without_history(spark):
    """One made-up day: tomorrow is expected to be like today."""
    night = spark.createDataFrame([("2024-05-10", 60.0, 25.0, *[1.5] * len(forecast.FEATURES))], f"d string, latitude double, longitude double, {', '.join(f'{c} double' for c in forecast.FEATURES)}")
    model, found, error = forecast.forecast_lows(night.withColumn("date", F.col("d").cast("date")))
    assert model is None and error is None and [(r["predicted_min"], r["observed_min"]) for r in found.collect()] == [(1.5, None)]
