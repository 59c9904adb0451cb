"""Climate views against DuckDB SQL; approximate statistics against exact ones."""

import math

import pytest
from pyspark.sql import functions as F

from gridweather.plans import climate
from tests.helpers import assert_same_rows, reference_sql

SAMPLE = ["timestamp", "latitude", "longitude"]
CASES = [
    ("monthly_weather_summary", climate.monthly_weather_summary, ["month", "latitude", "longitude"]),
    ("regional_daily_summary", climate.regional_daily_summary, ["date"]),
    ("tempsum_monotonic_check", climate.tempsum_monotonic_check, ["latitude", "longitude", "timestamp"]),
    ("daily_gap_fill", climate.daily_gap_fill, ["latitude", "longitude", "date"]),
    ("hourly_gap_interpolation", climate.hourly_gap_interpolation, ["latitude", "longitude", "timestamp"]),
    ("as_of_observations", climate.as_of_observations, SAMPLE),
    ("point_daily_series", climate.point_daily_series, ["latitude", "longitude"]),
    ("daily_extremes_top10", climate.daily_extremes_top10, ["date", "kind", "rank"]),
    ("synop_daily_summary", climate.synop_daily_summary, ["date", "latitude", "longitude"]),
    ("rolling_7day_daily_weather", climate.rolling_7day_daily_weather, ["date", "latitude", "longitude"]),
    ("hourly_diurnal_profile", climate.hourly_diurnal_profile, ["latitude", "longitude", "hour"]),
    ("weather_spells", climate.weather_spells, ["latitude", "longitude", "kind", "start_date"]),
    ("observations_long", climate.observations_long, ["product", *SAMPLE, "parameter"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    assert_same_rows(job(spark, root), duck, reference_sql("gridweather.plans", name), key)


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_root, duck_odd, name, job, key):
    assert_same_rows(job(spark, odd_root), duck_odd, reference_sql("gridweather.plans", name), key)


def _rank_ok(values, q, p):
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == q]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_approx_hourly_quantiles_within_rank_error(spark, root, duck):
    got = climate.approx_hourly_quantiles(spark, root).collect()
    assert got
    cur = """SELECT * FROM obs_hourly QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude
             ORDER BY landed_at DESC, obs_id DESC) = 1"""
    for r in got:
        vals = [
            v[0]
            for v in duck.execute(
                f"""SELECT {r.measure} FROM ({cur}) WHERE CAST(timestamp AS DATE) = ? AND longitude BETWEEN 19.0 AND 32.0
                    AND latitude BETWEEN 59.8 AND 70.1 AND {r.measure} IS NOT NULL AND NOT isnan({r.measure})""",
                [r.date],
            ).fetchall()
        ]
        assert r.n == len(vals)
        for q, p in ((r.q10, 0.1), (r.q50, 0.5), (r.q90, 0.9)):
            assert _rank_ok(vals, q, p), (r, q, p)


def test_approx_distinct_points_close_to_exact(spark, root, duck):
    got = {(r.product, r.date): r for r in climate.approx_distinct_points(spark, root).collect()}
    exact = duck.execute(
        """SELECT 'hourly' p, CAST(timestamp AS DATE) d, count(*), count(DISTINCT (latitude, longitude)) FROM obs_hourly GROUP BY 1, 2
           UNION ALL SELECT 'synop', CAST(timestamp AS DATE), count(*), count(DISTINCT (latitude, longitude)) FROM obs_synop GROUP BY 1, 2
           UNION ALL SELECT 'daily', CAST(timestamp AS DATE), count(*), count(DISTINCT (latitude, longitude)) FROM obs_daily GROUP BY 1, 2
           UNION ALL SELECT 'kasvukausi', CAST(timestamp AS DATE), count(*), count(DISTINCT (latitude, longitude)) FROM obs_tempsum GROUP BY 1, 2
           UNION ALL SELECT 'snow', CAST(timestamp AS DATE), count(*), count(DISTINCT (latitude, longitude)) FROM obs_snow GROUP BY 1, 2"""
    ).fetchall()
    assert len(got) == len(exact)
    for p, d, n, k in exact:
        r = got[(p, d)]
        assert r.n_rows == n
        assert r.approx_points == k if k <= 100 else abs(r.approx_points - k) <= 0.05 * k


def test_approx_landing_lag_quantiles(spark, root, duck):
    got = climate.approx_landing_lag_quantiles(spark, root).where(F.col("table_name") == "obs_daily").collect()
    for r in got:
        vals = [
            v[0]
            for v in duck.execute(
                """SELECT (epoch_us(landed_at) - epoch_us(CAST(run_date + 1 AS TIMESTAMP))) / 1e6 FROM obs_daily
                   WHERE run_date = ?""",
                [r.run_date],
            ).fetchall()
        ]
        assert r.n == len(vals) and math.isclose(r.max_seconds, max(vals), rel_tol=1e-12)
        for q, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert any(math.isclose(q, v, rel_tol=1e-12) for v in vals)


def test_whole_hours_between_samples_are_filled(spark):
    """Samples made up for this test need not lie on whole hours."""
    times = {60.0: ["10:30", "12:30"], 61.0: ["10:00", "11:00", "13:00"], 62.0: ["10:50", "11:10"], 63.0: ["10:00", "14:00"]}
    rows = [(lat, 25.0, f"2024-05-10 {t}:00", 10.0 * k) for lat, at in times.items() for k, t in enumerate(at)]
    hourly = spark.createDataFrame(rows, "latitude double, longitude double, t string, Temperature double").withColumn("timestamp", F.col("t").cast("timestamp_ntz"))
    found = {(r["latitude"], r["timestamp"].hour): (round(r["filled"], 6), r["gap_hours"]) for r in climate.fill_hours(hourly).collect()}
    assert found == {(60.0, 11): (2.5, 1), (60.0, 12): (7.5, 1), (61.0, 12): (15.0, 1), (62.0, 11): (5.0, -1)}
