"""Warnings and the water balance against independent DuckDB SQL, and weather of sites that report nothing."""

import pytest

from gridweather.catalog import PRODUCTS, obs_schema
from gridweather.plans import warnings, water
from gridweather.plans.sites import site_weather
from tests.helpers import assert_same_rows, reference_sql

CASES = [
    ("evapotranspiration_water_balance", water.evapotranspiration_water_balance, ["timestamp", "latitude", "longitude"]),
    ("forest_fire_danger", warnings.forest_fire_danger, ["date", "latitude", "longitude"]),
    ("late_blight_risk", warnings.late_blight_risk, ["date", "latitude", "longitude"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, odd_root, duck_odd, name, job, key):
    for path, con in ((root, duck), (odd_root, duck_odd)):
        assert_same_rows(job(spark, path), con, reference_sql("gridweather.plans", name), key)


def test_sites_take_the_nearest_point_that_reports_all(spark):
    """Rows made up for this test: the nearer point lacks a measure at the second time."""
    measures = (5.0, 1.0, 9.0, 0.0, 4.0, 12.0, 0.3)
    rows = [(k, f"2024-05-{day} 00:00:00", lat, 25.0, *(values or measures)) for k, (day, lat, values) in enumerate([("10", 60.0, None), ("10", 61.0, None), ("11", 60.0, (None, *measures[1:])), ("11", 61.0, None)])]
    names = obs_schema(PRODUCTS["daily"]).names[:-2]
    daily = spark.createDataFrame(rows, f"obs_id long, timestamp string, {', '.join(f'{c} double' for c in names[2:])}").selectExpr("cast(timestamp as timestamp_ntz) as timestamp", *names[2:], "obs_id", "current_date() as run_date", "localtimestamp() as landed_at")
    sites = spark.createDataFrame([(1, 60.1, 25.0), (2, 60.1, 25.0), (3, None, 25.0)], "site_id long, site_latitude double, site_longitude double")
    found = sorted((r["site_id"], r["timestamp"].day, r["latitude"]) for r in site_weather(sites, daily).collect())
    assert found == [(1, 10, 60.0), (1, 11, 61.0), (2, 10, 60.0), (2, 11, 61.0)]
