"""Hourly jobs against independent DuckDB SQL, plus merge properties."""

import pytest
from pyspark.sql import functions as F

from gridweather.operators.rollup import finalize_features, merge_partials
from gridweather.plans import hourly
from gridweather.sources.tables import read_product

R = 0.1 + 1e-9
ROUNDED = {"rel_humid_avg": R, "wind_speed_avg": R, "vapour_press": R}
SAMPLE = ["timestamp", "latitude", "longitude"]
DAY = ["date", "latitude", "longitude"]

CASES = [
    ("current_hourly_observations", hourly.current_hourly_observations, SAMPLE, {}),
    ("upsert_daily_observations", hourly.upsert_daily_observations, SAMPLE, {}),
    ("hourly_daily_features", hourly.hourly_daily_features, DAY, ROUNDED),
    ("hourly_daily_features_closed", hourly.hourly_daily_features_closed, ["run_date", *DAY], ROUNDED),
    ("partial_daily_agg", hourly.store_hourly_partials, ["run_date", *DAY], {}),
    ("merge_partial_aggs", hourly.merge_partial_aggs, DAY, ROUNDED),
    ("vapour_pressure_hourly", hourly.vapour_pressure_hourly, SAMPLE, {}),
    ("hourly_sample_counts", hourly.hourly_sample_counts, DAY, {}),
]


def test_any_split_of_partials_merges_to_the_same_rows(spark, root):
    partials = hourly.hourly_partials(spark, root)
    direct = finalize_features(merge_partials(partials))
    a = merge_partials(partials.where(F.dayofmonth("run_date") % 2 == 0))
    b = merge_partials(partials.where(F.dayofmonth("run_date") % 2 == 1))
    twice = finalize_features(merge_partials(a.unionByName(b)))
    assert direct.exceptAll(twice).count() == 0 and twice.exceptAll(direct).count() == 0


def test_batch_upsert_is_idempotent_and_order_free(spark, root):
    daily = read_product(spark, root, "daily")
    dates = [r[0] for r in daily.select("run_date").distinct().orderBy("run_date").collect()]
    target = None
    for d in reversed(dates):
        batch = daily.where(F.col("run_date") == d)
        target = hourly.merge_rows(target, batch)
        target = hourly.merge_rows(target, batch)
        target = target.checkpoint()
    once = hourly.merge_rows(None, daily)
    assert target.exceptAll(once).count() == 0 and once.exceptAll(target).count() == 0
