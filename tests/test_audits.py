"""Audit reports against independent DuckDB SQL."""

import pytest

from gridweather.plans import audits
from tests.helpers import assert_same_rows, reference_sql

SAMPLE = ["timestamp", "latitude", "longitude"]
CASES = [
    ("landing_coverage", audits.landing_coverage, ["product", "date"]),
    ("missing_hourly_point_days", audits.missing_hourly_point_days, SAMPLE),
    ("late_landings", audits.late_landings, ["table_name", "date"]),
    ("revised_values", audits.revised_values, ["old_obs_id"]),
    ("duplicate_landings_report", audits.duplicate_landings_report, ["table_name", "run_date"]),
    ("incomplete_sample_report", audits.incomplete_sample_report, ["date"]),
    ("points_outside_region", audits.points_outside_region, ["latitude", "longitude"]),
    ("point_catalog", audits.point_catalog, ["latitude", "longitude"]),
    ("daily_vs_hourly_temperature_check", audits.daily_vs_hourly_temperature_check, SAMPLE),
    ("synop_vs_hourly_check", audits.synop_vs_hourly_check, SAMPLE),
    ("run_manifest", audits.run_manifest, ["table_name", "run_date"]),
    ("out_of_range_values", audits.out_of_range_values, ["table", *SAMPLE, "parameter"]),
    ("run_gaps", audits.run_gaps, ["table", "run_date"]),
    ("hourly_vs_daily_precipitation_check", audits.hourly_vs_daily_precipitation_check, SAMPLE),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    assert_same_rows(job(spark, root), duck, reference_sql("gridweather.plans", name), key)


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_root, duck_odd, name, job, key):
    assert_same_rows(job(spark, odd_root), duck_odd, reference_sql("gridweather.plans", name), key)
