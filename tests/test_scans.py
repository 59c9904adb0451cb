"""Time scans against DuckDB SQL and their bound semantics."""

import pytest
from pyspark.sql import functions as F

from gridweather.sources import scans
from tests.helpers import assert_same_rows, reference_sql

SAMPLE = ["timestamp", "latitude", "longitude"]


def _cases():
    return [
        ("scan_date_range", lambda s, r: scans.scan_date_range(s, r, "hourly", "2024-05-10", "2024-05-12"), SAMPLE),
        (
            "scan_time_range",
            lambda s, r: scans.scan_time_range(s, r, "synop", "2024-05-20 06:00:00", "2024-05-21 06:00:00"),
            SAMPLE,
        ),
        (
            "scan_time_slices",
            lambda s, r: scans.scan_time_slices(s, r, "2024-05-12 00:00:00", "2024-05-13 00:00:00"),
            ["slice_start", *SAMPLE],
        ),
        ("lookback_window_rows", lambda s, r: scans.lookback_window_rows(s, r, "2024-05-25 18:15:00"), SAMPLE),
    ]


@pytest.mark.parametrize("name,job,key", _cases(), ids=[c[0] for c in _cases()])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    assert_same_rows(job(spark, root), duck, reference_sql("gridweather.sources", name), key)


@pytest.mark.parametrize("name,job,key", _cases(), ids=[c[0] for c in _cases()])
def test_odd_rows(spark, odd_root, duck_odd, name, job, key):
    assert_same_rows(job(spark, odd_root), duck_odd, reference_sql("gridweather.sources", name), key)


def test_unknown_product_is_an_error(spark, root):
    with pytest.raises(ValueError):
        scans.scan_date_range(spark, root, "monthly", "2024-05-10", "2024-05-12")


def test_empty_half_open_range(spark, root):
    assert scans.scan_time_range(spark, root, "synop", "2024-05-20 06:00:00", "2024-05-20 06:00:00").count() == 0


def test_closed_slices_share_endpoints(spark):
    rows = spark.createDataFrame(
        [(f"2024-05-12 {h:02d}:00:00", 60.0, 25.0) for h in range(24)] + [("2024-05-13 00:00:00", 60.0, 25.0)],
        "ts string, latitude double, longitude double",
    ).select(F.col("ts").cast("timestamp_ntz").alias("timestamp"), "latitude", "longitude")
    half = scans.assign_slices(rows, "2024-05-12 00:00:00", "2024-05-13 00:00:00", "half_open")
    closed = scans.assign_slices(rows, "2024-05-12 00:00:00", "2024-05-13 00:00:00", "closed")
    assert half.count() == 24
    # hours 01..23 sit on two slices, both midnights on one
    assert closed.count() == 2 * 23 + 2
    short = scans.assign_slices(rows, "2024-05-12 00:00:00", "2024-05-12 02:30:00", "closed")
    ends = sorted({r.slice_end.strftime("%H:%M") for r in short.collect()})
    assert ends == ["01:00", "02:00", "02:30"]
