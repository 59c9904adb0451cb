"""Results do not depend on the session time zone (stored times are zone-less UTC)."""

import pytest

from gridweather.functions.time import epoch_micros
from gridweather.plans import audits, climate, hourly, outputs
from gridweather.sources import scans

JOBS = [
    outputs.daily_weather_run,
    hourly.hourly_daily_features_closed,
    scans.scan_time_slices,
    audits.late_landings,
    climate.hourly_gap_interpolation,
    climate.approx_landing_lag_quantiles,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_zone(spark, root, job, request):
    utc = job(spark, root).collect()
    request.getfixturevalue("other_zone")
    there = job(spark, root).collect()
    assert sorted(map(tuple, utc), key=repr) == sorted(map(tuple, there), key=repr)


def test_epoch_micros_across_a_daylight_saving_change(spark, other_zone):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("2024-03-10 01:30:00",), ("2024-03-10 02:30:00",), ("2024-03-10 03:30:00.25",)], "t string")
    got = [r[0] for r in df.select(epoch_micros(F.col("t").cast("timestamp_ntz"))).collect()]
    base = 1710034200 * 1_000_000
    assert got == [base, base + 3_600_000_000, base + 7_200_250_000]
