"""Means round to the nearest tenth, ties to the even one, after scaling in double precision."""

from pyspark.sql import functions as F

from gridweather.functions.weather import round_half_even


def test_ties_go_to_the_even_tenth(spark):
    cases = [(0.25, 0.2), (-0.25, -0.2), (0.75, 0.8), (0.35, 0.4), (0.8500000000000001, 0.8), (1.26, 1.3), (None, None)]
    got = spark.createDataFrame(cases, "x double, want double").select(round_half_even(F.col("x")), "want").collect()
    assert all(a == b for a, b in got), got
