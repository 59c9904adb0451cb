"""Rounding of published means."""

from pyspark.sql import functions as F

from gridweather.functions.weather import round_half_even


def test_halves_go_to_the_even_digit(spark):
    rows = spark.createDataFrame([(0.25,), (-0.25,), (0.35,), (0.8500000000000001,), (None,)], "x double")
    assert [r[0] for r in rows.select(round_half_even("x")).collect()] == [0.2, -0.2, 0.4, 0.8, None]
    assert rows.select(F.round("x", 1)).first()[0] == 0.3
