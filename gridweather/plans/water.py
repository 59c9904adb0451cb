"""The water balance of each grid point through the season, to follow drought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.functions.evaporation import reference_evapotranspiration
from gridweather.operators.series import running_sum
from gridweather.plans.outputs import daily_output
from gridweather.sources.tables import read_product

POINT = ["latitude", "longitude"]


def water_balance(daily_weather: DataFrame) -> DataFrame:
    """Evapotranspiration of each row of the daily output, and precipitation less evapotranspiration up to it.

    Days without evapotranspiration add nothing; before the first day with one the balance is NULL.
    """
    names = ("MinimumTemperature24h", "MaximumTemperature24h", "DailyGlobalRadiation", "wind_speed_avg", "vapour_press", "latitude", "timestamp")
    days = daily_weather.select("timestamp", *POINT, "Precipitation24h", reference_evapotranspiration(*map(F.col, names)).alias("et0"))
    days = days.withColumn("gain", F.col("Precipitation24h") - F.col("et0")).withColumn("counts", F.col("et0").isNotNull().cast("int"))
    month = lambda: F.year("timestamp") * 12 + F.month("timestamp")
    summed = running_sum(running_sum(days, POINT, "timestamp", month(), "gain", "total"), POINT, "timestamp", month(), "counts", "n")
    return summed.select("timestamp", *POINT, "Precipitation24h", "et0", F.when(F.col("n") > 0, F.col("total")).alias("water_balance"))


def evapotranspiration_water_balance(spark: SparkSession, root: str) -> DataFrame:
    """The water balance of every point with daily weather, from unrounded hourly means."""
    return water_balance(daily_output(read_product(spark, root, "daily"), read_product(spark, root, "hourly"), rounded=False))
