"""Warnings for people who work outdoors: forest fires, and late blight in potatoes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.functions.values import nan_to_null
from gridweather.functions.weather import in_region, utc_date
from gridweather.operators.current import current_rows
from gridweather.operators.series import running_sum
from gridweather.sources.tables import read_product

POINT = ["latitude", "longitude"]


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Degrees at which air of this temperature and relative humidity (above 0) is saturated."""
    g = F.ln(humidity / 100) + F.try_divide(F.lit(17.27) * temperature, temperature + F.lit(237.3))
    return F.try_divide(F.lit(237.3) * g, F.lit(17.27) - g)


def fire_danger(synop: DataFrame, daily: DataFrame, wet_mm: float = 3.0) -> DataFrame:
    """(date, latitude, longitude, fire_index) from current rows: how far each point has dried out since it last rained.

    A dry afternoon adds its temperature times how far that is above the dew point;
    ``wet_mm`` of rain in a day start from 0. Days without data change nothing.
    """
    t, h = F.col("Temperature"), F.col("Humidity")
    finite = lambda c: F.abs(nan_to_null(c)) < float("inf")
    noon = synop.where((F.hour("timestamp") == 12) & (F.col("timestamp") == F.timestamp_add("HOUR", F.lit(12), utc_date("timestamp").cast("timestamp_ntz"))))
    drying = F.when((t <= 0) | (h >= 100), 0.0).otherwise(t * (t - dew_point(t, h)))
    dry = noon.where(in_region() & finite("Temperature") & finite("Humidity") & (h > 0)).select(utc_date("timestamp").alias("date"), *POINT, drying.alias("drying"), F.lit(0).alias("wet"))
    rain = daily.where(in_region() & (nan_to_null("Precipitation24h") >= wet_mm)).select(utc_date("timestamp").alias("date"), *POINT, F.lit(None).cast("double").alias("drying"), F.lit(1).alias("wet"))
    days = dry.unionByName(rain).groupBy("date", *POINT).agg(F.sum("drying").alias("drying"), F.max("wet").alias("wet"))
    month = lambda: F.year("date") * 12 + F.month("date")
    spells = running_sum(days, POINT, "date", month(), "wet", "spell").withColumn("adds", F.when(F.col("wet") == 0, F.col("drying")))
    return running_sum(spells, [*POINT, "spell"], "date", month(), "adds", "fire_index").where(F.col("drying").isNotNull()).select("date", *POINT, "fire_index")


def blight_risk(hourly: DataFrame, warm: float = 10.0, humid: float = 90.0, hours: int = 6) -> DataFrame:
    """(date, latitude, longitude, temp_min, humid_hours, risk) from current rows: risk after two warm, humid days in a row."""
    wet_hour = F.when(nan_to_null("Humidity") >= humid, F.call_function("shiftleft", F.lit(1), F.hour("timestamp")))
    days = hourly.where(in_region()).groupBy(utc_date("timestamp").alias("date"), *POINT).agg(
        F.min(nan_to_null("Temperature")).alias("temp_min"), F.coalesce(F.bit_count(F.bit_or(wet_hour)), F.lit(0)).cast("long").alias("humid_hours")
    )
    favourable = F.coalesce((F.col("temp_min") >= warm) & (F.col("humid_hours") >= hours), F.lit(False))
    day_after = days.where(favourable).select(F.date_add("date", 1).alias("date"), *POINT, F.lit(True).alias("before"))
    risk = favourable & F.coalesce("before", F.lit(False))
    return days.join(day_after, ["date", *POINT], "left").select("date", *POINT, "temp_min", "humid_hours", risk.alias("risk"))


def forest_fire_danger(spark: SparkSession, root: str) -> DataFrame:
    """Forest fire danger of every point and date with a noon observation."""
    return fire_danger(current_rows(read_product(spark, root, "synop")), current_rows(read_product(spark, root, "daily")))


def late_blight_risk(spark: SparkSession, root: str) -> DataFrame:
    """Late blight risk of every point and date with hourly observations."""
    return blight_risk(current_rows(read_product(spark, root, "hourly")))
