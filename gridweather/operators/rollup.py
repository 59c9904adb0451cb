"""Hourly-to-daily rollup of humidity, wind speed and vapour pressure.

The rollup is expressed as mergeable partial aggregates (min, max, sum, count
per point-day) so that batches, slices or micro-batches can be reduced
independently and merged later without the raw rows. Means are weighted by
sample, not by batch: merged sums are divided by merged counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.catalog import PRODUCTS
from gridweather.functions.values import all_present
from gridweather.functions.weather import round_half_even, utc_date, vapour_pressure

HOURLY_PARAMS = PRODUCTS["hourly"].params

PARTIAL_COLUMNS = (
    "rel_humid_min",
    "rel_humid_max",
    "rel_humid_sum",
    "rel_humid_count",
    "wind_speed_sum",
    "wind_speed_count",
    "vapour_press_sum",
    "vapour_press_count",
)

FEATURE_COLUMNS = ("rel_humid_avg", "rel_humid_max", "rel_humid_min", "wind_speed_avg", "vapour_press")


def complete_samples(hourly: DataFrame) -> DataFrame:
    """Drop hourly samples with any missing measure.

    All four measures count, so a missing Precipitation1h removes the sample
    although precipitation is never aggregated.
    """
    return hourly.where(all_present(HOURLY_PARAMS) & F.col("timestamp").isNotNull())


def with_day_and_vapour(hourly: DataFrame) -> DataFrame:
    """Add the UTC ``date`` of each sample and its vapour pressure."""
    return hourly.withColumn("date", utc_date("timestamp")).withColumn(
        "vapour_press", vapour_pressure("Temperature", "Humidity")
    )


def partial_daily_agg(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Partial aggregates per (keys..., date, latitude, longitude) from complete samples.

    Groups with no humidity get sum 0.0 and count 0, so a later merge and
    division give a NULL mean instead of failing.
    """
    s = with_day_and_vapour(samples)
    return s.groupBy(*keys, "date", "latitude", "longitude").agg(
        F.min("Humidity").alias("rel_humid_min"),
        F.max("Humidity").alias("rel_humid_max"),
        F.coalesce(F.sum("Humidity"), F.lit(0.0)).alias("rel_humid_sum"),
        F.count("Humidity").alias("rel_humid_count"),
        F.coalesce(F.sum("WindSpeedMS"), F.lit(0.0)).alias("wind_speed_sum"),
        F.count("WindSpeedMS").alias("wind_speed_count"),
        F.coalesce(F.sum("vapour_press"), F.lit(0.0)).alias("vapour_press_sum"),
        F.count("vapour_press").alias("vapour_press_count"),
    )


def merge_partials(partials: DataFrame, keys: Sequence[str] = ("date", "latitude", "longitude")) -> DataFrame:
    """Merge partial aggregates: min of mins, max of maxes, sums of sums and counts.

    The result has the partial schema again, so it can be merged any number
    of times (the merge is associative and commutative).
    """
    return partials.groupBy(*keys).agg(
        F.min("rel_humid_min").alias("rel_humid_min"),
        F.max("rel_humid_max").alias("rel_humid_max"),
        F.sum("rel_humid_sum").alias("rel_humid_sum"),
        F.sum("rel_humid_count").alias("rel_humid_count"),
        F.sum("wind_speed_sum").alias("wind_speed_sum"),
        F.sum("wind_speed_count").alias("wind_speed_count"),
        F.sum("vapour_press_sum").alias("vapour_press_sum"),
        F.sum("vapour_press_count").alias("vapour_press_count"),
    )


def finalize_features(
    merged: DataFrame,
    keys: Sequence[str] = ("date", "latitude", "longitude"),
    extra: Sequence[str] = (),
    rounded: bool = True,
) -> DataFrame:
    """Divide sums by counts, round means to one decimal (ties to even) and fix the column order.

    ``extra`` columns of the merged partials are passed through at the end;
    ``rounded=False`` keeps the exact means (for change detection).
    """

    def mean(s: str, n: str):
        m = F.try_divide(F.col(s), F.col(n).cast("double"))
        return round_half_even(m) if rounded else m

    return merged.select(
        *keys,
        mean("rel_humid_sum", "rel_humid_count").alias("rel_humid_avg"),
        F.col("rel_humid_max"),
        F.col("rel_humid_min"),
        mean("wind_speed_sum", "wind_speed_count").alias("wind_speed_avg"),
        mean("vapour_press_sum", "vapour_press_count").alias("vapour_press"),
        *extra,
    )


def daily_features(current_hourly: DataFrame, rounded: bool = True) -> DataFrame:
    """Daily features per (date, latitude, longitude) from current hourly rows.

    One aggregation (partial on the map side, final after one shuffle on the
    point-day key) replaces the slice-by-slice partials of a hand-driven loop.
    """
    return finalize_features(partial_daily_agg(complete_samples(current_hourly)), rounded=rounded)
