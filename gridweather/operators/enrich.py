"""Attach hourly features to daily observations and drop incomplete output rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.catalog import PRODUCTS
from gridweather.functions.values import all_present
from gridweather.functions.weather import utc_date
from gridweather.operators.rollup import FEATURE_COLUMNS

DAILY_PARAMS = PRODUCTS["daily"].params


def enrich_daily(daily: DataFrame, features: DataFrame) -> DataFrame:
    """Left equi-join of daily rows to features on UTC date and exact coordinates.

    Coordinates match as exact doubles (no snapping). Both sides grow with
    points x days, so no broadcast is forced; the planner picks the strategy
    from runtime sizes (AQE). The output keeps the daily columns first, then
    the five features, without the helper date.
    """
    d = daily.withColumn("date", utc_date("timestamp"))
    joined = d.join(features, on=["date", "latitude", "longitude"], how="left")
    daily_cols = [c for c in daily.columns]
    return joined.select(*daily_cols, *FEATURE_COLUMNS)


def drop_incomplete(df: DataFrame, columns) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL or NaN."""
    return df.where(all_present(columns))


def with_run_date(df: DataFrame) -> DataFrame:
    """run_date is the UTC date of the sample timestamp."""
    return df.withColumn("run_date", F.to_date("timestamp"))
