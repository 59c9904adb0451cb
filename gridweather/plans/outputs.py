"""The four published outputs of a run and their building blocks.

For every run date D (the UTC date of each sample):

* ``daily``   - current daily rows in the region with all seven measures,
  inner-joined to hourly features of the same point and date;
* ``3h``      - current synop rows in the region with no missing measure;
* ``tempsum`` - current effective temperature sums in the region;
* ``snow``    - current snow water equivalents in the region.

The builders take DataFrames so the same plans serve one run date, a backfill
of many dates, a knowledge instant (``as_of``) or a stream's micro-batch; the
``*_run`` jobs bind them to the landed tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.catalog import PRODUCTS, Product
from gridweather.functions.values import all_present, nan_to_null
from gridweather.functions.weather import in_region, utc_date
from gridweather.operators.current import current_rows
from gridweather.operators.enrich import enrich_daily
from gridweather.operators.rollup import FEATURE_COLUMNS, daily_features
from gridweather.sources.tables import read_product

DAILY_PARAMS = PRODUCTS["daily"].params
DAILY_OUTPUT_COLUMNS = ("timestamp", "latitude", "longitude", *DAILY_PARAMS, *FEATURE_COLUMNS, "run_date")


def in_window(df: DataFrame, start: str | Column | None, end: str | Column | None) -> DataFrame:
    """Samples with start <= timestamp < end (either bound optional); pushed into the scan."""
    if start is not None:
        s = F.lit(start).cast("timestamp_ntz") if isinstance(start, str) else start
        df = df.where(F.col("timestamp") >= s)
    if end is not None:
        e = F.lit(end).cast("timestamp_ntz") if isinstance(end, str) else end
        df = df.where(F.col("timestamp") < e)
    return df


def daily_output(
    daily_obs: DataFrame, hourly_obs: DataFrame, as_of: str | Column | None = None, rounded: bool = True
) -> DataFrame:
    """The ``daily`` output for every run date present in the inputs.

    Filters on the region and the knowledge instant reach both Parquet scans.
    The hourly side is restricted to the region too: features of points
    outside it could never join a published daily row.
    """
    return daily_output_of_current(current_rows(daily_obs, as_of), current_rows(hourly_obs.where(in_region()), as_of), rounded)


def daily_output_of_current(current_daily: DataFrame, current_hourly: DataFrame, rounded: bool = True) -> DataFrame:
    """The ``daily`` output of rows that are current already, such as those of a merged table."""
    daily = (
        current_daily.where(in_region())
        .where(all_present(DAILY_PARAMS))
        .select("timestamp", "latitude", "longitude", *DAILY_PARAMS)
    )
    feats = daily_features(current_hourly.where(in_region()), rounded=rounded)
    joined = enrich_daily(daily, feats).where(all_present(FEATURE_COLUMNS))
    return joined.withColumn("run_date", utc_date("timestamp")).select(*DAILY_OUTPUT_COLUMNS)


def product_output(obs: DataFrame, p: Product, as_of: str | Column | None = None) -> DataFrame:
    """Current rows of a product inside the region with every parameter present, plus run_date."""
    return product_output_of_current(current_rows(obs.where(in_region()), as_of), p)


def product_output_of_current(current: DataFrame, p: Product) -> DataFrame:
    """The output of a product from rows that are current already, such as those of a merged table."""
    cur = current.where(in_region()).where(all_present(p.params))
    return cur.select("timestamp", "latitude", "longitude", *p.params, utc_date("timestamp").alias("run_date"))


def enriched_daily_left(daily_obs: DataFrame, hourly_obs: DataFrame) -> DataFrame:
    """All current daily rows with features attached, NULL where no complete hourly sample exists."""
    daily = current_rows(daily_obs).select("timestamp", "latitude", "longitude", *DAILY_PARAMS)
    return enrich_daily(daily, daily_features(current_rows(hourly_obs)))


def with_tempsum_and_snow(daily_out: DataFrame, tempsum_obs: DataFrame, snow_obs: DataFrame) -> DataFrame:
    """Add effective temperature sum and snow water equivalent of the same sample to daily output rows."""
    key = ["timestamp", "latitude", "longitude"]
    ts = current_rows(tempsum_obs.where(in_region())).select(
        *key, nan_to_null("EffectiveTemperatureSum").alias("EffectiveTemperatureSum")
    )
    sn = current_rows(snow_obs.where(in_region())).select(
        *key, nan_to_null("WaterEquivalentOfSnow").alias("WaterEquivalentOfSnow")
    )
    out = daily_out.join(ts, key, "left").join(sn, key, "left")
    cols = [c for c in DAILY_OUTPUT_COLUMNS if c != "run_date"]
    return out.select(*cols, "EffectiveTemperatureSum", "WaterEquivalentOfSnow", "run_date")


# Jobs over the landed tables under ``root``.


def daily_weather_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather joined to hourly features, every run date, incomplete rows dropped."""
    return daily_output(read_product(spark, root, "daily"), read_product(spark, root, "hourly"))


def three_hour_run(spark: SparkSession, root: str) -> DataFrame:
    """Three-hourly synop output of every run date."""
    return product_output(read_product(spark, root, "synop"), PRODUCTS["synop"])


def tempsum_run(spark: SparkSession, root: str) -> DataFrame:
    """Effective temperature sum output of every run date."""
    return product_output(read_product(spark, root, "kasvukausi"), PRODUCTS["kasvukausi"])


def snow_run(spark: SparkSession, root: str) -> DataFrame:
    """Snow water equivalent output of every run date."""
    return product_output(read_product(spark, root, "snow"), PRODUCTS["snow"])


def enrich_daily_left(spark: SparkSession, root: str) -> DataFrame:
    """Every current daily row with hourly features, before incomplete rows are dropped."""
    return enriched_daily_left(read_product(spark, root, "daily"), read_product(spark, root, "hourly"))


def daily_with_tempsum_and_snow(spark: SparkSession, root: str) -> DataFrame:
    """The daily output widened with the tempsum and snow values of the same sample."""
    out = daily_weather_run(spark, root)
    return with_tempsum_and_snow(out, read_product(spark, root, "kasvukausi"), read_product(spark, root, "snow"))


def backfill_daily(
    spark: SparkSession, root: str, start_date: str = "2024-05-10", end_date: str = "2024-05-24"
) -> DataFrame:
    """The daily output of run dates start_date..end_date (inclusive) in one job.

    A date's features come only from samples of that UTC date, so the range
    job equals running each date alone; the time window reaches both scans.
    """
    lo = F.lit(start_date).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp_ntz")
    daily = in_window(read_product(spark, root, "daily"), lo, hi)
    hourly = in_window(read_product(spark, root, "hourly"), lo, hi)
    return daily_output(daily, hourly)
