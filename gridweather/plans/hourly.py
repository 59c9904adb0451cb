"""Jobs over the hourly product: current table, rollups, mergeable partials.

The daily features are one aggregation over current, complete hourly samples.
Mergeable partials (per landing batch) let later jobs merge stored state
without the raw rows; the inclusive-slice rollup reproduces a collector that
requests 24 one-hour slices per run date with both ends included, so shared
endpoints are counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.catalog import PRODUCTS
from gridweather.functions.time import micros_between
from gridweather.functions.values import missing, nan_to_null
from gridweather.functions.weather import round_half_even, utc_date, vapour_pressure
from gridweather.operators.current import current_rows, latest_by_key, nan_as_null
from gridweather.operators.rollup import (
    complete_samples,
    daily_features,
    finalize_features,
    merge_partials,
    partial_daily_agg,
)
from gridweather.session import output_root, table_of
from gridweather.sinks.tables import merge_into, partition_values, read_merged, replace_partitions, stored
from gridweather.sources.tables import read_product

HOURLY = PRODUCTS["hourly"]


def current_hourly_observations(spark: SparkSession, root: str) -> DataFrame:
    """One current row per hour and grid point, NaN returned as NULL; merged into the current table by UTC date."""
    cur = current_rows(read_product(spark, root, "hourly"))
    cols = ["timestamp", "latitude", "longitude", *HOURLY.params, "obs_id", "run_date", "landed_at"]
    rows = stored(nan_as_null(cur, HOURLY.params).select(*cols), "current-hourly")
    merge_into(rows.withColumn("date", utc_date("timestamp")), f"{output_root(spark)}/current/{HOURLY.table}", "date")
    return rows


def merge_rows(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into a target keyed by sample: a newer landing (then larger id) replaces.

    The merge is a latest-by-key over the union, so it is idempotent (a batch
    applied twice changes nothing) and independent of batch order.
    """
    rows = batch if target is None else target.unionByName(batch)
    return latest_by_key(rows)


def upsert_landings(landings: DataFrame, target: str) -> DataFrame:
    """Merge landings into the table ``target``, one run date after the other, and return the table.

    The landings are dealt by run date once, so each merge reads its own rows. A
    stopped job can be run again on the same target: what it had merged stays, and
    merging that again changes nothing.
    """
    landed = stored(landings.withColumn("date", utc_date("timestamp")), "landings", "run_date")
    for run_date in sorted(partition_values(landed, "run_date")):
        merge_into(landed.where(F.col("run_date") == F.lit(run_date)), target, "date")
    return read_merged(landed.sparkSession, target, landed.schema, "date").select(*landings.columns)


def upsert_daily_observations(spark: SparkSession, root: str) -> DataFrame:
    """The table of current daily observations, after merging all landings under ``root`` in order (NaN kept)."""
    return upsert_landings(read_product(spark, root, "daily"), table_of(spark, root, "obs_daily"))


def hourly_daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily humidity, wind and vapour-pressure features per point from complete current hours."""
    return daily_features(current_rows(read_product(spark, root, "hourly")))


def closed_slice_features(current_hourly: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Rollup under 24 inclusive one-hour slices per run date.

    A sample at offset x hours from run date D (0 <= x <= 24) lies in every
    slice [D+h, D+h+1] with h in 0..23 that contains it: twice when x is a
    whole hour strictly inside the day, once otherwise. The multiplicity
    weights sums and counts instead of duplicating rows.
    """
    s = complete_samples(current_hourly)
    day = utc_date("timestamp")
    is_midnight = F.col("timestamp") == day.cast("timestamp_ntz")
    cands = s.withColumn(
        "run_date",
        F.explode(F.when(is_midnight, F.array(day, F.date_sub(day, 1))).otherwise(F.array(day))),
    )
    # One row per day of the calendar: broadcast, so that samples aren't dealt by date alone.
    cands = cands.join(F.broadcast(run_dates.select("run_date").distinct()), "run_date", "left_semi")
    secs = micros_between(F.col("run_date"), F.col("timestamp"))
    whole_hour = secs % F.lit(3_600_000_000) == 0
    inner = (secs > 0) & (secs < F.lit(24 * 3_600_000_000))
    w = F.when(whole_hour & inner, F.lit(2)).otherwise(F.lit(1))
    vp = vapour_pressure("Temperature", "Humidity")
    agg = cands.withColumn("w", w).withColumn("vp", vp).groupBy(
        "run_date", utc_date("timestamp").alias("date"), "latitude", "longitude"
    ).agg(
        F.sum(F.col("w") * F.col("Humidity")).alias("h_sum"),
        F.sum("w").alias("n"),
        F.max("Humidity").alias("rel_humid_max"),
        F.min("Humidity").alias("rel_humid_min"),
        F.sum(F.col("w") * F.col("WindSpeedMS")).alias("w_sum"),
        F.sum(F.when(F.col("vp").isNotNull(), F.col("w") * F.col("vp"))).alias("vp_sum"),
        F.sum(F.when(F.col("vp").isNotNull(), F.col("w"))).alias("vp_n"),
    )
    return agg.select(
        "run_date",
        "date",
        "latitude",
        "longitude",
        round_half_even(F.col("h_sum") / F.col("n")).alias("rel_humid_avg"),
        "rel_humid_max",
        "rel_humid_min",
        round_half_even(F.col("w_sum") / F.col("n")).alias("wind_speed_avg"),
        round_half_even(F.try_divide(F.col("vp_sum"), F.col("vp_n").cast("double"))).alias("vapour_press"),
    )


def hourly_daily_features_closed(spark: SparkSession, root: str) -> DataFrame:
    """The rollup a collector with inclusive slice ends produces, per run date."""
    raw = read_product(spark, root, "hourly")
    return closed_slice_features(current_rows(raw), raw.select("run_date"))


def hourly_partials(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable partial aggregates per landing batch (run_date), date and point, repeats included."""
    return partial_daily_agg(complete_samples(read_product(spark, root, "hourly")), keys=("run_date",))


def store_hourly_partials(spark: SparkSession, root: str) -> DataFrame:
    """Keep the partials of each landing batch, so later jobs merge them without raw rows, and return them."""
    partials = stored(hourly_partials(spark, root), "hourly-partials")
    replace_partitions(partials, f"{output_root(spark)}/partials/{HOURLY.table}", "run_date")
    return partials


def merged_features(partials: DataFrame) -> DataFrame:
    """Daily features from any set of stored partials, with the merged humidity count."""
    return finalize_features(merge_partials(partials), extra=("rel_humid_count",))


def merge_partial_aggs(spark: SparkSession, root: str) -> DataFrame:
    """Daily features merged from per-batch partials, weighted by sample."""
    return merged_features(hourly_partials(spark, root))


def vapour_pressure_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Actual vapour pressure (hPa) of every current hourly observation, unrounded."""
    cur = current_rows(read_product(spark, root, "hourly"))
    return cur.select(
        "timestamp",
        "latitude",
        "longitude",
        vapour_pressure(nan_to_null("Temperature"), nan_to_null("Humidity")).alias("vapour_press"),
    )


def hourly_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples, complete samples and missing hours per point and day."""
    cur = current_rows(read_product(spark, root, "hourly"))
    incomplete = F.lit(False)
    for c in HOURLY.params:
        incomplete = incomplete | missing(c)
    return cur.groupBy(utc_date("timestamp").alias("date"), "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(~incomplete, 1)).alias("n_complete"),
        (F.lit(24) - F.countDistinct(F.hour("timestamp"))).cast("long").alias("n_missing_hours"),
    )
