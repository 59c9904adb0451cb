"""Incremental daily rollup of hourly landings, with state by UTC date.

The state is a merged table of current samples, partitioned by UTC date: repeats
and superseded versions aren't kept. A micro-batch is merged into its dates; these
dates' features are then computed anew from the state and replace the old ones,
even in a day that is long closed. Other dates are neither read nor written, so a
batch costs as much after years as on the first day. Both steps can be repeated, so
a batch that is processed again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridweather.catalog import PRODUCTS, obs_schema
from gridweather.functions.weather import utc_date
from gridweather.operators.rollup import FEATURE_COLUMNS, daily_features
from gridweather.sinks.tables import merge_into, put_partitions, read_merged

_DATE = T.StructField("date", T.DateType())
SAMPLES_SCHEMA = T.StructType([*obs_schema(PRODUCTS["hourly"]).fields, _DATE])
FEATURES_SCHEMA = T.StructType([_DATE, *[T.StructField(c, T.DoubleType()) for c in ("latitude", "longitude", *FEATURE_COLUMNS)]])


def start_daily_rollup(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep daily features per point up to date in ``target`` from a stream of hourly landings."""

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        samples = batch.select(*obs_schema(PRODUCTS["hourly"]).names, utc_date("timestamp").alias("date"))
        dates = merge_into(samples, f"{target}/samples", "date")
        current = read_merged(spark, f"{target}/samples", SAMPLES_SCHEMA, "date", dates)
        put_partitions(daily_features(current), f"{target}/features", "date", dates)

    return stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def daily_rollup_table(spark: SparkSession, target: str) -> DataFrame:
    """The features of every point and date that has a complete sample."""
    return read_merged(spark, f"{target}/features", FEATURES_SCHEMA, "date")
