"""Streaming publication of labelled outputs per run date.

Each micro-batch is merged into tables of current rows, partitioned by UTC date.
Only the dates that it touches are then read, computed anew and written over, so
late data replaces what a date had, and a batch's work doesn't grow with history.
Batches aren't cached. Each use of one reads its landed files again with all columns,
so the dates of all products in a batch are found together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridweather.catalog import PRODUCTS, obs_schema
from gridweather.functions.weather import in_region, utc_date
from gridweather.plans.outputs import daily_output_of_current, product_output_of_current
from gridweather.sinks.csv import clear_partitions, write_partitioned_csv
from gridweather.sinks.tables import merge_into, partition_values, read_merged, stored
from gridweather.streaming.common import last_state, write_epoch

#: The latest date that any stream has brought, and dates with news that aren't published yet.
PROGRESS_SCHEMA = T.StructType([T.StructField("newest", T.DateType()), T.StructField("waiting", T.ArrayType(T.DateType()))])


def _merge(batch: DataFrame, current: str, name: str, dates: list[dt.date] | None = None) -> list[dt.date]:
    """Merge landed rows of a product into its table below ``current``; the dates that they touch, if not given."""
    rows = batch.select(*obs_schema(PRODUCTS[name]).names, utc_date("timestamp").alias("date"))
    return merge_into(rows, f"{current}/{name}", "date", touched=dates)


def _dates(batch: DataFrame, names: Iterable[str]) -> dict[str, list[dt.date]]:
    """The dates that each product has rows of in a batch with a column for each product."""
    product = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in names])
    found = batch.select(product, F.coalesce(*[utc_date(f"{name}.timestamp") for name in names])).distinct().collect()
    return {name: [date for of, date in found if of == name] for name in names}


def _current(spark: SparkSession, current: str, name: str, dates: list[dt.date]) -> DataFrame:
    schema = T.StructType([*obs_schema(PRODUCTS[name]).fields, T.StructField("date", T.DateType())])
    return read_merged(spark, f"{current}/{name}", schema, "date", dates).drop("date")


def start_three_hour_output(stream: DataFrame, current: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep the 3h output per run date current from a stream of synop landings.

    A date whose last complete row loses a measure ends up without rows.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        dates = _merge(batch, current, "synop")
        out = stored(product_output_of_current(_current(batch.sparkSession, current, "synop", dates), PRODUCTS["synop"]), "output-3h")
        write_partitioned_csv(out, out_dir)
        clear_partitions(out, out_dir, "run_date", sorted(set(dates) - set(partition_values(out, "run_date"))))

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _publish(spark: SparkSession, current: str, out_dir: str, dates: list[dt.date]) -> None:
    if dates:
        write_partitioned_csv(daily_output_of_current(*[_current(spark, current, name, dates) for name in ("daily", "hourly")]), out_dir)


def start_daily_publication(
    daily_stream: DataFrame, hourly_stream: DataFrame, current: str, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Publish the daily output of each run date that new landings touch, once the date is closed.

    A date is closed when either stream has brought a row of a later one. Dates
    that wait for that are remembered with each micro-batch, so a restart knows
    them. :func:`close_publication` publishes what still waits when input has ended.

    Both landing streams are unioned into one stream, each row in its table's column, so a
    single query, with one checkpoint, orders their micro-batches. A date whose
    output becomes empty keeps its earlier files. Rows outside the region close
    dates like others, but aren't kept, since they are never published.
    """
    streams = {"daily": daily_stream, "hourly": hourly_stream}
    parts = [rows.select(F.struct(*obs_schema(PRODUCTS[name]).names).alias(name)) for name, rows in streams.items()]

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        before = last_state(spark, f"{current}/progress", PROGRESS_SCHEMA, epoch_id)
        dates = _dates(batch, streams)
        for name in streams:
            _merge(batch.where(F.col(name).isNotNull()).select(f"{name}.*").where(in_region()), current, name, dates[name])
        news = {d for touched in dates.values() for d in touched}
        waiting = news | set(before["waiting"] if before else [])
        newest = max([*news, *([before["newest"]] if before and before["newest"] else [])], default=None)
        _publish(spark, current, out_dir, sorted(d for d in waiting if d < newest))
        progress = spark.createDataFrame([(newest, sorted(d for d in waiting if d >= newest))], PROGRESS_SCHEMA)
        write_epoch(progress, f"{current}/progress", epoch_id)

    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def close_publication(spark: SparkSession, current: str, out_dir: str) -> None:
    """Publish the dates that still wait for a later one, because no more input will come."""
    last = last_state(spark, f"{current}/progress", PROGRESS_SCHEMA)
    _publish(spark, current, out_dir, last["waiting"] if last else [])
