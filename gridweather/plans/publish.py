"""Publishing the labelled outputs of one run date, many run dates or a rerun.

Each label has one CSV dataset for each run date; writes replace only the run
dates they hold, so reruns are safe and an empty output leaves older files
untouched. An output is stored once under the work folder: files, report and
returned rows all come from there, so its plan is not evaluated twice.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridweather.catalog import OUTPUT_LABELS, PRODUCTS
from gridweather.functions.weather import output_path
from gridweather.plans import outputs as plans
from gridweather.plans.outputs import DAILY_OUTPUT_COLUMNS, daily_output, in_window, product_output
from gridweather.session import output_root, scratch_dir
from gridweather.sinks.csv import read_outputs, write_outputs
from gridweather.sinks.tables import stored
from gridweather.sources.scans import lookback_window
from gridweather.sources.tables import read_product

log = logging.getLogger(__name__)

REPORT_SCHEMA = "label string, run_date date, path string, row_count bigint"


def run_outputs(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    start: Column | None = None,
    end: Column | None = None,
) -> dict[str, DataFrame]:
    """The four labelled outputs, optionally limited to a time window and a knowledge instant."""

    def obs(name: str) -> DataFrame:
        return in_window(read_product(spark, root, name), start, end)

    return {
        "daily": daily_output(obs("daily"), obs("hourly"), as_of=as_of),
        "3h": product_output(obs("synop"), PRODUCTS["synop"], as_of),
        "tempsum": product_output(obs("kasvukausi"), PRODUCTS["kasvukausi"], as_of),
        "snow": product_output(obs("snow"), PRODUCTS["snow"], as_of),
    }


def publish_rows(label: str, output: DataFrame, out_root: str) -> DataFrame:
    """Write one label's output by run date and return its rows, stored under the work folder."""
    rows = stored(output, f"output-{label}", "run_date")
    write_outputs(rows, out_root, label)
    return rows


def _publish_label(label: str, output: DataFrame, out_root: str) -> DataFrame:
    counts = publish_rows(label, output, out_root).groupBy("run_date").agg(F.count(F.lit(1)).alias("row_count"))
    path = output_path(F.lit(label), F.col("run_date"))
    return counts.select(F.lit(label).alias("label"), "run_date", path.alias("path"), "row_count")


def publish(spark: SparkSession, outputs: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each label's output by run date and return (label, run_date, path, row_count).

    Run dates without rows are absent from the report and nothing is written
    for them. A failed write raises. The report counts the stored rows. Labels
    are independent jobs writing to their own folders, so they are submitted
    together and one label's narrow stages use slots another leaves idle.
    """
    labels = [label for label in OUTPUT_LABELS if label in outputs]
    if not labels:
        return spark.createDataFrame([], REPORT_SCHEMA)
    with ThreadPoolExecutor(max_workers=len(labels)) as pool:
        futures = [pool.submit(_publish_label, label, outputs[label], out_root) for label in labels]
        reports = [f.result() for f in futures]
    return reduce(lambda a, b: a.unionByName(b), reports)


def daily_weather_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily output of every run date and return its rows."""
    return publish_rows("daily", plans.daily_weather_run(spark, root), output_root(spark))


def three_hour_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three-hourly output of every run date and return its rows."""
    return publish_rows("3h", plans.three_hour_run(spark, root), output_root(spark))


def tempsum_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the temperature sums of every run date and return their rows."""
    return publish_rows("tempsum", plans.tempsum_run(spark, root), output_root(spark))


def snow_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the snow water equivalents of every run date and return their rows."""
    return publish_rows("snow", plans.snow_run(spark, root), output_root(spark))


def backfill_daily(
    spark: SparkSession, root: str, start_date: str = "2024-05-10", end_date: str = "2024-05-24"
) -> DataFrame:
    """Publish the daily output of a range of run dates (inclusive), leaving all others as they are."""
    return publish_rows("daily", plans.backfill_daily(spark, root, start_date, end_date), output_root(spark))


def publish_run_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Write the four outputs for every run date and report what was written."""
    return publish(spark, run_outputs(spark, root), output_root(spark))


def scheduled_run(spark: SparkSession, root: str, as_of: str, out_root: str) -> DataFrame:
    """One scheduled run: D is two UTC days before ``as_of``; publish D's four outputs.

    ``as_of`` is read once and fixes both the window [D, D+1) and the rows
    that count (landed at or before it). Empty outputs are skipped with a
    warning; the report lists (label, run_date, row_count).
    """
    start, end = lookback_window(as_of)
    rep = publish(spark, run_outputs(spark, root, as_of=as_of, start=start, end=end), out_root)
    written = {r["label"] for r in rep.select("label").distinct().collect()}
    for label in OUTPUT_LABELS:
        if label not in written:
            log.warning("%s output for as_of %s had no viable rows; nothing written", label, as_of)
    return rep.select("label", "run_date", "row_count")


def scheduled_run_entry(spark: SparkSession, root: str, as_of: str = "2024-05-20 18:15:00") -> DataFrame:
    """The scheduled entry point with its default as-of instant."""
    return scheduled_run(spark, root, as_of, output_root(spark))


DAILY_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == "timestamp" else T.DoubleType()) for c in DAILY_OUTPUT_COLUMNS[:-1]]
    + [T.StructField("run_date", T.DateType())]
)


def overwrite_after_revisions(
    spark: SparkSession, root: str, out_root: str, cutoff: str, rerun_date: str
) -> DataFrame:
    """Publish every run date as known at ``cutoff``, then rerun one date from all rows.

    The rerun writes only that run date's partition; the other partitions are
    left byte-for-byte. Returns the whole published daily dataset.
    """
    daily = read_product(spark, root, "daily")
    hourly = read_product(spark, root, "hourly")
    publish(spark, {"daily": daily_output(daily, hourly, as_of=cutoff)}, out_root)
    lo = F.lit(rerun_date).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(rerun_date).cast("date"), 1).cast("timestamp_ntz")
    rerun = daily_output(in_window(daily, lo, hi), in_window(hourly, lo, hi))
    publish(spark, {"daily": rerun}, out_root)
    return read_outputs(spark, out_root, "daily", DAILY_CSV_SCHEMA)


def overwrite_run_output(
    spark: SparkSession, root: str, cutoff: str = "2024-05-12 00:00:00", rerun_date: str = "2024-05-10"
) -> DataFrame:
    """Rerun one run date after revised landings into a fresh output folder and return the dataset."""
    return overwrite_after_revisions(spark, root, scratch_dir(spark, "overwrite-run"), cutoff, rerun_date)
