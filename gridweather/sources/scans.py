"""Time-based scans of current observations.

Bounds are either ``half_open`` (start <= t < end, the default: every sample
counted once) or ``closed`` (start <= t <= end, what a service that returns
both ends of a request gives). Time predicates are on the stored timestamp, so
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.catalog import product
from gridweather.functions.time import micros_between
from gridweather.operators.current import current_rows, nan_as_null
from gridweather.sources.tables import read_product

BOUNDS = ("half_open", "closed")


def _check_bounds(bounds: str) -> None:
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}, not {bounds!r}")


def between_bounds(ts: Column, start: Column, end: Column, bounds: str = "half_open") -> Column:
    _check_bounds(bounds)
    upper = ts <= end if bounds == "closed" else ts < end
    return (ts >= start) & upper


def scan_time_range(
    spark: SparkSession,
    root: str,
    name: str = "synop",
    start: str = "2024-05-20 06:00:00",
    end: str = "2024-05-21 06:00:00",
    bounds: str = "half_open",
) -> DataFrame:
    """Current rows of a product between two instants given to the second, NaN as NULL."""
    p = product(name)
    _check_bounds(bounds)
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    raw = read_product(spark, root, name).where(between_bounds(F.col("timestamp"), s, e, bounds))
    cur = current_rows(raw).select("timestamp", "latitude", "longitude", *p.params)
    return nan_as_null(cur, p.params)


def scan_date_range(
    spark: SparkSession,
    root: str,
    name: str = "hourly",
    start_date: str = "2024-05-10",
    end_date: str = "2024-05-12",
    bounds: str = "half_open",
) -> DataFrame:
    """Current rows of a product from midnight of start_date to midnight of end_date."""
    return scan_time_range(spark, root, name, f"{start_date} 00:00:00", f"{end_date} 00:00:00", bounds)


def time_slices(start: Column, end: Column, step_minutes: int = 60) -> Column:
    """Array of (slice_start, slice_end) structs: consecutive steps from start, the last clamped to end."""
    step = F.expr(f"INTERVAL {step_minutes} MINUTES")
    starts = F.filter(F.sequence(start, end, step), lambda s: s < end)
    return F.transform(starts, lambda s: F.struct(s.alias("slice_start"), F.least(s + step, end).alias("slice_end")))


def assign_slices(
    rows: DataFrame, start: str, end: str, bounds: str = "half_open", step_minutes: int = 60
) -> DataFrame:
    """Pair each row with every slice containing it.

    Slice ids are computed arithmetically from the timestamp instead of
    joining rows with a slice table: the slice whose start is at or before the
    timestamp, plus, under closed bounds, the previous slice when the row sits
    exactly on a shared endpoint. No join and no shuffle.
    """
    _check_bounds(bounds)
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    step_us = step_minutes * 60_000_000
    in_range = between_bounds(F.col("timestamp"), s, e, "closed")
    r = rows.where(in_range)
    off = micros_between(s, F.col("timestamp"))
    idx = F.floor(off / F.lit(step_us)).cast("long")
    n_slices = F.ceil(micros_between(s, e) / F.lit(step_us)).cast("long")
    on_edge = (off % F.lit(step_us) == 0) & (idx > 0)
    if bounds == "closed":
        ids = F.when(on_edge, F.array(idx - 1, idx)).otherwise(F.array(idx))
    else:
        ids = F.array(idx)
    ex = r.withColumn("_k", F.explode(ids)).where((F.col("_k") >= 0) & (F.col("_k") < n_slices))
    slice_start = F.timestamp_add("MINUTE", F.col("_k") * F.lit(step_minutes), s)
    slice_end = F.least(F.timestamp_add("MINUTE", (F.col("_k") + 1) * F.lit(step_minutes), s), e)
    ex = ex.withColumn("slice_start", slice_start).withColumn("slice_end", slice_end)
    if bounds == "closed":
        keep = F.col("timestamp") <= F.col("slice_end")
    else:
        keep = F.col("timestamp") < F.col("slice_end")
    return ex.where(keep & (F.col("timestamp") >= F.col("slice_start"))).drop("_k")


def scan_time_slices(
    spark: SparkSession,
    root: str,
    start: str = "2024-05-12 00:00:00",
    end: str = "2024-05-13 00:00:00",
    bounds: str = "half_open",
) -> DataFrame:
    """Current hourly rows assigned to one-hour slices of [start, end]."""
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    raw = read_product(spark, root, "hourly").where(between_bounds(F.col("timestamp"), s, e, "closed"))
    cur = current_rows(raw).select("timestamp", "latitude", "longitude")
    return assign_slices(cur, start, end, bounds).select(
        "slice_start", "slice_end", "timestamp", "latitude", "longitude"
    )


def lookback_window(as_of: str) -> tuple[Column, Column]:
    """Run window of a scheduled run: midnight two UTC days before as_of to midnight one day before.

    as_of is read once, so a run crossing midnight still uses one window.
    """
    d = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp_ntz")), 2)
    return d.cast("timestamp_ntz"), F.date_add(d, 1).cast("timestamp_ntz")


def lookback_window_rows(spark: SparkSession, root: str, as_of: str = "2024-05-25 18:15:00") -> DataFrame:
    """Current hourly rows of the run window, choosing the current row among rows landed by as_of."""
    start, end = lookback_window(as_of)
    raw = read_product(spark, root, "hourly").where(between_bounds(F.col("timestamp"), start, end))
    cur = current_rows(raw, as_of)
    p = product("hourly")
    return nan_as_null(cur, p.params).select("obs_id", "timestamp", "latitude", "longitude", *p.params)
