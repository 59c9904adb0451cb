"""Per-series neighbours and running sums that stay safe on a hot key.

A series is the rows of one key (a grid point) ordered by one column (time).
``Window.partitionBy(key).orderBy(time)`` sends a whole series to one task, so
a key holding a large share of all rows would run alone. These operators split
every series into buckets (the days or months of a point):

* the ordered window runs per (key, bucket), which bounds each window
  partition by the samples of one bucket;
* only one row per bucket (its first row, or its total) goes through the
  per-key window over buckets, so a hot key adds one row per bucket there, not
  one per sample;
* the bucket-level rows join back on (key, bucket), the hash partitioning the
  first window already produced, so the large side is not shuffled again.

``order`` must be non-NULL and unique within a key; the bucket must be a
non-decreasing function of ``order`` (a day or month of a timestamp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_series_bucket"


def next_in_series(
    df: DataFrame, key: Sequence[str], order: str, bucket: Column, cols: Sequence[str], prefix: str = "next_"
) -> DataFrame:
    """Add ``prefix + order`` and ``prefix + c`` for each ``c`` in ``cols``: the next row of the series.

    The added columns are NULL on the last row of a series.
    """
    carried = [order, *cols]
    inner = Window.partitionBy(*key, _BUCKET).orderBy(order)
    rows = df.withColumn(_BUCKET, bucket).select(
        "*",
        *[F.lead(c).over(inner).alias(f"_in_{c}") for c in carried],
        F.row_number().over(inner).alias("_series_rn"),
    )
    outer = Window.partitionBy(*key).orderBy(_BUCKET)
    heads = rows.where(F.col("_series_rn") == 1).select(
        *key, _BUCKET, *[F.lead(c).over(outer).alias(f"_hd_{c}") for c in carried]
    )
    joined = rows.join(heads, [*key, _BUCKET], "left")
    last_in_bucket = F.col(f"_in_{order}").isNull()
    return joined.select(
        *df.columns,
        *[
            F.when(last_in_bucket, F.col(f"_hd_{c}")).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}")
            for c in carried
        ],
    )


def running_sum(df: DataFrame, key: Sequence[str], order: str, bucket: Column, col: str, alias: str) -> DataFrame:
    """Add ``alias``: the sum of ``col`` over the series up to and including each row (NULL counts as 0)."""
    value = F.coalesce(F.col(col).cast("double"), F.lit(0.0))
    b = df.withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*key, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = b.withColumn("_series_in", F.sum(value).over(inner))
    totals = b.groupBy(*key, _BUCKET).agg(F.sum(value).alias("_series_total"))
    outer = Window.partitionBy(*key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *key, _BUCKET, F.coalesce(F.sum("_series_total").over(outer), F.lit(0.0)).alias("_series_before")
    )
    joined = rows.join(before, [*key, _BUCKET], "left")
    return joined.select(*df.columns, (F.col("_series_in") + F.col("_series_before")).alias(alias))
