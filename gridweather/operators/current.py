"""Resolve repeated and revised landings into current rows.

A sample (timestamp, latitude, longitude) may land several times: shared slice
endpoints, catch-up runs, revisions, late rows and whole batches landed twice.
The current version is the row with the latest ``landed_at``, ties to the
larger ``obs_id``.

This is a ``groupBy`` with ``max(struct(order..., values...))``: Spark plans a
partial aggregate on each map task before the shuffle, so even a key holding a
large share of all rows (a batch landed many times) is collapsed map-side and
never lands whole in one reduce task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.catalog import SAMPLE_KEY
from gridweather.functions.values import nan_to_null


def latest_by_key(
    df: DataFrame,
    key: Sequence[str] = SAMPLE_KEY,
    order: Sequence[str] = ("landed_at", "obs_id"),
) -> DataFrame:
    """One row per key: the row that is greatest by ``order``; columns keep their order."""
    cols = df.columns
    rest = [c for c in cols if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    picked = df.groupBy(*key).agg(F.max(packed).alias("_latest"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in cols])


def landed_by(df: DataFrame, as_of: Column | str | None) -> DataFrame:
    """Only rows landed at or before ``as_of`` (a knowledge instant); all rows when None."""
    if as_of is None:
        return df
    bound = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of
    return df.where(F.col("landed_at") <= bound)


def current_rows(df: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Current version of every sample of a landed observation table, NaN kept as stored."""
    return latest_by_key(landed_by(df, as_of))


def nan_as_null(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the measures with NaN replaced by NULL, other columns unchanged."""
    return df.select(*[nan_to_null(c).alias(c) if c in measures else F.col(c) for c in df.columns])
