"""Gridded weather time series on Spark.

The library turns landed weather-service responses and observation tables into
typed, current, region-filtered daily outputs: it decodes packed JSON grids,
resolves repeated and revised landings, rolls hourly readings up to daily
humidity, wind and vapour-pressure features, joins them to the daily product
and publishes date-partitioned CSV outputs that are safe to rerun, in batch or
with Structured Streaming.

Every function takes and returns Spark DataFrames built from built-in
expressions, so Catalyst can push filters into the Parquet scans, prune
columns and plan partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"
