"""Declared-schema readers for the landed Parquet tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a directory of part
files). Schemas are declared, never inferred, so a drifted file fails loudly
and the scan only reads the columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridweather.catalog import CATALOG_SCHEMA, RESPONSES_SCHEMA, Product, obs_schema, product, product_for_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_obs(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One landed observation table (obs_hourly, obs_daily, ...) with its declared schema."""
    p = product_for_table(table)
    return spark.read.schema(obs_schema(p)).parquet(table_path(root, table))


def read_product(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The observation table of a product, by exact product name."""
    p: Product = product(name)
    return spark.read.schema(obs_schema(p)).parquet(table_path(root, p.table))


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed service responses, one row per HTTP attempt."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(table_path(root, "responses"))


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(table_path(root, "product_catalog"))
