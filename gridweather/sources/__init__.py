"""Readers for the landed tables and time-based scans over them."""

from gridweather.sources.tables import read_catalog, read_obs, read_product, read_responses, table_path

__all__ = ["read_catalog", "read_obs", "read_product", "read_responses", "table_path"]
