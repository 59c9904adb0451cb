"""The collector's whole job: from raw responses to stored tables and published outputs.

Bodies are parsed once and stored in parsed form. From there rejected responses go
to the quarantine and each product's rows are merged into its table, newer fetches
winning. The outputs of the dates that this touches are then made from the tables,
so a run that brings one midnight of the next day publishes that day whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.catalog import PRODUCTS, Product
from gridweather.functions.values import all_present
from gridweather.functions.weather import in_region, utc_date
from gridweather.operators import decode
from gridweather.operators.current import latest_by_key
from gridweather.plans.landing import daily_output_from_landed
from gridweather.plans.publish import publish
from gridweather.session import output_root, table_of
from gridweather.sinks.tables import merge_into, read_merged, stored
from gridweather.sources.tables import read_catalog, read_responses

FETCH_ORDER = ("fetched_at", "response_id")


def _output(current: DataFrame, p: Product) -> DataFrame:
    rows = current.where(in_region() & all_present(p.params))
    return rows.select("timestamp", "latitude", "longitude", *p.params, utc_date("timestamp").alias("run_date"))


def collect_and_publish(responses: DataFrame, catalog: DataFrame, target: str, out_root: str) -> DataFrame:
    """Store ``responses`` in the tables below ``target``, publish the dates they touch below ``out_root``, and report.

    The report has a row for each label and date with output rows: (label,
    run_date, path, row_count). Running the job again, or runs in another order,
    gives the same tables and files. An output without rows keeps earlier files.
    """
    spark = responses.sparkSession
    parsed = stored(decode.parsed_responses(responses, catalog), "parsed-responses")
    rejected = parsed.where(F.col("reason").isNotNull()).select(*responses.columns, "reason")
    rows = {name: latest_by_key(decode.product_rows(parsed, name), order=FETCH_ORDER).withColumn("date", utc_date("timestamp")) for name in PRODUCTS}

    # Tables are independent, so their small jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(PRODUCTS) + 1) as pool:
        bad = pool.submit(merge_into, rejected, f"{target}/quarantine", "run_date", ("run_date", "response_id"), ("fetched_at",))
        merged = {name: pool.submit(merge_into, r, f"{target}/{PRODUCTS[name].table}", "date", order=FETCH_ORDER) for name, r in rows.items()}
        touched = {name: job.result() for name, job in merged.items()}
        bad.result()

    def current(name: str, dates: list) -> DataFrame:
        return read_merged(spark, f"{target}/{PRODUCTS[name].table}", rows[name].schema, "date", dates).drop("date")

    days = sorted({*touched["daily"], *touched["hourly"]})
    outputs = {PRODUCTS[name].label: _output(current(name, touched[name]), PRODUCTS[name]) for name in ("synop", "kasvukausi", "snow")}
    return publish(spark, {"daily": daily_output_from_landed(current("daily", days), current("hourly", days)), **outputs}, out_root)


def collect_and_publish_responses(spark: SparkSession, root: str) -> DataFrame:
    """Store and publish everything that the responses under ``root`` hold, and report what was published."""
    return collect_and_publish(read_responses(spark, root), read_catalog(spark, root), table_of(spark, root, "collected"), output_root(spark))
