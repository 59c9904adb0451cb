"""Jobs over landed service responses: validation, decoding, landing and audits.

Responses are validated once, rejected ones are quarantined with the first
failing reason, and valid ones decode into either long rows (one value per
step, point and parameter) or per-product observation tables where the latest
fetch of each sample wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridweather.catalog import PRODUCTS
from gridweather.functions.values import all_present
from gridweather.functions.weather import in_region, utc_date
from gridweather.operators import decode
from gridweather.operators.enrich import enrich_daily
from gridweather.operators.rollup import FEATURE_COLUMNS, daily_features
from gridweather.plans.outputs import DAILY_OUTPUT_COLUMNS, DAILY_PARAMS
from gridweather.plans.publish import publish_rows
from gridweather.session import output_root
from gridweather.sinks.tables import merge_into, stored
from gridweather.sources.tables import read_catalog, read_responses


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_responses(spark, root), read_catalog(spark, root)


def _landed(spark: SparkSession) -> str:
    return f"{output_root(spark)}/landed"


def quarantine(responses: DataFrame, catalog: DataFrame, target: str) -> None:
    """Keep rejected responses with their reason in ``target``/quarantine, by run date, each once."""
    rejected = decode.quarantined(responses, catalog)
    merge_into(rejected, f"{target}/quarantine", "run_date", key=("run_date", "response_id"), order=("fetched_at",))


def land_responses(responses: DataFrame, catalog: DataFrame, target: str, product: str) -> DataFrame:
    """Land one product in ``target``: quarantine rejected responses and merge current rows into its table.

    The table is partitioned by UTC ``date`` and keeps ``fetched_at``, by which later
    landings win. Returns the rows decoded from these responses.
    """
    quarantine(responses, catalog, target)
    rows = stored(decode.latest_samples(responses, catalog, product), f"landed-{product}")
    table = f"{target}/{PRODUCTS[product].table}"
    merge_into(rows.withColumn("date", utc_date("timestamp")), table, "date", order=("fetched_at", "response_id"))
    return rows.drop("fetched_at")


def validate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response classified as valid or rejected with one reason; rejected ones are quarantined."""
    responses, catalog = _inputs(spark, root)
    quarantine(responses, catalog, _landed(spark))
    return decode.validate_responses(responses, catalog)


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Valid responses unpacked to one value per time step, grid point and parameter."""
    return decode.decode_long(*_inputs(spark, root))


def land_hourly_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly observations decoded from landed responses, the latest fetch winning."""
    return land_responses(*_inputs(spark, root), _landed(spark), "hourly")


def land_daily_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current daily observations decoded from landed responses, the latest fetch winning."""
    return land_responses(*_inputs(spark, root), _landed(spark), "daily")


def land_synop_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current synop observations decoded from landed responses, the latest fetch winning."""
    return land_responses(*_inputs(spark, root), _landed(spark), "synop")


def land_tempsum_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current growing-season (kasvukausi) observations decoded from landed responses."""
    return land_responses(*_inputs(spark, root), _landed(spark), "kasvukausi")


def land_snow_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current snow observations decoded from landed responses, the latest fetch winning."""
    return land_responses(*_inputs(spark, root), _landed(spark), "snow")


def daily_output_from_landed(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """The daily output from already-resolved daily and hourly observation tables."""
    d = daily.where(in_region()).where(all_present(DAILY_PARAMS)).select(
        "timestamp", "latitude", "longitude", *DAILY_PARAMS
    )
    feats = daily_features(hourly.where(in_region()))
    out = enrich_daily(d, feats).where(all_present(FEATURE_COLUMNS))
    return out.withColumn("run_date", utc_date("timestamp")).select(*DAILY_OUTPUT_COLUMNS)


def daily_weather_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily output computed straight from raw landed responses and return its rows."""
    responses, catalog = _inputs(spark, root)
    quarantine(responses, catalog, _landed(spark))
    out = daily_output_from_landed(
        decode.land_product(responses, catalog, "daily"), decode.land_product(responses, catalog, "hourly")
    )
    return publish_rows("daily", out, output_root(spark))


def unknown_product_requests(spark: SparkSession, root: str) -> DataFrame:
    """Responses whose product name is not exactly in the catalog, with a suggested name."""
    return decode.unknown_products(*_inputs(spark, root))


def ragged_payload_report(spark: SparkSession, root: str) -> DataFrame:
    """Steps whose value vectors are shorter or longer than the coordinate list."""
    return decode.ragged_steps(*_inputs(spark, root))


def response_step_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Time steps carried by each successful response, checked against its slice."""
    return decode.step_inventory(read_responses(spark, root))


def response_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures and first success per requested product slice."""
    return decode.retry_summary(read_responses(spark, root))
