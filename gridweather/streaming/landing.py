"""Continuous landing of service responses into current hourly observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridweather.catalog import PRODUCTS
from gridweather.operators import decode
from gridweather.operators.current import latest_by_key
from gridweather.streaming.common import read_epochs, write_epoch

HOURLY_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in PRODUCTS["hourly"].params],
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def start_response_landing(
    stream: DataFrame, catalog: DataFrame, target: str, quarantine: str, checkpoint: str, product: str = "hourly"
) -> StreamingQuery:
    """Decode each micro-batch of responses; quarantine rejects, upsert decoded rows.

    Bodies are parsed once; both outputs are made from the parsed form.
    The catalog is a small static DataFrame broadcast into every batch.
    Within a batch the latest fetch per sample wins; across batches the
    merge-on-read of :func:`landed_table` applies the same rule.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        # values of other products aren't needed, so their steps aren't kept
        steps = F.when(F.col("product") == product, F.col("steps"))
        parsed = decode.parsed_responses(batch, catalog).withColumn("steps", steps).persist()
        try:
            write_epoch(parsed.where(F.col("reason").isNotNull()).select(*batch.columns, "reason"), quarantine, epoch_id)
            rows = decode.product_rows(parsed, product)
            write_epoch(latest_by_key(rows, order=("fetched_at", "response_id")), target, epoch_id)
        finally:
            parsed.unpersist()

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_table(spark: SparkSession, target: str) -> DataFrame:
    """Current decoded hourly rows over all batches: latest fetch, ties to the larger response id."""
    rows = read_epochs(spark, target, HOURLY_ROWS_SCHEMA).drop("epoch")
    cur = latest_by_key(rows, order=("fetched_at", "response_id"))
    return cur.select("timestamp", "latitude", "longitude", *PRODUCTS["hourly"].params, "response_id")
