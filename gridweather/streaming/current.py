"""Current-version tables maintained from a stream of landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridweather.operators.current import latest_by_key
from gridweather.streaming.common import read_epochs, write_epoch


def start_current_table(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Upsert each micro-batch of landings into a current-version table.

    Within a batch, repeats and revisions collapse to the latest landing per
    sample (partial aggregation before the shuffle); across batches the
    merge-on-read in :func:`current_table` keeps the latest landing, so a row
    arriving after a later-landed row of the same sample never replaces it.
    """

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(latest_by_key(batch), target, epoch_id)

    return (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_table(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The current version of every sample over all upserted batches (NaN kept as landed)."""
    return latest_by_key(read_epochs(spark, target, schema).drop("epoch"))
