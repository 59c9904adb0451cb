"""Shared pieces of the streaming jobs: landing sources, epoch sinks, merge-on-read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def landing_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream Parquet landing files from ``path`` in arrival order; all new files are one batch if ``files_per_trigger`` is None."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def epoch_path(target: str, epoch_id: int) -> str:
    return f"{target.rstrip('/')}/epoch={epoch_id:012d}"


def write_epoch(df: DataFrame, target: str, epoch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same epoch replaces them."""
    df.write.mode("overwrite").parquet(epoch_path(target, epoch_id))


def read_epochs(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All epochs written to ``target`` (with the ``epoch`` column)."""
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(full).parquet(target)


def last_state(spark: SparkSession, target: str, schema: T.StructType, before: int | None = None) -> Row | None:
    """The one row of the last epoch written to ``target``, or of the last one before ``before``; None if there is none."""
    try:
        epochs = read_epochs(spark, target, schema)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if before is not None:
        epochs = epochs.where(F.col("epoch") < before)
    return epochs.orderBy(F.desc("epoch")).first()


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, then surface errors."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
