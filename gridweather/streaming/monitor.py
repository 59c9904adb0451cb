"""Late-row monitor for a stream of hourly landings.

For a row r the watermark is the largest sample time among rows landed
strictly before r, minus the allowed delay; r is too late when its sample
time is below that watermark. The running maximum is carried between
micro-batches in a one-row state table per epoch, so the report does not
depend on batching and survives restarts.

Within a batch, the running maximum rises at most once for each sample time, when that
lands first. An outline of the batch, with two landings of each sample time, therefore
tells which maximum counts from which landing on. It has as many rows for a thousand
points as for one, so it is broadcast, and the batch's own rows aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridweather.streaming.common import epoch_path, last_state, read_epochs, write_epoch

#: Of all rows so far: the last landed_at, the latest sample time, and the latest one that landed before that.
STATE_SCHEMA = T.StructType([T.StructField(c, T.TimestampNTZType()) for c in ("last_landed", "max_ts", "max_before")])
ROW_COLUMNS = ("obs_id", "timestamp", "latitude", "longitude", "run_date", "landed_at")
REPORT_COLUMNS = (*ROW_COLUMNS, "watermark")


def outline(batch: DataFrame) -> DataFrame:
    """The first and last landing of each sample time, which tell the same maxima as the whole batch.

    If a sample time has rows without a landing time, one of these stays too.
    """
    ends = batch.groupBy("timestamp", F.isnull("landed_at")).agg(F.array(F.min("landed_at"), F.max("landed_at")).alias("_ends"))
    return ends.select("timestamp", F.explode("_ends").alias("landed_at"))


def _landing_hour(landed_at: str) -> Column:
    return F.unix_date(F.to_date(landed_at)) * 24 + F.hour(landed_at)


def _latest_seen(landings: DataFrame) -> DataFrame:
    """The latest sample time landed before any landing after ``_since`` and up to ``_until``.

    There is a row for each hour of landing in between, to join by. Rows without
    a landing time count as landed before all others.
    """
    everything = Window.partitionBy()
    in_order = everything.orderBy("_since")
    start = F.min("landed_at").over(everything) - F.expr("INTERVAL 1 MICROSECOND")
    landings = landings.select("timestamp", F.coalesce("landed_at", start).alias("_since"), F.max("landed_at").over(everything).alias("_end"))
    rises = landings.withColumn("_seen", F.max("timestamp").over(in_order)).groupBy("_seen", "_end").agg(F.min("_since").alias("_since"))
    spans = rises.select("_seen", "_since", F.coalesce(F.lead("_since").over(in_order), "_end").alias("_until"))
    hours = F.sequence(_landing_hour("_since"), _landing_hour("_until"))
    return spans.select("*", F.explode(hours).alias("_hour"))


def too_late(batch: DataFrame, carried: tuple | None, delay: str = "72 hours", landings: DataFrame | None = None) -> DataFrame:
    """Rows of a landing-ordered batch that fall behind the watermark, with that watermark.

    ``carried`` is what earlier batches leave, as in STATE_SCHEMA. A row counts
    only samples that landed before it, so rows that share a landed_at get the
    same watermark whether or not they come in one batch. ``landings`` is the
    batch's outline, if there is one already.
    """
    rows = batch.select(*ROW_COLUMNS, _landing_hour("landed_at").alias("_hour")).where(F.col("landed_at").isNotNull())
    seen = F.broadcast(_latest_seen(outline(batch) if landings is None else landings))
    within = (F.col("landed_at") > F.col("_since")) & (F.col("landed_at") <= F.col("_until"))
    j = rows.join(seen, (rows["_hour"] == seen["_hour"]) & within, "left")
    last, latest, before = (F.lit(x).cast("timestamp_ntz") for x in carried or (None, None, None))
    watermark = F.greatest(F.when(F.col("landed_at") > last, latest).otherwise(before), "_seen") - F.expr(f"INTERVAL {delay}")
    return j.withColumn("watermark", watermark).where(F.col("timestamp") < F.col("watermark")).select(*REPORT_COLUMNS).dropDuplicates()


def _carry_on(batch: DataFrame, carried: tuple | None) -> tuple:
    """``carried`` after one more batch."""
    last, latest, before = carried or (None, None, None)
    top = lambda *times: max((x for x in times if x is not None), default=None)
    now = top(last, batch.agg(F.max("landed_at")).first()[0])
    earlier = F.max(F.when(F.col("landed_at") < F.lit(now).cast("timestamp_ntz"), F.col("timestamp")))
    in_all, in_earlier = batch.agg(F.max("timestamp"), earlier).first()
    return now, top(latest, in_all), top(before if now == last else latest, in_earlier)


def start_late_row_monitor(stream: DataFrame, report: str, state: str, checkpoint: str, delay: str = "72 hours") -> StreamingQuery:
    """Write too-late rows of each micro-batch to a side table, carrying the running maximum."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        last = last_state(spark, state, STATE_SCHEMA, epoch_id)
        prev = tuple(last[c] for c in STATE_SCHEMA.names) if last else None
        batch = batch.select(*ROW_COLUMNS).persist()
        landings = outline(batch).persist()
        try:
            after = _carry_on(landings, prev)
            write_epoch(too_late(batch, prev, delay, landings), report, epoch_id)
            spark.createDataFrame([after], STATE_SCHEMA).write.mode("overwrite").parquet(epoch_path(state, epoch_id))
        finally:
            landings.unpersist()
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def late_rows(spark: SparkSession, report: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("obs_id", T.LongType()),
            T.StructField("timestamp", T.TimestampNTZType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("run_date", T.DateType()),
            T.StructField("landed_at", T.TimestampNTZType()),
            T.StructField("watermark", T.TimestampNTZType()),
        ]
    )
    return read_epochs(spark, report, schema).drop("epoch").distinct()
