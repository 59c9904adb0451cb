"""Parquet tables that batches are merged into, and results stored once for several uses.

A merged table keeps two copies of each partition, of which one is current. A
merge writes the other one and then appends a record of which copy counts from
now on. That record is one small file, so it's there or it isn't: a merge that
stops before it leaves the table as it was, and readers never find a partition
missing. Tables are read with :func:`read_merged`. One job at a time merges into a
table; a reader that has begun may go on while one more merge runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridweather.catalog import SAMPLE_KEY
from gridweather.operators.current import latest_by_key
from gridweather.session import scratch_dir

#: Which of its two copies a partition has; not a column of the rows themselves.
COPY = "copy"
#: In records: the partition has no rows any more.
NO_COPY = -1


def stored(df: DataFrame, name: str, partition_col: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back, columns in the same order.

    What is written or counted from it later doesn't evaluate the plan again.
    ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    if partition_col:
        df.hint("rebalance", partition_col).write.options(**options or {}).partitionBy(partition_col).parquet(path)
    else:
        df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write a table by partition, replacing only the partitions that ``df`` holds."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _records(path: str) -> str:
    return f"{path.rstrip('/')}-copies"


def _record_schema(kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("merge", T.LongType()), T.StructField("value", kind), T.StructField(COPY, T.IntegerType())])


def _current_copies(spark: SparkSession, path: str, kind: T.DataType) -> tuple[int, dict]:
    """The number of merges so far, and the current copy of each partition; a record is a row for each partition touched."""
    try:
        records = spark.read.schema(_record_schema(kind)).parquet(_records(path)).collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 0, {}
        raise
    records.sort(key=lambda r: r["merge"])
    return max((r["merge"] for r in records), default=0), {r["value"]: r[COPY] for r in records}


def _one_of(column: str, values: Iterable) -> Column:
    values = list(values)
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def partition_values(df: DataFrame, partition_col: str) -> list:
    """The partitions that ``df`` has rows of: few values, such as dates."""
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def read_merged(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, values: Iterable | None = None) -> DataFrame:
    """The current rows of a merged table, of some partitions only if ``values`` are given; an unknown table is empty.

    Both conditions are on partition columns, so other copies and other partitions aren't read.
    """
    return _read_copies(spark, path, schema, partition_col, values, _current_copies(spark, path, schema[partition_col].dataType)[1])


def _read_copies(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, values: Iterable | None, copies: dict) -> DataFrame:
    if values is not None:
        copies = {v: copies[v] for v in values if v in copies}
    held = [[v for v, c in copies.items() if c == copy] for copy in (0, 1)]
    if not any(held):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(COPY, T.IntegerType())])).parquet(path)
    current = [(F.col(COPY) == copy) & _one_of(partition_col, values) for copy, values in enumerate(held) if values]
    return rows.where(current[0] if len(current) == 1 else current[0] | current[1]).select(*schema.names)


def put_partitions(rows: DataFrame, path: str, partition_col: str, values: Sequence) -> None:
    """Make ``rows`` all that a merged table has in the partitions ``values``; one without rows is empty from then on."""
    _put(rows, path, partition_col, values, *_current_copies(rows.sparkSession, path, rows.schema[partition_col].dataType))


def _put(rows: DataFrame, path: str, partition_col: str, values: Sequence, merges: int, copies: dict) -> None:
    if not values:
        return
    second = [v for v in values if copies.get(v) == 0]
    copy = F.when(_one_of(partition_col, second), 1).otherwise(0) if second else F.lit(0)
    written = Observation()
    value = F.col(partition_col)
    rows = rows.where(_one_of(partition_col, values)).observe(written, F.collect_set(value).alias("known"), F.count(F.when(value.isNull(), 1)).alias("nulls"))
    replace_partitions(rows.withColumn(COPY, copy), path, partition_col, COPY)
    filled = {*(written.get["known"] or []), *([None] if written.get["nulls"] else [])}
    _record(rows.sparkSession, path, [(merges + 1, v, (1 if v in second else 0) if v in filled else NO_COPY) for v in values], rows.schema[partition_col].dataType)


def _record(spark: SparkSession, path: str, copies: list[tuple], kind: T.DataType) -> None:
    fields = _record_schema(kind).fields
    rows = [F.struct(*[F.lit(x).cast(f.dataType).alias(f.name) for x, f in zip(row, fields, strict=True)]) for row in copies]
    spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))).write.mode("append").parquet(_records(path))


def merge_into(
    batch: DataFrame,
    path: str,
    partition_col: str,
    key: Sequence[str] = SAMPLE_KEY,
    order: Sequence[str] = ("landed_at", "obs_id"),
    touched: list | None = None,
) -> list:
    """Merge a batch into the table at ``path`` and return the partitions that it touched.

    Per key the row that is greatest by ``order`` stays. Only partitions that the
    batch touches are read and written, and their other rows stay: a run that also
    brings the next day's midnight keeps that day's samples. A failed merge can be
    run again, and a batch merged twice changes nothing. ``partition_col`` has to
    follow from the key, such as the date of its timestamp. A caller that knows the
    partitions gives them as ``touched``, so the batch isn't read to find them.
    """
    spark = batch.sparkSession
    touched = partition_values(batch, partition_col) if touched is None else touched
    merges, copies = _current_copies(spark, path, batch.schema[partition_col].dataType)
    held = _read_copies(spark, path, batch.schema, partition_col, touched, copies)
    _put(latest_by_key(held.unionByName(batch), key, order), path, partition_col, touched, merges, copies)
    return touched
