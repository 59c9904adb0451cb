"""Date-partitioned CSV outputs that are safe to rerun.

Writes use dynamic partition overwrite: only the run dates present in the
written DataFrame are replaced, once all of it is written, so a rerun of one
date leaves the others untouched and an empty output replaces nothing (an older
file survives). Published outputs have one dataset for each label and run date,
under the name that reports give.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridweather.functions.weather import utc_date

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
SUPPORTED_FORMATS = ("csv",)


def write_partitioned_csv(df: DataFrame, path: str, partition_col: str = "run_date", file_type: str = "csv") -> None:
    """Write ``df`` as CSV with a header, replacing only the partitions it holds.

    Rows are first gathered by partition, and large partitions split again, so
    the number of files follows the amount of data and not the number of tasks.
    Errors propagate to the caller; an unsupported file type is rejected
    before anything is written.
    """
    if file_type not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported file type {file_type!r}; only csv is written")
    _write(df.hint("rebalance", partition_col), path, partition_col)


def clear_partitions(like: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Leave only a header in those partitions of a dataset; for values whose rows have all gone."""
    for value in values:
        empty = like.drop(partition_col).limit(0).coalesce(1)
        empty.write.mode("overwrite").option("header", True).csv(f"{path.rstrip('/')}/{partition_col}={value}")


def _write(df: DataFrame, path: str, partition_col: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy(partition_col)
        .csv(path)
    )


def read_partitioned_csv(spark: SparkSession, path: str, schema: T.StructType, partition_col: str = "run_date") -> DataFrame:
    """Read a dataset written by :func:`write_partitioned_csv` back with its declared schema.

    ``schema`` lists the file columns followed by the partition column.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


OUTPUT_FOLDER = "weather_history/daily-automated"


def write_outputs(rows: DataFrame, root: str, label: str) -> None:
    """Write each run date of one label as the dataset ``<label>-<run date>.csv`` under ``root``.

    One job writes all dates next to their final names; the files are then moved
    there, over those of an earlier run. Dates without rows keep what they have.
    """
    spark = rows.sparkSession
    folder = f"{root.rstrip('/')}/{OUTPUT_FOLDER}"
    staged = f"{folder}/_staged-{uuid.uuid4().hex}"
    _write(rows.hint("rebalance", "run_date"), staged, "run_date")

    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(staged)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    for date in fs.listStatus(path):
        if date.isDirectory():
            run_date = date.getPath().getName().removeprefix("run_date=")
            _replace_files(spark, fs, date.getPath(), hadoop.Path(f"{folder}/{label}-{run_date}.csv"))
    fs.delete(path, True)


def _replace_files(spark: SparkSession, fs, new: JavaObject, final: JavaObject) -> None:
    """Move the files of one folder over those of another; what that has beyond them is emptied."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    over = spark.sparkContext._gateway.new_array(rename, 1)
    over[0] = rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(final.toUri(), spark._jsc.hadoopConfiguration())
    fs.mkdirs(final)
    names = sorted(f.getPath().getName() for f in fs.listStatus(new))
    moved = {f"part-{k:05d}.csv" for k in range(len(names))}
    for name, target in zip(names, sorted(moved), strict=True):
        files.rename(fs.makeQualified(hadoop.Path(new, name)), fs.makeQualified(hadoop.Path(final, target)), over)
    earlier = fs.listFiles(final, True)
    while earlier.hasNext():
        old = earlier.next()
        if old.getPath().getName() not in moved and old.getLen():
            fs.create(old.getPath(), True).close()


def read_outputs(spark: SparkSession, root: str, label: str, schema: T.StructType) -> DataFrame:
    """All run dates of one label that :func:`write_outputs` wrote; ``schema`` ends with run_date."""
    files = (
        spark.read.schema(T.StructType([f for f in schema if f.name != "run_date"]))
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", True)
        .csv(f"{root.rstrip('/')}/{OUTPUT_FOLDER}/{label}-*.csv")
    )
    return files.withColumn("run_date", utc_date("timestamp"))
