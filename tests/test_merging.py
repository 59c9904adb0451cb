"""Tables that batches are merged into: neighbours stay, repeats change nothing, failures lose nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from gridweather.functions.weather import utc_date
from gridweather.operators.current import latest_by_key
from gridweather.sinks import tables
from gridweather.sinks.tables import merge_into, put_partitions, read_merged
from gridweather.sources.tables import read_product


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merging_twice_or_after_a_failure(spark, root, monkeypatch):
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/daily"
    rows = read_product(spark, root, "daily").withColumn("date", utc_date("timestamp"))
    early, late = rows.where("run_date < '2024-05-15'"), rows.where("run_date >= '2024-05-15'")
    table = lambda: read_merged(spark, target, rows.schema, "date")
    merge_into(late, target, "date")
    merge_into(early, target, "date")
    assert _same(table(), latest_by_key(rows))
    once = table().checkpoint()
    merge_into(early, target, "date")
    assert _same(table(), once)
    broken = late.withColumn("obs_id", F.when(F.col("latitude") > 0, F.raise_error(F.lit("disk lost"))).cast("long"))
    with pytest.raises(Exception, match="disk lost"):
        merge_into(broken, target, "date")
    assert _same(table(), once)
    newer = late.withColumn("landed_at", F.expr("landed_at + INTERVAL 9 DAYS")).withColumn("MaximumWind", F.lit(0.5))

    def stop(*_):
        raise KeyboardInterrupt("stopped between writing and switching")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_into(newer, target, "date")
    assert _same(table(), once), "what was there still counts"
    merge_into(newer, target, "date")
    assert _same(table(), latest_by_key(rows.unionByName(newer)))


def test_a_partition_can_lose_all_rows_and_get_new_ones(spark):
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/small"
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "x long, part string")
    table = lambda values=None: sorted(r["x"] for r in read_merged(spark, target, rows.schema, "part", values).collect())
    assert table() == []
    put_partitions(rows, target, "part", ["a", "b", None])
    assert table() == [1, 2, 3] and table(["a", "other"]) == [1] and table([None]) == [3] and table([]) == []
    put_partitions(rows.where("x = 2"), target, "part", ["a", "b"])
    assert table() == [2, 3]
    put_partitions(rows.where("x < 2"), target, "part", ["a", None])
    assert table() == [1, 2]
