"""Publishing: written files read back, reruns replace only their run date, empty outputs write nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from gridweather.plans import publish
from gridweather.plans.outputs import daily_output
from gridweather.sinks.csv import read_outputs
from gridweather.sources.tables import read_product


def _files(path):
    out = {}
    for d, _, fs in os.walk(path):
        for f in fs:
            if f.endswith(".csv"):
                p = os.path.join(d, f)
                with open(p, "rb") as fh:
                    out[os.path.relpath(p, path)] = fh.read()
    return out


def test_publish_reports_and_files_match(spark, root):
    out_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outputs = publish.run_outputs(spark, root)
    rep = publish.publish(spark, outputs, out_root)
    counts = {(r.label, r.run_date): r.row_count for r in rep.collect()}
    want = {("daily", r.run_date): r["count"] for r in outputs["daily"].groupBy("run_date").count().collect()}
    assert {k: v for k, v in counts.items() if k[0] == "daily"} == want
    assert all(r.path == f"weather_history/daily-automated/{r.label}-{r.run_date:%Y-%m-%d}.csv" for r in rep.collect())
    for r in rep.where("label = 'snow'").collect():
        files = spark.read.option("header", True).option("recursiveFileLookup", True).csv(f"{out_root}/{r.path}")
        assert files.count() == r.row_count
        assert {t[:10] for (t,) in files.select("timestamp").distinct().collect()} == {r.run_date.isoformat()}
    back = read_outputs(spark, out_root, "daily", publish.DAILY_CSV_SCHEMA)
    assert back.exceptAll(outputs["daily"]).count() == 0 and outputs["daily"].exceptAll(back).count() == 0
    first = _files(out_root)
    assert len(first) == len(counts)
    head = next(iter(first.values())).decode().splitlines()
    assert head[0].startswith("timestamp,latitude,longitude,") and "run_date" not in head[0]
    assert head[1][:19].count(":") == 2 and "T" not in head[1][:19]
    # a rerun gives the same data; an empty output replaces nothing
    publish.publish(spark, {"daily": outputs["daily"].where(F.lit(False))}, out_root)
    assert _files(out_root) == first


def test_rerun_replaces_only_its_run_date(spark, root):
    out_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = publish.overwrite_after_revisions(spark, root, out_root, "2024-05-12 00:00:00", "2024-05-10")
    daily = read_product(spark, root, "daily")
    hourly = read_product(spark, root, "hourly")
    early = daily_output(daily, hourly, as_of="2024-05-12 00:00:00").where(F.col("run_date") != "2024-05-10")
    full = daily_output(daily, hourly).where(F.col("run_date") == "2024-05-10")
    want = early.unionByName(full)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_scheduled_run_uses_one_window(spark, root):
    out_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rep = publish.scheduled_run(spark, root, "2024-05-20 18:15:00", out_root).collect()
    assert {r.run_date.isoformat() for r in rep} == {"2024-05-18"}
    assert {r.label for r in rep} <= {"daily", "3h", "tempsum", "snow"}
