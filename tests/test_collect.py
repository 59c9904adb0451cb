"""From raw responses to tables and outputs in one job, in whatever order runs come."""

import tempfile

from pyspark.sql import functions as F

from gridweather.catalog import catalog_frame
from gridweather.plans.collect import collect_and_publish
from gridweather.plans.outputs import DAILY_OUTPUT_COLUMNS
from gridweather.plans.publish import DAILY_CSV_SCHEMA
from gridweather.sinks.csv import read_outputs
from gridweather.sources.tables import read_catalog, read_responses
from tests.helpers import assert_same_rows, reference_sql


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_matches_reference_sql(spark, root, duck, odd_root, duck_odd):
    sql = reference_sql("gridweather.plans", "collect_and_publish_responses")
    for path, con in ((root, duck), (odd_root, duck_odd)):
        report = collect_and_publish(read_responses(spark, path), read_catalog(spark, path), _folder(), _folder())
        assert_same_rows(report, con, sql, ["label", "run_date"])


def test_runs_in_any_order_give_the_same_outputs(spark, root):
    responses, catalog = read_responses(spark, root), catalog_frame(spark)
    once, by_run = _folder(), _folder()
    whole = collect_and_publish(responses, catalog, _folder(), once).collect()
    assert whole and "daily" in {r["label"] for r in whole}
    tables = _folder()
    runs = sorted((r[0] for r in responses.select("run_date").distinct().collect()), reverse=True)
    for run in [*runs, runs[0]]:
        collect_and_publish(responses.where(F.col("run_date") == run), catalog, tables, by_run)
    read = lambda out: read_outputs(spark, out, "daily", DAILY_CSV_SCHEMA).select(*DAILY_OUTPUT_COLUMNS)
    assert read(once).count() and _same(read(once), read(by_run))


def test_a_rerun_with_fewer_files_leaves_no_old_rows(spark):
    from gridweather.sinks.csv import write_outputs

    out, rows = _folder(), spark.sql("SELECT timestamp_ntz'2024-05-01 00:00:00' AS timestamp, 1.5 AS x, date'2024-05-01' AS run_date")
    write_outputs(rows, out, "made-up")
    place = f"{out}/weather_history/daily-automated/made-up-2024-05-01.csv"
    rows.drop("run_date").write.mode("append").option("header", True).csv(place)
    assert spark.read.option("header", True).csv(place).count() == 2
    write_outputs(rows.withColumn("x", F.lit(2.5)), out, "made-up")
    assert [tuple(r) for r in spark.read.option("header", True).csv(place).select("x").collect()] == [("2.5",)]
