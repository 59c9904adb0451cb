"""Streaming jobs: restart from a checkpoint and micro-batch size do not change results."""

import datetime as dt
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridweather.catalog import PRODUCTS, obs_schema
from gridweather.operators.current import current_rows
from gridweather.operators.rollup import daily_features
from gridweather.plans.outputs import product_output, product_output_of_current
from gridweather.plans.publish import DAILY_CSV_SCHEMA
from gridweather.sinks import tables
from gridweather.sinks.csv import read_partitioned_csv
from gridweather.sources.tables import read_product
from gridweather.streaming import current, landing, monitor, publish, rollup
from gridweather.streaming.common import landing_stream, run_available

SCHEMA = obs_schema(PRODUCTS["hourly"])


def _land(df, path, parts):
    """Write ``parts`` landing files in landed_at order, one append each (small test input)."""
    ordered = df.withColumn("_r", F.ntile(parts).over(Window.orderBy("landed_at", "obs_id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_r") == i).drop("_r").coalesce(1).write.mode("append").parquet(path)


def _hourly(spark, root):
    return read_product(spark, root, "hourly").where(F.col("timestamp") < "2024-05-12")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rollup_resumes_from_checkpoint_without_double_counting(spark, root):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _hourly(spark, root)
    first = rows.where(F.col("landed_at") < "2024-05-11 00:00:00")
    rest = rows.where(F.col("landed_at") >= "2024-05-11 00:00:00")
    _land(first, f"{work}/in", 2)
    run_available(rollup.start_daily_rollup(landing_stream(spark, f"{work}/in", SCHEMA), f"{work}/out", f"{work}/ck"))
    _land(rest, f"{work}/in", 3)
    run_available(rollup.start_daily_rollup(landing_stream(spark, f"{work}/in", SCHEMA), f"{work}/out", f"{work}/ck"))
    got = rollup.daily_rollup_table(spark, f"{work}/out")
    want = daily_features(current_rows(rows))
    # rounded means may differ by one step where summation order flips a tie
    joined = got.alias("g").join(want.alias("w"), ["date", "latitude", "longitude"], "full_outer")
    assert joined.where(F.col("g.rel_humid_max").isNull() | F.col("w.rel_humid_max").isNull()).count() == 0
    for c in ("rel_humid_avg", "wind_speed_avg", "vapour_press"):
        assert joined.where(F.abs(F.col(f"g.{c}") - F.col(f"w.{c}")) > 0.1 + 1e-9).count() == 0
    for c in ("rel_humid_max", "rel_humid_min"):
        assert joined.where(F.col(f"g.{c}") != F.col(f"w.{c}")).count() == 0


def test_current_table_does_not_depend_on_batching(spark, root):
    rows = _hourly(spark, root)
    results = []
    for parts in (1, 4):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _land(rows, f"{work}/in", parts)
        run_available(current.start_current_table(landing_stream(spark, f"{work}/in", SCHEMA), f"{work}/t", f"{work}/ck"))
        results.append(current.current_table(spark, f"{work}/t", SCHEMA))
    assert _same(results[0], results[1])
    assert _same(results[0], current_rows(rows))


def test_late_rows_do_not_depend_on_batching(spark, root):
    rows = _hourly(spark, root)
    found = []
    for parts in (1, 5):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _land(rows, f"{work}/in", parts)
        q = monitor.start_late_row_monitor(landing_stream(spark, f"{work}/in", SCHEMA), f"{work}/late", f"{work}/state", f"{work}/ck")
        run_available(q)
        found.append(monitor.late_rows(spark, f"{work}/late"))
    assert _same(found[0], found[1])


DAY = dt.datetime(2024, 5, 1)


def _landing(spark, path, name, rows):
    """One landing file of made-up rows: (id, hours after DAY, measures, landed this many days after DAY)."""
    full = [(i, DAY + dt.timedelta(hours=h), 60.0, 25.0, *measures, DAY.date(), DAY + dt.timedelta(days=d)) for i, h, measures, d in rows]
    spark.createDataFrame(full, obs_schema(PRODUCTS[name])).coalesce(1).write.mode("append").parquet(path)


def test_rollup_applies_old_revisions_and_leaves_other_dates(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hour = lambda humidity: (0.0, humidity, 3.0, 10.0)

    def run():
        run_available(rollup.start_daily_rollup(landing_stream(spark, f"{work}/in", SCHEMA), f"{work}/out", f"{work}/ck"))
        return {r["date"].day: (r["rel_humid_min"], r["file"]) for r in rollup.daily_rollup_table(spark, f"{work}/out").withColumn("file", F.input_file_name()).collect()}

    _landing(spark, f"{work}/in", "hourly", [(1, 0, hour(80.0), 1), (1, 1, hour(70.0), 1), (2, 480, hour(50.0), 21)])
    first = run()
    _landing(spark, f"{work}/in", "hourly", [(3, 1, hour(20.0), 30)])
    second = run()
    assert (first[1][0], second[1][0]) == (70.0, 20.0)
    assert first[21] == second[21], "a date without news keeps its file"
    _landing(spark, f"{work}/in", "hourly", [(4, 0, hour(None), 31), (4, 1, hour(None), 31)])
    assert set(run()) == {21}, "a date without complete samples has no features"


def test_an_output_without_rows_disappears(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def published():
        stream = landing_stream(spark, f"{work}/in", obs_schema(PRODUCTS["synop"]))
        run_available(publish.start_three_hour_output(stream, f"{work}/current", f"{work}/3h", f"{work}/ck"))
        schema = "timestamp timestamp_ntz, latitude double, longitude double, Temperature double, WindSpeedMS double, Humidity double, run_date date"
        return sorted((r["run_date"].day, r["Temperature"]) for r in spark.read.schema(schema).option("header", True).csv(f"{work}/3h").collect())

    _landing(spark, f"{work}/in", "synop", [(1, 3, (7.0, 2.0, 80.0), 1), (2, 27, (8.0, 2.0, 80.0), 2)])
    assert published() == [(1, 7.0), (2, 8.0)]
    _landing(spark, f"{work}/in", "synop", [(3, 3, (7.0, None, 80.0), 3)])
    assert published() == [(2, 8.0)]


def test_days_are_published_once_closed(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily, hourly = (5.0, 1.0, 9.0, 0.0, 4.0, 12.0, 0.3), (0.0, 80.0, 3.0, 10.0)

    def run(close=False):
        streams = [landing_stream(spark, f"{work}/{n}", obs_schema(PRODUCTS[n])) for n in ("daily", "hourly")]
        run_available(publish.start_daily_publication(*streams, f"{work}/current", f"{work}/out", f"{work}/ck"))
        if close:
            publish.close_publication(spark, f"{work}/current", f"{work}/out")
        try:
            rows = read_partitioned_csv(spark, f"{work}/out", DAILY_CSV_SCHEMA).collect()
        except AnalysisException:
            return []
        return sorted((r["run_date"].day, r["MaximumWind"]) for r in rows)

    _landing(spark, f"{work}/daily", "daily", [(1, 0, daily, 1)])
    _landing(spark, f"{work}/hourly", "hourly", [(1, 5, hourly, 1)])
    assert run() == [], "the first day isn't closed"
    _landing(spark, f"{work}/hourly", "hourly", [(2, 26, hourly, 2)])
    assert run() == [(1, 4.0)], "a later row in either stream closes it, also after a restart"
    _landing(spark, f"{work}/daily", "daily", [(3, 24, daily, 2), (4, 0, (*daily[:4], 6.0, *daily[5:]), 3)])
    assert run() == [(1, 6.0)], "a closed day takes late rows at once"
    assert run(close=True) == [(1, 6.0), (2, 4.0)]


def test_equal_landing_times_in_two_batches(spark):
    """Made-up rows: samples that landed together don't make each other late, in whichever batch they come."""
    landed, old, new = dt.datetime(2024, 5, 20), dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 19)
    row = lambda i, t, at: (i, t, 60.0, 25.0, 0.0, 80.0, 3.0, 10.0, t.date(), at)
    rows = [row(1, new, landed), row(2, old, landed), row(3, old, landed + dt.timedelta(microseconds=1))]
    for parts in ([rows], [[r] for r in rows], [rows[:1], rows[1:]]):
        carried, late = None, []
        for part in parts:
            batch = spark.createDataFrame(part, SCHEMA)
            late += [r["obs_id"] for r in monitor.too_late(batch, carried).collect()]
            carried = monitor._carry_on(batch, carried)
        assert late == [3]


def test_late_rows_with_nulls_and_repeats(spark):
    """Made-up rows: whole repeats count once, rows without a landing time count as landed before all others."""
    minute = lambda m: dt.datetime(2024, 5, 20, 23, 58) + dt.timedelta(minutes=m)
    row = lambda i, t, at: (i, t, 60.0, 25.0, 0.0, None, 3.0, 10.0, DAY.date(), at)
    day = lambda d: DAY + dt.timedelta(days=d)
    rows = [row(i, day(i * 7 % 11), minute(i // 3)) for i in range(40)] + [row(40, day(4), None), row(41, None, minute(5)), row(42, day(0), minute(0))]
    for carried in (None, (minute(0), day(9), day(5))):
        want = []
        for r in rows:
            earlier = [q[1] for q in rows if q[1] and r[-1] and (q[-1] is None or q[-1] < r[-1])]
            if carried and r[-1]:
                earlier.append(carried[1] if r[-1] > carried[0] else carried[2])
            if r[1] and earlier and r[1] < max(earlier) - dt.timedelta(hours=72):
                want.append((r[0], max(earlier) - dt.timedelta(hours=72)))
        got = monitor.too_late(spark.createDataFrame(rows + rows[10:], SCHEMA), carried)
        assert sorted((r["obs_id"], r["watermark"]) for r in got.collect()) == sorted(want)


def test_late_rows_are_found_without_shuffling_the_batch(spark):
    batch = spark.createDataFrame([(1, DAY, 60.0, 25.0, 0.0, 80.0, 3.0, 10.0, DAY.date(), DAY)], SCHEMA)
    plan = monitor.too_late(batch, None)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_batches_are_merged_without_caching_them(spark, monkeypatch):
    """Made-up rows: only the column that tells a batch's dates is read twice, so no copy of the batch is kept."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _landing(spark, f"{work}/hourly", "hourly", [(1, 5, (0.0, 80.0, 3.0, 10.0), 1), (1, 5, (0.0, 80.0, 3.0, 10.0), 1)])
    _landing(spark, f"{work}/daily", "daily", [(1, 0, (5.0, 1.0, 9.0, 0.0, 4.0, 12.0, 0.3), 1)])
    daily, hourly = (landing_stream(spark, f"{work}/{n}", obs_schema(PRODUCTS[n])) for n in ("daily", "hourly"))

    def persist(*_):
        raise AssertionError("a batch was cached")

    monkeypatch.setattr(type(daily), "persist", persist)
    run_available(rollup.start_daily_rollup(hourly, f"{work}/features", f"{work}/ck-rollup"))
    run_available(publish.start_daily_publication(daily, hourly, f"{work}/current", f"{work}/out", f"{work}/ck-daily"))
    assert rollup.daily_rollup_table(spark, f"{work}/features").count() == 1


def test_rows_outside_the_region_close_dates_but_are_not_kept(spark, monkeypatch):
    """Made-up rows, one landed twice; the dates of both products are found at once."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hourly = [(i, DAY + dt.timedelta(days=d), lat, 25.0, 0.0, 80.0, 3.0, 10.0, DAY.date(), DAY) for i, d, lat in ((1, 0, 60.0), (1, 0, 60.0), (2, 1, 50.0))]
    spark.createDataFrame(hourly, SCHEMA).write.parquet(f"{work}/hourly")
    _landing(spark, f"{work}/daily", "daily", [(1, 0, (5.0, 1.0, 9.0, 0.0, 4.0, 12.0, 0.3), 1)])
    streams = [landing_stream(spark, f"{work}/{n}", obs_schema(PRODUCTS[n]), None) for n in ("daily", "hourly")]

    def search(*_):
        raise AssertionError("a batch was read for the dates of one product")

    monkeypatch.setattr(tables, "partition_values", search)
    run_available(publish.start_daily_publication(*streams, f"{work}/current", f"{work}/out", f"{work}/ck"))
    assert [r["run_date"] for r in read_partitioned_csv(spark, f"{work}/out", DAILY_CSV_SCHEMA).collect()] == [DAY.date()]
    assert [r["obs_id"] for r in spark.read.parquet(f"{work}/current/hourly").collect()] == [1]


def test_merged_rows_are_published_as_they_are(spark, root):
    synop = read_product(spark, root, "synop")
    got = product_output_of_current(current_rows(synop).localCheckpoint(), PRODUCTS["synop"])
    assert _same(got, product_output(synop, PRODUCTS["synop"]))
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()
