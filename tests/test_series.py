"""Bucketed series neighbours and running sums equal plain per-key windows."""

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridweather.operators.series import next_in_series, running_sum


def _rows():
    base = dt.datetime(2024, 5, 1)
    rows = []
    # A hot key: many hours across several days, with whole days missing.
    for h in range(0, 24 * 9, 1):
        if 24 * 3 <= h < 24 * 5:
            continue
        rows.append(("hot", base + dt.timedelta(hours=h), None if h % 7 == 0 else float(h % 13)))
    # Sparse keys: one row, rows far apart, a midnight boundary.
    rows.append(("one", base, 1.5))
    rows += [("far", base, 2.0), ("far", base + dt.timedelta(days=20), -1.0), ("far", base + dt.timedelta(days=40), None)]
    rows += [("mid", base + dt.timedelta(hours=23), 4.0), ("mid", base + dt.timedelta(hours=24), 5.0)]
    return rows


def _df(spark):
    return spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, v double")


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def test_next_in_series_matches_lead(spark):
    df = _df(spark)
    got = next_in_series(df, ["k"], "ts", F.to_date("ts"), ["v"]).collect()
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("*", F.lead("ts").over(w).alias("next_ts"), F.lead("v").over(w).alias("next_v")).collect()
    assert len(got) == len(want) == len(_rows())
    got_m = {(r.k, r.ts): (r.v, r.next_ts, r.next_v) for r in got}
    want_m = {(r.k, r.ts): (r.v, r.next_ts, r.next_v) for r in want}
    assert got_m.keys() == want_m.keys()
    for k, vals in want_m.items():
        assert all(_same(a, b) for a, b in zip(got_m[k], vals)), (k, got_m[k], vals)


def test_next_in_series_by_month_buckets(spark):
    df = _df(spark)
    got = next_in_series(df, ["k"], "ts", F.trunc(F.to_date("ts"), "month"), ["v"], prefix="n_")
    far = sorted((r.ts, r.n_ts) for r in got.where(F.col("k") == "far").collect())
    assert far[0][1] == dt.datetime(2024, 5, 21)
    assert far[1][1] == dt.datetime(2024, 6, 10)
    assert far[2][1] is None


def test_running_sum_matches_window(spark):
    df = _df(spark)
    got = running_sum(df, ["k"], "ts", F.to_date("ts"), "v", "cum").collect()
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.sum(F.coalesce("v", F.lit(0.0))).over(w).alias("cum")).collect()
    got_m = {(r.k, r.ts): r.cum for r in got}
    want_m = {(r.k, r.ts): r.cum for r in want}
    assert got_m.keys() == want_m.keys()
    for k, v in want_m.items():
        assert _same(got_m[k], v), (k, got_m[k], v)


def test_bucketed_series_match_plain_windows_on_random_series(spark):
    """Random keys and sparse hours over several weeks, values with NULLs, against plain windows."""
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 30)
    rows = []
    for k in ("a", "b", "c", "d"):
        hours = rng.sample(range(24 * 45), rng.randint(1, 300))
        for h in hours:
            v = None if rng.random() < 0.15 else round(rng.uniform(-20, 20), 3)
            rows.append((k, base + dt.timedelta(hours=h), v))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select(
        "*",
        F.lead("ts").over(w).alias("next_ts"),
        F.lead("v").over(w).alias("next_v"),
        F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
    )
    for bucket in (F.to_date("ts"), F.trunc(F.to_date("ts"), "month")):
        nxt = next_in_series(df, ["k"], "ts", bucket, ["v"])
        got = running_sum(nxt, ["k"], "ts", bucket, "v", "cum")
        got_m = {(r.k, r.ts): (r.next_ts, r.next_v, r.cum) for r in got.collect()}
        want_m = {(r.k, r.ts): (r.next_ts, r.next_v, r.cum) for r in want.collect()}
        assert got_m.keys() == want_m.keys()
        for key, vals in want_m.items():
            assert all(_same(a, b) for a, b in zip(got_m[key], vals)), (key, got_m[key], vals)
