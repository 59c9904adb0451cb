"""Physical plans: decoding never shuffles, hot paths stay JVM-side, filters reach the scan."""

import contextlib
import io

from pyspark.sql import functions as F
from gridweather.plans import climate, hourly, outputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _shuffles(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]


def test_inclusive_slices_are_not_dealt_by_date_alone(spark, root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(hourly.hourly_daily_features_closed(spark, root), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    samples = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    # the only exchange by run date alone is that of the distinct dates
    assert sum("latitude" not in line for line in samples) == 1, samples


def test_rolling_week_scans_once(spark, root):
    assert _plan(climate.rolling_7day_daily_weather(spark, root), "simple").count("FileScan") == 1


def test_rollup_and_daily_output_stay_jvm_side(spark, root):
    for df in (hourly.hourly_daily_features(spark, root), outputs.daily_weather_run(spark, root)):
        plan = _plan(df)
        assert not any(n in plan for n in PYTHON_NODES)
        assert "WholeStageCodegen subtrees" in _plan(df, "codegen")


def test_region_and_columns_reach_the_scan(spark, root):
    plan = _plan(outputs.three_hour_run(spark, root))
    assert "GreaterThanOrEqual(longitude" in plan and "LessThanOrEqual(latitude" in plan
    scan_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan_schemas and all("body" not in s for s in scan_schemas)


def test_results_do_not_depend_on_shuffle_partition_count(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = hourly.hourly_daily_features(spark, root)
            got.append(df.select(F.sort_array(F.collect_list(F.struct(*df.columns))).alias("rows")).first().rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0] == got[1] and len(got[0]) > 0
