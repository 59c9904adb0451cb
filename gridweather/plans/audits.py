"""Operational audits of the landed observation tables.

Coverage, lateness, repeats, revisions, completeness, region membership and
cross-product consistency. Reports over all five tables aggregate each table
on its own first (partial aggregation before every shuffle) and only then
combine the small per-table results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.catalog import PRODUCTS, Product
from gridweather.functions.time import micros_between
from gridweather.functions.values import missing, nan_to_null, present
from gridweather.functions.weather import in_region, utc_date
from gridweather.operators.current import current_rows
from gridweather.plans.outputs import DAILY_OUTPUT_COLUMNS, DAILY_PARAMS, daily_output
from gridweather.sources.tables import read_obs, read_product

HOURLY = PRODUCTS["hourly"]
FEATURES = ("rel_humid_avg", "rel_humid_max", "rel_humid_min", "wind_speed_avg", "vapour_press")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _each_table(spark: SparkSession, root: str, build) -> DataFrame:
    """Apply ``build(df, product)`` to each observation table and union the results."""
    return _union([build(read_obs(spark, root, p.table), p) for p in PRODUCTS.values()])


def landing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Landed grid-point time steps per product and day against what the grid implies."""

    def build(df: DataFrame, p: Product) -> DataFrame:
        samples = df.select(F.lit(p.name).alias("product"), "timestamp", "latitude", "longitude").distinct()
        per_day = samples.groupBy("product", utc_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("n_rows"))
        points = (
            df.select(F.lit(p.name).alias("product"), "latitude", "longitude")
            .distinct()
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("n_points"))
        )
        return per_day.join(points, "product").withColumn("steps", F.lit(p.steps_per_day))

    out = _each_table(spark, root, build)
    expected = F.col("n_points") * F.col("steps")
    return out.select(
        "product",
        "date",
        "n_points",
        "n_rows",
        expected.cast("long").alias("expected"),
        (expected - F.col("n_rows")).cast("long").alias("missing"),
    )


def _hourly_day_counts(current_hourly: DataFrame) -> DataFrame:
    complete = reduce(lambda a, b: a & b, [present(c) for c in HOURLY.params])
    return current_hourly.groupBy(utc_date("timestamp").alias("date"), "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n_hourly"), F.count(F.when(complete, 1)).alias("n_complete")
    )


def missing_hourly_point_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows whose point and date have no complete hourly sample (lost from the output)."""
    daily = current_rows(read_product(spark, root, "daily")).select(
        "timestamp", "latitude", "longitude", utc_date("timestamp").alias("date")
    )
    counts = _hourly_day_counts(current_rows(read_product(spark, root, "hourly")))
    j = daily.join(counts, ["date", "latitude", "longitude"], "left")
    return j.where(F.coalesce(F.col("n_complete"), F.lit(0)) == 0).select(
        "timestamp", "latitude", "longitude", F.coalesce(F.col("n_hourly"), F.lit(0)).cast("long").alias("n_hourly")
    )


def late_landings(spark: SparkSession, root: str, lag: str = "42 hours 15 minutes") -> DataFrame:
    """Rows landed later than ``lag`` after the end of their UTC day, per table and day."""
    day_end = F.date_add(utc_date("timestamp"), 1).cast("timestamp_ntz")
    late_us = micros_between(day_end, F.col("landed_at"))
    is_late = F.col("landed_at") > day_end + F.expr(f"INTERVAL {lag}")

    def build(df: DataFrame, p: Product) -> DataFrame:
        return df.groupBy(F.lit(p.table).alias("table_name"), utc_date("timestamp").alias("date")).agg(
            F.count(F.when(is_late, 1)).alias("n_late"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max(late_us).alias("max_late_us"),
        )

    out = _each_table(spark, root, build).where(F.col("n_late") > 0)
    return out.select(
        "table_name",
        "date",
        "n_late",
        "n_rows",
        F.floor(F.col("max_late_us") / F.lit(1_000_000)).cast("long").alias("max_late_seconds"),
    )


def revised_values(spark: SparkSession, root: str) -> DataFrame:
    """Superseded hourly landings whose measures differ from the current version."""
    raw = read_product(spark, root, "hourly")
    cur = current_rows(raw)
    key = ["timestamp", "latitude", "longitude"]
    new = cur.select(
        *key,
        F.col("obs_id").alias("new_obs_id"),
        F.col("landed_at").alias("new_landed_at"),
        *[nan_to_null(c).alias(f"new_{c}") for c in HOURLY.params],
    )
    old = raw.select(
        *key,
        F.col("obs_id").alias("old_obs_id"),
        F.col("landed_at").alias("old_landed_at"),
        *[nan_to_null(c).alias(f"old_{c}") for c in HOURLY.params],
    )
    differs = reduce(lambda a, b: a | b, [~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in HOURLY.params])
    j = old.join(new, key).where(differs)
    return j.select(
        *key,
        "old_obs_id",
        "new_obs_id",
        F.col("old_Humidity").alias("old_humidity"),
        F.col("new_Humidity").alias("new_humidity"),
        F.col("old_Temperature").alias("old_temperature"),
        F.col("new_Temperature").alias("new_temperature"),
        "old_landed_at",
        "new_landed_at",
    ).distinct()


def duplicate_landings_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and repeated samples per table and run date."""

    def build(df: DataFrame, p: Product) -> DataFrame:
        t = F.lit(p.table).alias("table_name")
        whole = df.groupBy(t, *df.columns).agg(F.count(F.lit(1)).alias("c"))
        per_key = whole.groupBy("table_name", "run_date", "timestamp", "latitude", "longitude").agg(
            F.sum("c").alias("c"), F.count(F.lit(1)).alias("w")
        )
        return per_key.groupBy("table_name", "run_date").agg(
            F.sum("c").alias("n_rows"), F.sum("w").alias("n_whole"), F.count(F.lit(1)).alias("n_keys")
        )

    out = _each_table(spark, root, build)
    return out.select(
        "table_name",
        "run_date",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("n_whole")).cast("long").alias("exact_repeats"),
        (F.col("n_rows") - F.col("n_keys")).cast("long").alias("key_repeats"),
    )


def incomplete_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: current hourly samples dropped by the completeness rule and which measure caused it."""
    cur = current_rows(read_product(spark, root, "hourly"))
    any_missing = reduce(lambda a, b: a | b, [missing(c) for c in HOURLY.params])
    names = {
        "Precipitation1h": "missing_precipitation",
        "Humidity": "missing_humidity",
        "WindSpeedMS": "missing_wind",
        "Temperature": "missing_temperature",
    }
    return cur.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(any_missing, 1)).alias("n_dropped"),
        *[F.count(F.when(missing(c), 1)).alias(names[c]) for c in HOURLY.params],
    )


def _points_per_table(spark: SparkSession, root: str) -> DataFrame:
    def build(df: DataFrame, p: Product) -> DataFrame:
        return df.groupBy(F.lit(p.table).alias("table_name"), "latitude", "longitude").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
        )

    return _each_table(spark, root, build)


def points_outside_region(spark: SparkSession, root: str) -> DataFrame:
    """Grid points outside the region box, with how many tables and rows report them."""
    pts = _points_per_table(spark, root).where(~in_region())
    return pts.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).cast("int").alias("n_tables"), F.sum("n_rows").cast("long").alias("n_rows")
    )


def point_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every grid point with region membership, reporting products and first/last sample time."""
    pts = _points_per_table(spark, root)
    flags = [
        F.max(F.col("table_name") == F.lit(p.table)).alias(f"has_{p.table[4:]}") for p in PRODUCTS.values()
    ]
    agg = pts.groupBy("latitude", "longitude").agg(
        *flags, F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return agg.select(
        "latitude",
        "longitude",
        in_region().alias("in_region"),
        "has_hourly",
        "has_synop",
        "has_daily",
        "has_tempsum",
        "has_snow",
        "first_seen",
        "last_seen",
    )


def daily_vs_hourly_temperature_check(spark: SparkSession, root: str) -> DataFrame:
    """Daily min/max temperature against the extremes of the same day's hourly temperatures."""
    daily = current_rows(read_product(spark, root, "daily")).where(
        present("MinimumTemperature24h") & present("MaximumTemperature24h")
    )
    hourly = current_rows(read_product(spark, root, "hourly")).where(present("Temperature"))
    ext = hourly.groupBy(utc_date("timestamp").alias("date"), "latitude", "longitude").agg(
        F.min("Temperature").alias("hourly_min"),
        F.max("Temperature").alias("hourly_max"),
        F.count(F.lit(1)).alias("n_hours"),
    )
    j = daily.withColumn("date", utc_date("timestamp")).join(ext, ["date", "latitude", "longitude"])
    return j.select(
        "timestamp",
        "latitude",
        "longitude",
        "hourly_min",
        "hourly_max",
        "n_hours",
        (F.col("hourly_min") - F.col("MinimumTemperature24h")).alias("min_gap"),
        (F.col("MaximumTemperature24h") - F.col("hourly_max")).alias("max_gap"),
    )


def synop_vs_hourly_check(spark: SparkSession, root: str) -> DataFrame:
    """Three-hourly minus hourly values at the same time and exact point."""
    key = ["timestamp", "latitude", "longitude"]
    cols = ("Temperature", "WindSpeedMS", "Humidity")
    s = current_rows(read_product(spark, root, "synop")).select(*key, *[nan_to_null(c).alias(f"s_{c}") for c in cols])
    h = current_rows(read_product(spark, root, "hourly")).select(*key, *[nan_to_null(c).alias(f"h_{c}") for c in cols])
    j = s.join(h, key)
    return j.select(
        *key,
        (F.col("s_Temperature") - F.col("h_Temperature")).alias("temp_diff"),
        (F.col("s_WindSpeedMS") - F.col("h_WindSpeedMS")).alias("wind_diff"),
        (F.col("s_Humidity") - F.col("h_Humidity")).alias("humid_diff"),
    )


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What each run landed per table: rows, points, covered time span and landing times."""

    def build(df: DataFrame, p: Product) -> DataFrame:
        per_point = df.groupBy(F.lit(p.table).alias("table_name"), "run_date", "latitude", "longitude").agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("t0"),
            F.max("timestamp").alias("t1"),
            F.min("landed_at").alias("l0"),
            F.max("landed_at").alias("l1"),
        )
        return per_point.groupBy("table_name", "run_date").agg(
            F.sum("n").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_points"),
            F.min("t0").alias("first_ts"),
            F.max("t1").alias("last_ts"),
            F.min("l0").alias("first_landed"),
            F.max("l1").alias("last_landed"),
        )

    return _each_table(spark, root, build)


# Physically valid range per measure as (low, high), edges valid; None is unbounded.
VALID_RANGES: dict[str, tuple[float | None, float | None]] = {
    "Humidity": (0.0, 100.0),
    "Temperature": (-60.0, 45.0),
    "DailyMeanTemperature": (-60.0, 45.0),
    "MinimumTemperature24h": (-60.0, 45.0),
    "MaximumTemperature24h": (-60.0, 45.0),
    "VolumetricSoilWaterLayer1": (0.0, 1.0),
    "Precipitation1h": (0.0, None),
    "Precipitation24h": (0.0, None),
    "WindSpeedMS": (0.0, None),
    "MaximumWind": (0.0, None),
    "DailyGlobalRadiation": (0.0, None),
    "EffectiveTemperatureSum": (0.0, None),
    "WaterEquivalentOfSnow": (0.0, None),
}


def _out_of_range(value: Column, parameter: Column) -> Column:
    cond = F.lit(False)
    for name, (lo, hi) in VALID_RANGES.items():
        bad = (value == F.lit(float("inf"))) | (value == F.lit(float("-inf")))
        if lo is not None:
            bad = bad | (value < F.lit(lo))
        if hi is not None:
            bad = bad | (value > F.lit(hi))
        cond = F.when(parameter == F.lit(name), bad).otherwise(cond)
    return cond


def out_of_range_values(spark: SparkSession, root: str) -> DataFrame:
    """Present values outside their physical range, one row per current row and measure."""

    def build(df: DataFrame, p: Product) -> DataFrame:
        cur = current_rows(df)
        pairs = F.array(*[F.struct(F.lit(c).alias("parameter"), F.col(c).alias("value")) for c in p.params])
        long = cur.select(
            F.lit(p.table).alias("table"), "obs_id", "timestamp", "latitude", "longitude", F.inline(pairs)
        )
        return long.where(present("value") & _out_of_range(F.col("value"), F.col("parameter")))

    return _each_table(spark, root, build)


def run_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Run dates missing inside each table's span, and whether other runs covered that data date."""

    def build(df: DataFrame, p: Product) -> DataFrame:
        t = F.lit(p.table).alias("table")
        runs = df.select(t, "run_date").distinct()
        days = df.select(t, utc_date("timestamp").alias("run_date")).distinct().withColumn("covered", F.lit(True))
        span = runs.groupBy("table").agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
        every = span.select("table", F.explode(F.sequence("lo", "hi")).alias("run_date"))
        gaps = every.join(runs, ["table", "run_date"], "left_anti")
        return gaps.join(days, ["table", "run_date"], "left").select(
            "table", "run_date", F.coalesce(F.col("covered"), F.lit(False)).alias("covered")
        )

    return _each_table(spark, root, build)


def output_changes(before: DataFrame, after: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Rows of two daily outputs that differ by key: added, removed or changed (with column names)."""
    key = ["timestamp", "latitude", "longitude"]
    cols = [c for c in DAILY_OUTPUT_COLUMNS if c not in key and c != "run_date"]
    a = before.select(*key, *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_a"))
    b = after.select(*key, *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    j = a.join(b, key, "full_outer")

    def differs(c: str) -> Column:
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        if c in FEATURES:
            close = F.abs(x - y) <= F.lit(tol) * F.greatest(F.abs(x), F.abs(y))
            return ~(x.eqNullSafe(y) | F.coalesce(close, F.lit(False)))
        return ~x.eqNullSafe(y)

    names = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in cols]), lambda n: n.isNotNull())
    change = (
        F.when(F.col("_a").isNull(), "added")
        .when(F.col("_b").isNull(), "removed")
        .when(F.size(names) > 0, "changed")
    )
    out = j.select(
        *key,
        change.alias("change"),
        F.when(change == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def daily_output_changes(
    spark: SparkSession, root: str, t0: str = "2024-05-13 00:00:00", t1: str = "2024-06-10 00:00:00"
) -> DataFrame:
    """Daily output rows that change between two knowledge instants (features compared unrounded)."""
    daily = read_product(spark, root, "daily")
    hourly = read_product(spark, root, "hourly")
    before = daily_output(daily, hourly, as_of=t0, rounded=False)
    after = daily_output(daily, hourly, as_of=t1, rounded=False)
    return output_changes(before, after)


def hourly_vs_daily_precipitation_check(spark: SparkSession, root: str) -> DataFrame:
    """Daily precipitation against the sum of the same point's hourly precipitation that date."""
    daily = current_rows(read_product(spark, root, "daily")).where(present("Precipitation24h"))
    hourly = current_rows(read_product(spark, root, "hourly")).where(present("Precipitation1h"))
    sums = hourly.groupBy(utc_date("timestamp").alias("date"), "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("Precipitation1h").alias("hourly_sum")
    )
    j = daily.withColumn("date", utc_date("timestamp")).join(sums, ["date", "latitude", "longitude"])
    return j.select(
        "timestamp",
        "latitude",
        "longitude",
        "n_hours",
        "hourly_sum",
        F.col("Precipitation24h").alias("daily_value"),
        (F.col("Precipitation24h") - F.col("hourly_sum")).alias("diff"),
    )
