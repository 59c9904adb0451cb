"""Climate views over current observations.

Monthly and regional summaries, rolling windows, per-point series, gap
filling, extremes, diurnal profiles and approximate statistics for
dashboards. Per-point neighbours (next present value) run per point and day
or month and only carry one row per bucket across buckets, so a point with a
large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridweather.catalog import PRODUCTS, Product, obs_schema, products_from_catalog
from gridweather.functions.time import MICROS_PER_HOUR, epoch_micros, micros_between, seconds_between
from gridweather.functions.values import nan_to_null, present
from gridweather.functions.weather import in_region, utc_date
from gridweather.operators.current import current_rows, landed_by, latest_by_key
from gridweather.operators.series import next_in_series
from gridweather.session import output_root
from gridweather.sinks.tables import replace_partitions, stored
from gridweather.sources.tables import read_catalog, read_obs, read_product, table_path

POINT = ["latitude", "longitude"]


def _clean(c: str) -> Column:
    return nan_to_null(c)


def monthly_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month and point: days, mean temperature, extremes and precipitation; each month written anew."""
    cur = current_rows(read_product(spark, root, "daily").where(in_region()))
    month = F.trunc(utc_date("timestamp"), "month")
    summary = cur.groupBy(month.alias("month"), *POINT).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(_clean("DailyMeanTemperature")).alias("temp_mean"),
        F.min(_clean("MinimumTemperature24h")).alias("temp_min"),
        F.max(_clean("MaximumTemperature24h")).alias("temp_max"),
        F.sum(_clean("Precipitation24h")).alias("precip_sum"),
        F.count(_clean("Precipitation24h")).alias("n_precip_days"),
    )
    months = stored(summary, "monthly-summary")
    replace_partitions(months, f"{output_root(spark)}/monthly", "month")
    return months


def regional_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Region-wide statistics of the daily product per UTC date."""
    cur = current_rows(read_product(spark, root, "daily").where(in_region()))
    t = _clean("DailyMeanTemperature")
    return cur.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(t).alias("n_temp"),
        F.avg(t).alias("temp_mean"),
        F.min(t).alias("temp_min"),
        F.max(t).alias("temp_max"),
        F.avg(_clean("Precipitation24h")).alias("precip_mean"),
    )


def _unpivot(df: DataFrame, keys: list[str], measures: list[str], name: str = "measure") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias("value")) for c in measures])
    return df.select(*keys, F.inline(pairs))


def approx_hourly_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily 10/50/90 % quantiles of hourly temperature, humidity and wind over the region.

    ``percentile_approx`` keeps a fixed-size sketch per group, so the
    aggregation is partial on the map side; rank error is at most n/accuracy.
    """
    cur = current_rows(read_product(spark, root, "hourly").where(in_region()))
    long = _unpivot(
        cur.withColumn("date", utc_date("timestamp")), ["date"], ["Temperature", "Humidity", "WindSpeedMS"]
    ).where(present("value"))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    agg = long.groupBy("date", "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("date", "measure", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))


def approx_distinct_points(spark: SparkSession, root: str, log_entries: int = 14) -> DataFrame:
    """Estimated distinct grid points per product and UTC date.

    One theta sketch of hashed points per group, combined before the shuffle. A
    sketch counts exactly up to 2**log_entries points; beyond that its standard
    error is about 1/sqrt(2**log_entries), 0.8 %.
    """

    def build(df: DataFrame, p: Product) -> DataFrame:
        sketch = F.theta_sketch_agg(F.xxhash64(*POINT), log_entries)
        return df.groupBy(F.lit(p.name).alias("product"), utc_date("timestamp").alias("date")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.theta_sketch_estimate(sketch).cast("long").alias("approx_points")
        )

    return reduce(lambda a, b: a.unionByName(b), [build(read_obs(spark, root, p.table), p) for p in PRODUCTS.values()])


def approx_landing_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate landing-delay distribution per table and run (seconds after the run day ends)."""

    def build(df: DataFrame, p: Product) -> DataFrame:
        lag = seconds_between(F.date_add("run_date", 1), F.col("landed_at"))
        g = df.select(F.lit(p.table).alias("table_name"), "run_date", lag.alias("lag"))
        q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
        return g.groupBy("table_name", "run_date").agg(
            F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag").alias("max_seconds")
        )

    out = reduce(lambda a, b: a.unionByName(b), [build(read_obs(spark, root, p.table), p) for p in PRODUCTS.values()])
    return out.select(
        "table_name",
        "run_date",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "max_seconds",
    )


def tempsum_monotonic_check(spark: SparkSession, root: str) -> DataFrame:
    """Points whose effective temperature sum falls from one present value to the next."""
    cur = current_rows(read_product(spark, root, "kasvukausi")).where(present("EffectiveTemperatureSum"))
    s = next_in_series(
        cur.select(*POINT, "timestamp", F.col("EffectiveTemperatureSum").alias("value")),
        POINT,
        "timestamp",
        F.trunc(utc_date("timestamp"), "month"),
        ["value"],
    )
    pairs = s.select(
        *POINT,
        F.col("timestamp").alias("prev_timestamp"),
        F.col("value").alias("prev_value"),
        F.col("next_timestamp").alias("timestamp"),
        F.col("next_value").alias("value"),
    )
    return pairs.where(F.col("prev_value") > F.col("value")).withColumn("drop", F.col("prev_value") - F.col("value"))


def daily_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line fill of days missing between a point's present daily mean temperatures."""
    cur = current_rows(read_product(spark, root, "daily")).where(present("DailyMeanTemperature"))
    days = cur.groupBy(*POINT, utc_date("timestamp").alias("d0")).agg(F.avg("DailyMeanTemperature").alias("v0"))
    pairs = next_in_series(days, POINT, "d0", F.trunc("d0", "month"), ["v0"]).select(
        *POINT, "d0", "v0", F.col("next_d0").alias("d1"), F.col("next_v0").alias("v1")
    )
    gaps = pairs.where(F.datediff("d1", "d0") > 1)
    filled = gaps.select(
        *POINT, "d0", "v0", "d1", "v1", F.explode(F.sequence(F.date_add("d0", 1), F.date_sub("d1", 1))).alias("date")
    )
    span = F.datediff("d1", "d0")
    return filled.select(
        *POINT,
        "date",
        (F.col("v0") + (F.col("v1") - F.col("v0")) * F.datediff("date", "d0") / span).alias("filled"),
        (span - 1).cast("int").alias("gap_days"),
    )


def fill_hours(hourly: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Straight-line fill of whole hours between present temperatures that are up to ``max_gap_hours`` apart."""
    cur = hourly.where(present("Temperature"))
    series = next_in_series(
        cur.select(*POINT, "timestamp", "Temperature"), POINT, "timestamp", utc_date("timestamp"), ["Temperature"]
    )
    pairs = series.select(
        *POINT,
        F.col("timestamp").alias("h0"),
        F.col("Temperature").alias("t0"),
        F.col("next_timestamp").alias("h1"),
        F.col("next_Temperature").alias("t1"),
    )
    span_us = micros_between("h0", "h1")
    gaps = pairs.where(span_us <= max_gap_hours * MICROS_PER_HOUR)
    next_hour = F.timestamp_add("MICROSECOND", F.lit(MICROS_PER_HOUR) - epoch_micros("h0") % MICROS_PER_HOUR, F.col("h0"))
    hours = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_gap_hours)), lambda k: F.timestamp_add("HOUR", k, next_hour)),
        lambda h: h < F.col("h1"),
    )
    ex = gaps.select(*POINT, "h0", "t0", "h1", "t1", F.explode(hours).alias("timestamp"))
    frac = micros_between("h0", "timestamp") / micros_between("h0", "h1")
    return ex.select(
        *POINT,
        "timestamp",
        (F.col("t0") + (F.col("t1") - F.col("t0")) * frac).alias("filled"),
        (F.floor(micros_between("h0", "h1") / F.lit(MICROS_PER_HOUR)) - 1).cast("int").alias("gap_hours"),
    )


def hourly_gap_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Fill isolated missing hours of current temperatures."""
    return fill_hours(current_rows(read_product(spark, root, "hourly")))


def as_of_observations(spark: SparkSession, root: str, as_of: str = "2024-05-20 18:15:00") -> DataFrame:
    """The hourly observations exactly as known at ``as_of`` (time travel over landings)."""
    return latest_by_key(landed_by(read_product(spark, root, "hourly"), as_of))


def point_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """One record per in-region point with its whole date-ordered daily series."""
    cur = current_rows(read_product(spark, root, "daily").where(in_region()))
    item = F.struct(
        utc_date("timestamp").alias("date"),
        _clean("DailyMeanTemperature").alias("temp_mean"),
        _clean("Precipitation24h").alias("precip"),
    )
    g = cur.groupBy(*POINT).agg(F.sort_array(F.collect_list(item)).alias("series"))
    return g.select(
        *POINT,
        F.size("series").cast("int").alias("n_days"),
        F.col("series")[0]["date"].alias("first_date"),
        F.element_at("series", -1)["date"].alias("last_date"),
        "series",
    )


def daily_extremes_top10(spark: SparkSession, root: str, k: int = 10, spread: int = 64) -> DataFrame:
    """Per date the k warmest (by daily maximum) and k coldest (by daily minimum) in-region points.

    Two-phase top-k: each (date, kind, hash bucket of the point) keeps its
    own top k, then the date keeps the top k of those candidates, so no task
    ever sorts a whole date.
    """
    cur = current_rows(read_product(spark, root, "daily").where(in_region())).withColumn("date", utc_date("timestamp"))
    warm = cur.where(present("MaximumTemperature24h")).select(
        "date", F.lit("warmest").alias("kind"), *POINT, F.col("MaximumTemperature24h").alias("value"),
        (-F.col("MaximumTemperature24h")).alias("_o"),
    )
    cold = cur.where(present("MinimumTemperature24h")).select(
        "date", F.lit("coldest").alias("kind"), *POINT, F.col("MinimumTemperature24h").alias("value"),
        F.col("MinimumTemperature24h").alias("_o"),
    )
    both = warm.unionByName(cold).withColumn("_b", F.pmod(F.xxhash64(*POINT), F.lit(spread)))
    order = [F.col("_o"), F.col("latitude"), F.col("longitude")]
    local = both.withColumn("_r", F.row_number().over(Window.partitionBy("date", "kind", "_b").orderBy(*order)))
    cands = local.where(F.col("_r") <= k)
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy("date", "kind").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("date", "kind", F.col("rank").cast("int"), *POINT, "value")


def synop_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per point and day: three-hourly sample count, mean and extremes of each measure."""
    cur = current_rows(read_product(spark, root, "synop").where(in_region()))
    aggs = []
    for c, n in (("Temperature", "temp"), ("WindSpeedMS", "wind"), ("Humidity", "humid")):
        v = _clean(c)
        aggs += [F.avg(v).alias(f"{n}_mean"), F.min(v).alias(f"{n}_min"), F.max(v).alias(f"{n}_max")]
    return cur.groupBy(utc_date("timestamp").alias("date"), *POINT).agg(F.count(F.lit(1)).alias("n_samples"), *aggs)


def rolling_7day_daily_weather(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Trailing seven-day mean temperature and precipitation total per point and date.

    Rows are first reduced to one per point and date, so the window over a point
    holds at most one row for each day of the calendar, however dense its landings.
    """
    cur = current_rows(read_product(spark, root, "daily")).where(F.col("timestamp").isNotNull())
    t, p = _clean("DailyMeanTemperature"), _clean("Precipitation24h")
    per_day = cur.groupBy(utc_date("timestamp").alias("date"), *POINT).agg(
        F.sum(t).alias("ts"), F.count(t).alias("tn"), F.sum(p).alias("ps"), F.count(p).alias("pn")
    )
    week = Window.partitionBy(*POINT).orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    s = per_day.select(
        "date",
        *POINT,
        F.sum("ts").over(week).alias("ts7"),
        F.sum("tn").over(week).alias("n_temp_days"),
        F.sum("ps").over(week).alias("ps7"),
        F.sum("pn").over(week).alias("n_precip_days"),
    )
    return s.select(
        "date",
        *POINT,
        F.when(F.col("n_temp_days") > 0, F.col("ts7") / F.col("n_temp_days")).alias("temp_mean_7d"),
        "n_temp_days",
        F.when(F.col("n_precip_days") > 0, F.col("ps7")).alias("precip_7d"),
        "n_precip_days",
    )


def hourly_diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature, humidity and wind per point and UTC hour of day over the whole span."""
    cur = current_rows(read_product(spark, root, "hourly"))
    return cur.groupBy(*POINT, F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg(_clean("Temperature")).alias("temp_mean"),
        F.avg(_clean("Humidity")).alias("humid_mean"),
        F.avg(_clean("WindSpeedMS")).alias("wind_mean"),
    )


def observations_long(spark: SparkSession, root: str) -> DataFrame:
    """All five products as one long table of current values, schemas built from the landed catalog.

    The catalog (five rows, never grows) is read on the driver. A catalog
    parameter missing from its table's files is an error, not a column of
    NULLs.
    """
    catalog = products_from_catalog(read_catalog(spark, root))
    frames = []
    for name, p in catalog.items():
        known = PRODUCTS.get(name)
        table = known.table if known else p.table
        stored = set(spark.read.parquet(table_path(root, table)).schema.fieldNames())
        absent = [c for c in p.params if c not in stored]
        if absent:
            raise ValueError(f"table {table} lacks catalog parameters {absent}")
        spec = Product(name, p.model, p.params, p.label, table, p.time_step_minutes)
        df = spark.read.schema(obs_schema(spec)).parquet(table_path(root, table))
        cur = current_rows(df)
        long = _unpivot(cur, ["timestamp", *POINT], list(p.params), name="parameter")
        frames.append(
            long.select(F.lit(name).alias("product"), "timestamp", *POINT, "parameter", nan_to_null("value").alias("value"))
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def weather_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken run of frost, hot or dry days at a grid point, with its first and last day.

    Frost is a minimum below 0 degC, heat a maximum above 25 degC, dry less than
    1 mm of precipitation. A missing value or date ends a spell. Days are first
    reduced to one row per point and date, so a point's series is as long as the
    calendar, however often it was landed.
    """
    meets = {
        "frost": _clean("MinimumTemperature24h") < 0,
        "heat": _clean("MaximumTemperature24h") > 25,
        "dry": _clean("Precipitation24h") < 1,
    }
    cur = current_rows(read_product(spark, root, "daily").where(in_region()))
    days = cur.groupBy(utc_date("timestamp").alias("date"), *POINT).agg(
        *[F.min(F.coalesce(met, F.lit(False))).alias(kind) for kind, met in meets.items()]
    )
    kinds = F.filter(F.array(*[F.when(F.col(kind), F.lit(kind)) for kind in meets]), lambda k: k.isNotNull())
    spell = [*POINT, "kind"]
    nth = F.row_number().over(Window.partitionBy(*spell).orderBy("date"))
    runs = days.select(*POINT, "date", F.explode(kinds).alias("kind")).withColumn("run", F.date_sub("date", nth))
    return runs.groupBy(*spell, "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("n_days")
    ).drop("run")
