"""Derived products: snow areas and depth, recomputed temperature sums, a daily
temperature model and interpolation onto a regular grid.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.catalog import REGION_BOX
from gridweather.functions.values import nan_to_null, present
from gridweather.functions.weather import in_region, utc_date
from gridweather.operators.current import current_rows
from gridweather.operators.kriging import KM_PER_DEG, neighbourhoods, ordinary_kriging, ordinary_kriging_by_date
from gridweather.operators.rollup import HOURLY_PARAMS, complete_samples
from gridweather.operators.series import running_sum
from gridweather.operators.spatial import connected_areas
from gridweather.session import scratch_dir
from gridweather.sinks.tables import stored
from gridweather.sources.tables import read_product

POINT = ["latitude", "longitude"]


def snow_cover_regions(spark: SparkSession, root: str, dlat: float = 0.02, dlon: float = 0.03) -> DataFrame:
    """Per date, snow-covered points grouped into connected areas (neighbours within dlat and dlon)."""
    cur = current_rows(read_product(spark, root, "snow").where(in_region()))
    snowy = cur.where(present("WaterEquivalentOfSnow") & (F.col("WaterEquivalentOfSnow") > 0)).select(
        utc_date("timestamp").alias("date"), *POINT, F.col("WaterEquivalentOfSnow").alias("swe")
    )
    labels = connected_areas(snowy.select("date", *POINT), ["date"], dlat, dlon)
    tagged = stored(snowy.join(labels, ["date", *POINT]), "snow-points")
    # Stored too, so that the join below isn't bound to the areas' partitioning: one area can hold most of a date.
    areas = stored(tagged.groupBy("date", "label").agg(F.count(F.lit(1)).alias("area_points"), F.sum("swe").alias("area_swe")), "snow-areas")
    return tagged.join(areas, ["date", "label"]).select(
        "date",
        *POINT,
        F.col("label.latitude").alias("area_lat"),
        F.col("label.longitude").alias("area_lon"),
        "area_points",
        "area_swe",
    )


def snow_depth_from_water_equivalent(spark: SparkSession, root: str, density_kg_m3: float = 300.0) -> DataFrame:
    """Daily snow depth (cm) of in-region points from water equivalent (mm) and a bulk snow density.

    depth_cm = SWE_mm / density * 100; 300 kg/m3 is a typical settled
    seasonal snowpack. Zero water equivalent gives zero depth.
    """
    cur = current_rows(read_product(spark, root, "snow").where(in_region())).where(present("WaterEquivalentOfSnow"))
    return cur.select(
        "timestamp",
        *POINT,
        "WaterEquivalentOfSnow",
        (F.col("WaterEquivalentOfSnow") / F.lit(density_kg_m3) * F.lit(100.0)).alias("snow_depth_cm"),
        utc_date("timestamp").alias("run_date"),
    )


def effective_temperature_sum_recompute(spark: SparkSession, root: str, base_c: float = 5.0) -> DataFrame:
    """Recompute the growing-season effective temperature sum from daily mean temperatures.

    Each day adds max(DailyMeanTemperature - base, 0) degree days. A point's
    season starts on the first day with a service sum; before it the sum is
    zero. If that is the point's first day of all, the season may have begun
    earlier, so the sum goes on from the service's value; ``diff`` shows the
    drift from it. A point without any service sum has none here either.
    """
    daily = current_rows(read_product(spark, root, "daily")).select(
        utc_date("timestamp").alias("date"), *POINT, nan_to_null("DailyMeanTemperature").alias("t")
    )
    ts = current_rows(read_product(spark, root, "kasvukausi")).select(
        utc_date("timestamp").alias("date"), *POINT, nan_to_null("EffectiveTemperatureSum").alias("service_sum")
    )
    d = daily.groupBy("date", *POINT).agg(F.avg("t").alias("t"))
    s = ts.groupBy("date", *POINT).agg(F.max("service_sum").alias("service_sum"))
    j = d.join(s, ["date", *POINT], "left")
    inc = F.greatest(F.coalesce(F.col("t") - F.lit(base_c), F.lit(0.0)), F.lit(0.0))
    run = running_sum(j.withColumn("degree_days", inc), POINT, "date", F.trunc("date", "month"), "degree_days", "cum")
    in_season = F.when(F.col("service_sum").isNotNull(), F.col("date"))
    anchors = run.groupBy(*POINT).agg(
        F.min("date").alias("_first"), F.min(in_season).alias("_start"), F.min_by(F.struct("service_sum", "degree_days", "cum"), in_season).alias("_at")
    )
    anchored = run.join(anchors, POINT, "left")
    begin = F.when(F.col("_start") == F.col("_first"), F.col("_at.service_sum")).otherwise(F.col("_at.degree_days"))
    rec = F.when(F.col("date") < F.col("_start"), 0.0).otherwise(begin + F.col("cum") - F.col("_at.cum"))
    return anchored.select(
        "date",
        *POINT,
        F.col("t").alias("DailyMeanTemperature"),
        "degree_days",
        rec.alias("recomputed_sum"),
        "service_sum",
        (rec - F.col("service_sum")).alias("diff"),
    )


def diurnal_anomaly(samples: DataFrame) -> DataFrame:
    """Typical deviation of each UTC hour's temperature from its day's mean (a row for each hour that has samples).

    A temperature is taken as its point-day's level plus its hour's deviation, and
    both are fitted together by least squares. So every day counts, also one with a
    few night hours or every third hour. Day levels drop out of the equations, which
    leaves one for each hour; their terms are sums over days with the same hours.
    """
    hours = samples.groupBy(utc_date("timestamp").alias("date"), *POINT, F.hour("timestamp").alias("hour")).agg(F.avg("Temperature").alias("t"))
    days = hours.groupBy("date", *POINT).agg(F.avg("t").alias("level"), F.sort_array(F.collect_list("hour")).alias("hours"))
    above = hours.join(days, ["date", *POINT]).groupBy("hour").agg(F.sum(F.col("t") - F.col("level")).alias("above")).collect()
    pairs = days.groupBy("hours").count().select("count", "hours", F.explode("hours").alias("a")).select("a", F.explode("hours").alias("b"), (F.col("count") / F.size("hours")).alias("share"), "count")
    equations, right = np.zeros((24, 24)), np.zeros(24)
    for a, b, share, n in pairs.groupBy("a", "b").agg(F.sum("share"), F.sum("count")).collect():
        equations[a, b] = (n if a == b else 0) - share
    for hour, total in above:
        right[hour] = total
    deviation = np.linalg.pinv(equations) @ right
    return samples.sparkSession.createDataFrame([(hour, float(deviation[hour])) for hour, _ in above], "hour int, anomaly double")


def hourly_day_inputs(current_hourly: DataFrame) -> DataFrame:
    """Model inputs per (date, point) from complete hourly samples.

    Besides sample count and mean/min/max of each measure, ``t_adj_mean`` is
    the mean temperature after removing each hour's typical diurnal anomaly,
    so a day covered by a few night hours is not read as a cold day. The
    anomaly table has one row per hour of day, a fixed bound, so it is
    broadcast.
    """
    s = complete_samples(current_hourly)
    anomaly = diurnal_anomaly(s)
    adj = s.withColumn("hour", F.hour("timestamp")).join(F.broadcast(anomaly), "hour", "left")
    adj = adj.withColumn("t_adj", F.col("Temperature") - F.coalesce(F.col("anomaly"), F.lit(0.0)))
    aggs = [F.count(F.lit(1)).cast("double").alias("n_samples"), F.avg("t_adj").alias("t_adj_mean")]
    for c, n in (("Temperature", "t"), ("Humidity", "h"), ("WindSpeedMS", "w")):
        aggs += [F.avg(c).alias(f"{n}_mean"), F.min(c).alias(f"{n}_min"), F.max(c).alias(f"{n}_max")]
    return adj.groupBy(utc_date("timestamp").alias("date"), *POINT).agg(*aggs)


FEATURES = ["t_adj_mean", "h_mean", "w_mean"]


def fit_daily_temperature_model(inputs: DataFrame, labels: DataFrame, test_fraction: float = 0.2):
    """Fit a linear model of daily mean temperature on hourly-derived inputs.

    The last ``test_fraction`` of distinct dates is held out. Returns the
    fitted pipeline, predictions for every input pair and the test RMSE.
    The distinct dates (bounded by the time span) are read on the driver
    to place the cut.
    """
    data = inputs.join(labels, ["date", *POINT], "left")
    dates = sorted(r[0] for r in data.select("date").distinct().collect())
    n_test = max(1, math.ceil(test_fraction * len(dates)))
    cut = dates[-n_test]
    data = data.withColumn("is_test", F.col("date") >= F.lit(cut))
    train = data.where(~F.col("is_test") & F.col("label").isNotNull())
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
        ]
    )
    model = pipe.fit(train)
    pred = model.transform(data)
    test = pred.where(F.col("is_test") & F.col("label").isNotNull())
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(test)
    out = pred.select("date", *POINT, F.col("prediction").alias("predicted"), "label", "is_test")
    return model, out, rmse


def daily_temperature_from_hourly_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted daily mean temperature for every point-day with hourly inputs; the model is saved."""
    samples = current_rows(read_product(spark, root, "hourly")).select("timestamp", *POINT, *HOURLY_PARAMS)
    inputs = stored(hourly_day_inputs(stored(samples, "hourly-samples")), "day-inputs")  # each is used several times
    labels = (
        current_rows(read_product(spark, root, "daily"))
        .where(present("DailyMeanTemperature"))
        .groupBy(utc_date("timestamp").alias("date"), *POINT)
        .agg(F.avg("DailyMeanTemperature").alias("label"))
    )
    model, out, rmse = fit_daily_temperature_model(inputs, labels)
    path = scratch_dir(spark, "daily-temperature-model")
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps({"test_rmse": rmse, "features": FEATURES}),)], "value string").write.text(
        f"{path}/metrics"
    )
    return out


def idw_regrid(
    obs: DataFrame,
    value: str,
    step_deg: float = 0.25,
    radius_deg: float = 0.5,
    power: float = 2.0,
    box: tuple[float, float, float, float] = REGION_BOX,
) -> DataFrame:
    """Inverse-distance-weighted values on a regular grid over the box, per date.

    Each node weights the stations that kriging would use by 1/d^power
    (equirectangular km). A station on a node gives its value exactly.
    """
    hoods = neighbourhoods(obs.where(F.col(value).isNotNull()).select("date", *POINT, F.col(value).alias("v")), box, step_deg, radius_deg)
    north = lambda s: (s["latitude"] - F.col("grid_lat")) * KM_PER_DEG
    east = lambda s: (s["longitude"] - F.col("grid_lon")) * KM_PER_DEG * F.cos(F.radians("grid_lat"))
    weight = lambda s: s["n"] * F.pow(north(s) * north(s) + east(s) * east(s), F.lit(-power / 2))
    total = lambda of: F.aggregate("_st", F.lit(0.0), lambda done, s: done + of(s))
    nearest = F.col("_st")[0]
    mean = total(lambda s: weight(s) * s["v"]) / total(weight)
    return hoods.select(
        "date",
        F.col("grid_lat").alias("latitude"),
        F.col("grid_lon").alias("longitude"),
        F.when(nearest["away"] == 0, nearest["v"]).otherwise(mean).alias(value),
        F.aggregate("_st", F.lit(0).cast("long"), lambda n, s: n + s["n"]).alias("n_stations"),
    )


def _daily_mean_points(spark: SparkSession, root: str) -> DataFrame:
    cur = current_rows(read_product(spark, root, "daily").where(in_region())).where(present("DailyMeanTemperature"))
    return cur.select(utc_date("timestamp").alias("date"), *POINT, "DailyMeanTemperature")


def kriging_regrid(spark: SparkSession, root: str, step_deg: float = 0.25, radius_deg: float = 0.5) -> DataFrame:
    """Daily mean temperature kriged onto a regular 0.25 degree grid over the region.

    Ordinary kriging with an exponential variogram fitted to all same-date
    station pairs; rows carry the kriging variance and the station count.
    """
    grid, _ = ordinary_kriging(_daily_mean_points(spark, root), "DailyMeanTemperature", REGION_BOX, step_deg, radius_deg)
    return grid


def kriging_regrid_by_date(spark: SparkSession, root: str, step_deg: float = 0.25, radius_deg: float = 0.5) -> DataFrame:
    """Daily mean temperature kriged onto the same grid with each date's own variogram (its parameters per row)."""
    return ordinary_kriging_by_date(_daily_mean_points(spark, root), "DailyMeanTemperature", REGION_BOX, step_deg, radius_deg)


def idw_daily_temperature_regrid(spark: SparkSession, root: str, step_deg: float = 0.25, radius_deg: float = 0.5) -> DataFrame:
    """Daily mean temperature on the same grid by inverse-distance weighting, a cheap cross-check of kriging."""
    return idw_regrid(_daily_mean_points(spark, root), "DailyMeanTemperature", step_deg, radius_deg)
