"""A forecast of the next night's frost for every grid point."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.functions.values import nan_to_null
from gridweather.functions.weather import in_region, utc_date
from gridweather.operators.current import current_rows
from gridweather.operators.series import running_sum
from gridweather.session import scratch_dir
from gridweather.sinks.tables import stored
from gridweather.sources.tables import read_product

POINT = ["latitude", "longitude"]
#: Sizes of areas in degrees of latitude; they are twice as wide in longitude.
AREAS = {"near": 1, "area": 2}
FEATURES = ["low", "usual_low", "near_low", "near_change", "area_low", "area_change", "evening"]


def _area(degrees: int) -> list[Column]:
    return [F.floor(F.col("latitude") / degrees).alias("y"), F.floor(F.col("longitude") / (2 * degrees)).alias("x")]


def night_inputs(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """What is known at the end of each date: (date, latitude, longitude) and FEATURES, none of them NULL.

    ``low`` is the date's lowest minimum temperature; dates and points without one
    have no row. usual_low is its mean up to the date. Weather moves, so the lows
    around a point, and how they changed since the day before, say more than its own.
    """
    lows = daily.where(in_region()).groupBy(utc_date("timestamp").alias("date"), *POINT).agg(F.min(nan_to_null("MinimumTemperature24h")).alias("low")).where("low is not null")
    month = lambda: F.year("date") * 12 + F.month("date")
    days = running_sum(lows.withColumn("one", F.lit(1)), POINT, "date", month(), "one", "n")
    days = running_sum(days, POINT, "date", month(), "low", "total").withColumn("usual_low", F.col("total") / F.col("n"))
    for name, degrees in AREAS.items():
        mean = lows.select("date", "low", *_area(degrees)).groupBy("date", "y", "x").agg(F.avg("low").alias(f"{name}_low"))
        before = mean.select(F.date_add("date", 1).alias("date"), "y", "x", F.col(f"{name}_low").alias("before"))
        change = F.coalesce(F.col(f"{name}_low") - F.col("before"), F.lit(0.0)).alias(f"{name}_change")
        mean = mean.join(before, ["date", "y", "x"], "left").select("date", "y", "x", f"{name}_low", change)
        days = days.select("*", *_area(degrees)).join(mean, ["date", "y", "x"]).drop("y", "x")
    evening = hourly.where(in_region() & (F.hour("timestamp") >= 18)).groupBy(utc_date("timestamp").alias("date"), *_area(AREAS["area"])).agg(F.avg(nan_to_null("Temperature")).alias("evening"))
    days = days.select("*", *_area(AREAS["area"])).join(evening, ["date", "y", "x"], "left")
    return days.withColumn("evening", F.coalesce("evening", "area_low")).select("date", *POINT, *FEATURES)


def forecast_lows(inputs: DataFrame, learn: float = 0.8) -> tuple[PipelineModel | None, DataFrame, float | None]:
    """The fitted model, forecasts of each point's low on the next date, and their root mean square error on later dates.

    The model learns from lows of the first ``learn`` of all dates only. The driver sees the dates.
    """
    dates = sorted(r[0] for r in inputs.select("date").distinct().collect())
    last = dates[int(learn * len(dates)) - 1] if int(learn * len(dates)) else None
    following = inputs.select(F.date_sub("date", 1).alias("date"), *POINT, F.col("low").alias("observed_min"))
    data = inputs.join(following, ["date", *POINT], "left").withColumn("is_test", F.coalesce(F.date_add("date", 1) > F.lit(last), F.lit(True)))
    train = data.where(~F.col("is_test") & F.col("observed_min").isNotNull())
    if train.isEmpty():  # nothing to learn from: tomorrow is like today
        return None, data.select("date", *POINT, F.col("low").alias("predicted_min"), "observed_min", "is_test"), None
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(featuresCol="features", labelCol="observed_min", regParam=0.01)]
    model = Pipeline(stages=steps).fit(train)
    found = model.transform(data)
    tested = found.where(F.col("is_test") & F.col("observed_min").isNotNull())
    error = None if tested.isEmpty() else RegressionEvaluator(labelCol="observed_min", predictionCol="prediction").evaluate(tested)
    return model, found.select("date", *POINT, F.col("prediction").alias("predicted_min"), "observed_min", "is_test"), error


def frost_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Tomorrow's minimum temperature for every point and date; the model is kept with its error under the work folder."""
    inputs = stored(night_inputs(current_rows(read_product(spark, root, "daily")), current_rows(read_product(spark, root, "hourly"))), "night-inputs")
    model, forecasts, error = forecast_lows(inputs)
    folder = scratch_dir(spark, "frost-model")
    if model:
        model.write().save(f"{folder}/model")
    spark.createDataFrame([(json.dumps({"test_rmse": error, "features": FEATURES}),)], "value string").write.text(f"{folder}/metrics")
    return forecasts
