"""Forecasts of the next weekly drought score from earlier scores and weather."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions import week_anchor
from aridity.operators.drought import current_scores
from aridity.operators.weather import weather_latest_merge

RAIN_WEEKS = 4
TEST_DAYS = 364
FEATURES = ("last_dsci", "last_change", "rain", "temperature", "has_weather")
HIGHEST = 500


def recent_weather(fetch: DataFrame) -> DataFrame:
    """(county, week, rain, temperature): precipitation and mean temperature of the four map weeks up to each."""
    weekly = weather_latest_merge(fetch).groupBy("county_name", "map_date").agg(
        F.sum("precipitation").alias("rain"), F.sum("temperature_average").alias("warmth"), F.count("temperature_average").alias("days")
    )
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(RAIN_WEEKS - 1)), lambda i: F.date_add("map_date", 7 * i)))
    spread = weekly.select(F.col("county_name").alias("county"), later.alias("week"), "rain", "warmth", "days")
    sums = spread.groupBy("county", "week").agg(*(F.sum(c).alias(c) for c in ("rain", "warmth", "days")))
    return sums.select("county", "week", "rain", F.try_divide("warmth", "days").alias("temperature"))


def forecast_cases(raw: DataFrame, fetch: DataFrame) -> DataFrame:
    """Scores that follow one of the week before, with what was known before their map date.

    Weather days count up to the day before the map.  A case without weather or without an
    earlier change has zeros there.
    """
    scores = current_scores(raw).select("fips", "county", "map_date", "dsci")

    by_day = Window.partitionBy("fips").orderBy(F.unix_date("map_date"))

    def earlier(days: int) -> Column:
        return F.max("dsci").over(by_day.rangeBetween(-days, -days))

    cases = scores.withColumns({"last_dsci": earlier(7), "before": earlier(14)}).where("last_dsci is not null")
    cases = cases.withColumn("week", week_anchor(F.date_sub("map_date", 7)))
    cases = cases.join(recent_weather(fetch), ["county", "week"], "left")
    return cases.select(
        "fips",
        "map_date",
        "last_dsci",
        "dsci",
        F.coalesce(F.col("last_dsci") - F.col("before"), F.lit(0)).alias("last_change"),
        F.coalesce("rain", F.lit(0.0)).alias("rain"),
        F.coalesce("temperature", F.lit(0.0)).alias("temperature"),
        F.col("rain").isNotNull().cast("int").alias("has_weather"),
    )


def fit_changes(cases: DataFrame) -> PipelineModel:
    """A linear model of the change since last week; single large revisions hardly sway its loss."""
    known = cases.withColumn("change", (F.col("dsci") - F.col("last_dsci")).cast("double"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    line = LinearRegression(featuresCol="features", labelCol="change", predictionCol="rise", loss="huber", regParam=0.01)
    return Pipeline(stages=[vector, line]).fit(known)


def dsci_forecast(cases: DataFrame, model_path: str) -> DataFrame:
    """Forecasts of the latest year's cases by a model of all earlier ones, saved at ``model_path``.

    Returns (fips, map_date, last_dsci, dsci, forecast).  Without earlier cases there is no model, and the
    last score is the forecast.
    """
    last = cases.agg(F.max("map_date")).first()[0]
    recent = F.col("map_date") > F.date_sub(F.lit(last).cast("date"), TEST_DAYS)
    earlier, tested = cases.where(~recent), cases.where(recent)
    if earlier.isEmpty():
        forecast = tested.withColumn("rise", F.lit(0.0))
    else:
        fit_changes(earlier).write().overwrite().save(model_path)
        forecast = PipelineModel.load(model_path).transform(tested)
    value = F.greatest(F.lit(0.0), F.least(F.lit(float(HIGHEST)), F.col("last_dsci") + F.col("rise")))
    return forecast.select("fips", "map_date", "last_dsci", "dsci", value.alias("forecast"))
