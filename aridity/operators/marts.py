"""The gold mart and the analyses built on it.

The mart pairs each drought row with every weather row of the same county
name and map week and aggregates per (county, map_date, dsci).  It is computed
from two pre-aggregated sides: weather is reduced to one row per county week
before the join and drought to one row per (county, map_date, dsci) with its
number of copies.  A repeated drought row repeats its pairs, which multiplies
the weekly sum by the copy count and leaves the means alone, so the result is
the same as joining raw rows, while the shuffle carries one row per week
instead of one per day and a hot county cannot blow a join partition up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.operators.picking import dealt_by_key
from aridity.schemas import MART, columns

# The mart over two relations: {drought} holds drought_silver rows and
# {weather} weather_silver rows.  Also the body of the published view.
MART_SQL_TEMPLATE = """
SELECT d.county, d.map_date, d.dsci,
       w.precipitation_sum * d.copies AS weekly_percipitation,
       w.temperature_avg AS weekly_avg_temperature,
       w.wind_speed_avg AS weekly_avg_winspeed,
       w.pressure_avg AS weekly_avg_pressure
FROM (SELECT county, map_date, dsci, count(*) AS copies
      FROM {drought} GROUP BY county, map_date, dsci) d
JOIN (SELECT county_name, map_date,
             sum(precipitation) AS precipitation_sum,
             avg(temperature_average) AS temperature_avg,
             avg(wind_speed) AS wind_speed_avg,
             avg(pressure) AS pressure_avg
      FROM {weather} GROUP BY county_name, map_date) w
  ON d.county = w.county_name AND d.map_date = w.map_date
ORDER BY d.map_date
"""


def mart_sql(drought: str, weather: str) -> str:
    """The mart query text over two table or view names."""
    return MART_SQL_TEMPLATE.format(drought=drought, weather=weather)


def publish_mart_view(spark: SparkSession, view: str, drought_table: str, weather_table: str) -> None:
    """Publish the mart as a view over the current drought and weather tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {mart_sql(drought_table, weather_table)}")


def _temp_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def drought_weather_mart(drought: DataFrame, weather: DataFrame) -> DataFrame:
    """The mart over in-memory drought and weather rows, through a temporary view.

    The same SQL text as the published view, so both paths plan identically.
    """
    spark = drought.sparkSession
    d, w, v = _temp_name("drought_rows"), _temp_name("weather_rows"), _temp_name("drought_weather_mart")
    drought.createOrReplaceTempView(d)
    weather.createOrReplaceTempView(w)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {v} AS {mart_sql(d, w)}")
    return spark.table(v)


def join_drought_weather(
    drought: DataFrame,
    weather: DataFrame,
    drought_name: str = "county",
    weather_name: str = "county_name",
) -> DataFrame:
    """Inner equi-join of weekly drought rows to daily weather rows on county name and map week.

    Every pair is kept: a repeated drought row repeats its pairs.  The name
    columns are parameters so that a caller can join on a code instead.  The
    year of the weather day is ``weather_year``.

    Both sides are dealt by name and week.  The pairs of a name and week grow with the product
    of its rows, so that every task gets a like share of them, and a roll-up of the pairs
    holds only its own weeks in memory.
    """
    w = weather.withColumnsRenamed({"map_date": "_w_map_date", "year": "weather_year"})
    w = dealt_by_key(w, weather_name, "_w_map_date").hint("merge")
    cond = (F.col(drought_name) == F.col(weather_name)) & (F.col("map_date") == F.col("_w_map_date"))
    return drought.join(w, cond, "inner").drop("_w_map_date")


def weather_weeks(weather: DataFrame) -> DataFrame:
    """Weather days reduced to one row per county name and map week: the precipitation sum and three means.

    They keep the names of the daily measures, so that ``join_drought_weather`` and
    ``weekly_rollup`` take them in place of the days and return the same sums and means.
    A drought row then pairs once with its week, not with every day of every county of its name.
    """
    return dealt_by_key(weather, "county_name", "map_date").groupBy("county_name", "map_date").agg(
        F.sum("precipitation").alias("precipitation"),
        F.avg("temperature_average").alias("temperature_average"),
        F.avg("wind_speed").alias("wind_speed"),
        F.avg("pressure").alias("pressure"),
    )


def weekly_rollup(pairs: DataFrame) -> DataFrame:
    """One sum and three means per (county, map_date, dsci) over drought-weather pairs."""
    return pairs.groupBy("county", "map_date", "dsci").agg(
        F.sum("precipitation").alias("weekly_percipitation"),
        F.avg("temperature_average").alias("weekly_avg_temperature"),
        F.avg("wind_speed").alias("weekly_avg_winspeed"),
        F.avg("pressure").alias("weekly_avg_pressure"),
    )


def mart_columns() -> list[str]:
    return columns(MART)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r as an aggregate that is NULL (never an error) for fewer than two
    complete pairs or a side without variance, clipped to [-1, 1]."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    ok = (F.count(xs) >= 2) & (F.stddev_pop(xs) > 0) & (F.stddev_pop(ys) > 0)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def drought_weather_corr(mart: DataFrame) -> DataFrame:
    """Per county, Pearson r of the weekly score with each weekly measure of the mart."""
    dsci = F.col("dsci").cast("double")
    return mart.groupBy("county").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        pearson(dsci, "weekly_percipitation").alias("corr_precipitation"),
        pearson(dsci, "weekly_avg_temperature").alias("corr_temperature"),
        pearson(dsci, "weekly_avg_winspeed").alias("corr_wind_speed"),
        pearson(dsci, "weekly_avg_pressure").alias("corr_pressure"),
    )


def dsci_regression(mart: DataFrame, min_rows: int = 4) -> DataFrame:
    """Per county, ordinary least squares of dsci on weekly precipitation and temperature.

    Solved from centred second moments, aggregated in one pass with partial
    aggregation: the 2x2 normal equations of the slopes, then the intercept
    from the means.  A singular system (constant or collinear predictors)
    gives NULL coefficients; r2 is NULL when dsci has no variance.
    """
    y = F.col("dsci").cast("double")
    x1, x2 = F.col("weekly_percipitation"), F.col("weekly_avg_temperature")
    rows = mart.where(x1.isNotNull() & x2.isNotNull())
    m = rows.groupBy("county").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"),
        F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"),
        F.var_pop(y).alias("syy"),
    ).where(F.col("n") >= min_rows)
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    singular = (det <= F.lit(1e-12) * F.col("s11") * F.col("s22")) | (F.col("s11") <= 0) | (F.col("s22") <= 0)
    b1 = F.when(~singular, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(~singular, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fitted = m.withColumns({"b_precip": b1, "b_temp": b2})
    resid = F.col("syy") - F.col("b_precip") * F.col("s1y") - F.col("b_temp") * F.col("s2y")
    return fitted.select(
        "county",
        "n",
        (F.col("my") - F.col("b_precip") * F.col("m1") - F.col("b_temp") * F.col("m2")).alias("intercept"),
        "b_precip",
        "b_temp",
        F.when((F.col("syy") > 0) & F.col("b_precip").isNotNull(), F.lit(1.0) - F.greatest(resid, F.lit(0.0)) / F.col("syy")).alias("r2"),
    )


def weekly_weather_days(weather: DataFrame) -> DataFrame:
    """Per county name and map week: distinct weather days, and those with precipitation."""
    return weather.groupBy("county_name", "map_date").agg(
        F.countDistinct("date").alias("days_observed"),
        F.countDistinct(F.when(F.col("precipitation").isNotNull(), F.col("date"))).alias("days_with_precipitation"),
    )


def mart_week_completeness(drought: DataFrame, weather: DataFrame) -> DataFrame:
    """Mark each mart row with how many days of its map week had weather."""
    keys = drought.select("county", "map_date", "dsci").distinct()
    days = weekly_weather_days(weather)
    j = keys.join(days, (keys.county == days.county_name) & (keys.map_date == days.map_date), "inner")
    return j.select(
        keys.county,
        keys.map_date,
        keys.dsci,
        F.col("days_observed").cast("int").alias("days_observed"),
        F.col("days_with_precipitation").cast("int").alias("days_with_precipitation"),
        (F.col("days_observed") == 7).alias("complete"),
    )


def unmatched_mart_keys(drought: DataFrame, weather: DataFrame) -> DataFrame:
    """Drought weeks and weather weeks that the exact county-name join loses, by side."""
    d = drought.groupBy("county", "map_date").agg(F.count(F.lit(1)).alias("d_rows"))
    w = weather.groupBy(F.col("county_name").alias("county"), "map_date").agg(F.count(F.lit(1)).alias("w_rows"))
    j = d.join(w, ["county", "map_date"], "full_outer")
    return j.where(F.col("d_rows").isNull() | F.col("w_rows").isNull()).select(
        "county",
        "map_date",
        F.when(F.col("w_rows").isNull(), F.lit("drought_only")).otherwise(F.lit("weather_only")).alias("side"),
        F.coalesce("d_rows", "w_rows").alias("rows"),
    )


def lagged_precip_corr(mart: DataFrame, weekly: DataFrame, max_lag: int = 4) -> DataFrame:
    """Per county and lag k in 0..max_lag, Pearson r of dsci with the precipitation
    of the map week 7*k days earlier."""
    lagged = mart.select("county", "map_date", "dsci").withColumn(
        "lag_weeks", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    ).withColumn("target_date", F.date_sub("map_date", F.col("lag_weeks") * 7))
    w = weekly.select(
        F.col("county_name").alias("county"), F.col("map_date").alias("target_date"), "precipitation_sum"
    )
    j = lagged.join(w, ["county", "target_date"], "left")
    p = F.col("precipitation_sum")
    return j.groupBy("county", "lag_weeks").agg(
        F.count(p).alias("pairs"),
        pearson(F.col("dsci").cast("double"), p).alias("r"),
    ).withColumn("lag_weeks", F.col("lag_weeks").cast("int"))
