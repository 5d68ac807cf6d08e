"""Gold jobs: the mart and the analyses over it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aridity.jobs.common import (
    CLEAN_DROUGHT_SQL,
    CLEAN_WEATHER_SQL,
    CLEAN_WEATHER_SQL_TEMPLATE,
    NEWEST_FETCH_SQL,
    drought_rows,
    read_input,
    weather_rows,
)
from aridity.operators import marts, precipitation, weather
from aridity.operators.drought import cleaned_with_landing, first_write_per_key
from aridity.operators.weather import weather_latest_merge as keyed_weather
from aridity.schemas import DROUGHT, WEATHER, columns
from aridity.session import Workspace
from aridity.sinks.tables import replace_partitioned


def _published(ws: Workspace, drought: DataFrame, weather: DataFrame) -> DataFrame:
    """Store both sides by year and publish the mart as a view over the two tables.

    Rows loaded into ``county_drought`` or ``county_weather`` later show in the view.
    """
    drought_table, weather_table = ws.table("county_drought"), ws.table("county_weather")
    view = ws.table("drought_weather_mart")
    replace_partitioned(drought, drought_table, DROUGHT, ["year"])
    replace_partitioned(weather, weather_table, WEATHER, ["year"])
    marts.publish_mart_view(ws.spark, view, drought_table, weather_table)
    return ws.spark.table(view)


def _mart_rows(spark: SparkSession, folder: str) -> DataFrame:
    return marts.drought_weather_mart(drought_rows(spark, folder), weather_rows(spark, folder))


def drought_weather_mart(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """The flagship mart, published as a view over the current drought and weather tables."""
    ws = workspace or Workspace(spark, "drought_weather_mart")
    return _published(ws, drought_rows(spark, folder), weather_rows(spark, folder))


def keyed_drought_weather_mart(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """The mart over keyed loads: first-written drought per key, newest weather per day."""
    drought = first_write_per_key(cleaned_with_landing(read_input(spark, folder, "drought_records")))
    fetch = read_input(spark, folder, "county_weather_fetch")
    ws = workspace or Workspace(spark, "keyed_drought_weather_mart")
    return _published(ws, drought.select(*columns(DROUGHT)), keyed_weather(fetch))


def drought_weather_corr(spark: SparkSession, folder: str) -> DataFrame:
    return marts.drought_weather_corr(_mart_rows(spark, folder))


def dsci_regression(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dsci_regression(_mart_rows(spark, folder))


def mart_week_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return marts.mart_week_completeness(drought_rows(spark, folder), weather_rows(spark, folder))


def unmatched_mart_keys(spark: SparkSession, folder: str) -> DataFrame:
    return marts.unmatched_mart_keys(drought_rows(spark, folder), weather_rows(spark, folder))


def weekly_county_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weekly_county_weather(weather_rows(spark, folder))


def lagged_precip_corr(spark: SparkSession, folder: str) -> DataFrame:
    weekly = weather.weekly_county_weather(weather_rows(spark, folder))
    return marts.lagged_precip_corr(_mart_rows(spark, folder), weekly)


def precip_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return weather.precip_anomaly(weather.weekly_county_weather(weather_rows(spark, folder)))


def precipitation_index(spark: SparkSession, folder: str) -> DataFrame:
    """How unusually dry or wet the last 4 and 12 weeks were, for each county and map week."""
    weekly = precipitation.weekly_precipitation(read_input(spark, folder, "county_weather_fetch"))
    return precipitation.precipitation_index(weekly)


def rolling_precip_4wk(spark: SparkSession, folder: str) -> DataFrame:
    return weather.rolling_precip_4wk(weather.weekly_county_weather(weather_rows(spark, folder)))


def latest_dates(spark: SparkSession, folder: str) -> DataFrame:
    return weather.latest_dates(weather_rows(spark, folder), drought_rows(spark, folder))


def daily_row_counts(spark: SparkSession, folder: str, cutoff: date = date(2025, 1, 1)) -> DataFrame:
    return weather.daily_row_counts(weather_rows(spark, folder), cutoff)


def station_drought_weather_mart(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """The mart with weather from each county's nearest station (every day of the readings)."""
    from aridity.jobs.common import county_rows
    from aridity.operators.cleaning import weather_silver
    from aridity.operators.stations import station_weather_imperial

    looked_up = station_weather_imperial(
        county_rows(spark, folder),
        read_input(spark, folder, "weather_stations"),
        read_input(spark, folder, "station_readings"),
        None,
        None,
    )
    ws = workspace or Workspace(spark, "station_drought_weather_mart")
    return _published(ws, drought_rows(spark, folder), weather_silver(looked_up))


# Reference SQL (DuckDB) of these jobs, for the tests.
MART_SQL = f"""
SELECT d.county, d.map_date, d.dsci,
       sum(w.precipitation) AS weekly_percipitation,
       avg(w.temperature_average) AS weekly_avg_temperature,
       avg(w.wind_speed) AS weekly_avg_winspeed,
       avg(w.pressure) AS weekly_avg_pressure
FROM {CLEAN_DROUGHT_SQL} d JOIN {CLEAN_WEATHER_SQL} w
  ON d.county = w.county_name AND d.map_date = w.map_date
GROUP BY d.county, d.map_date, d.dsci
"""

DROUGHT_WEATHER_MART_SQL = MART_SQL + "ORDER BY d.map_date"

KEYED_DROUGHT_WEATHER_MART_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fips, map_date
          ORDER BY landed_at, file_key, dsci DESC, county, state) AS rn
    FROM {CLEAN_DROUGHT_SQL}) WHERE rn = 1
), w AS (SELECT * FROM {CLEAN_WEATHER_SQL_TEMPLATE.format(source=NEWEST_FETCH_SQL)})
SELECT d.county, d.map_date, d.dsci, sum(w.precipitation) AS weekly_percipitation,
       avg(w.temperature_average) AS weekly_avg_temperature, avg(w.wind_speed) AS weekly_avg_winspeed,
       avg(w.pressure) AS weekly_avg_pressure
FROM d JOIN w ON d.county = w.county_name AND d.map_date = w.map_date
GROUP BY d.county, d.map_date, d.dsci
"""


def _corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2"
        f" AND stddev_pop({x}) FILTER (WHERE {both}) > 0 AND stddev_pop({y}) FILTER (WHERE {both}) > 0"
        f" THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END"
    )


DROUGHT_WEATHER_CORR_SQL = f"""
SELECT county, count(*) AS n_weeks,
  {_corr_sql("CAST(dsci AS DOUBLE)", "weekly_percipitation")} AS corr_precipitation,
  {_corr_sql("CAST(dsci AS DOUBLE)", "weekly_avg_temperature")} AS corr_temperature,
  {_corr_sql("CAST(dsci AS DOUBLE)", "weekly_avg_winspeed")} AS corr_wind_speed,
  {_corr_sql("CAST(dsci AS DOUBLE)", "weekly_avg_pressure")} AS corr_pressure
FROM ({MART_SQL}) GROUP BY county
"""

MART_WEEK_COMPLETENESS_SQL = f"""
SELECT d.county, d.map_date, d.dsci,
  CAST(count(DISTINCT w.date) AS INTEGER) AS days_observed,
  CAST(count(DISTINCT CASE WHEN w.precipitation IS NOT NULL THEN w.date END) AS INTEGER) AS days_with_precipitation,
  count(DISTINCT w.date) = 7 AS complete
FROM {CLEAN_DROUGHT_SQL} d JOIN {CLEAN_WEATHER_SQL} w
  ON d.county = w.county_name AND d.map_date = w.map_date
GROUP BY d.county, d.map_date, d.dsci
"""

UNMATCHED_MART_KEYS_SQL = f"""
WITH d AS (SELECT county, map_date, count(*) AS n FROM {CLEAN_DROUGHT_SQL} GROUP BY ALL),
w AS (SELECT county_name AS county, map_date, count(*) AS n FROM {CLEAN_WEATHER_SQL} GROUP BY ALL)
SELECT d.county, d.map_date, 'drought_only' AS side, d.n AS rows FROM d ANTI JOIN w USING (county, map_date)
UNION ALL
SELECT w.county, w.map_date, 'weather_only' AS side, w.n AS rows FROM w ANTI JOIN d USING (county, map_date)
"""

WEEKLY_SQL = f"""
SELECT county_name, map_date, CAST(count(DISTINCT date) AS INTEGER) AS days,
  sum(precipitation) AS precipitation_sum, avg(temperature_average) AS temperature_avg,
  min(temperature_min) AS temperature_min, max(temperature_max) AS temperature_max,
  avg(wind_speed) AS wind_speed_avg, avg(pressure) AS pressure_avg
FROM {CLEAN_WEATHER_SQL} GROUP BY county_name, map_date
"""

WEEKLY_COUNTY_WEATHER_SQL = WEEKLY_SQL

LAGGED_PRECIP_CORR_SQL = f"""
WITH m AS ({MART_SQL}), wk AS ({WEEKLY_SQL}),
lags AS (SELECT * FROM m CROSS JOIN range(0, 5) AS r(k)),
p AS (
  SELECT lags.county, CAST(lags.k AS INTEGER) AS lag_weeks, CAST(lags.dsci AS DOUBLE) AS y, wk.precipitation_sum AS x
  FROM lags LEFT JOIN wk ON wk.county_name = lags.county
   AND wk.map_date = lags.map_date - CAST(7 * lags.k AS INTEGER)
)
SELECT county, lag_weeks, count(x) AS pairs, {_corr_sql("y", "x")} AS r FROM p GROUP BY county, lag_weeks
"""

PRECIP_ANOMALY_SQL = f"""
WITH wk AS (SELECT *, CAST(weekofyear(map_date) AS INTEGER) AS week_of_year FROM ({WEEKLY_SQL})
            WHERE precipitation_sum IS NOT NULL),
b AS (SELECT county_name, week_of_year, CAST(count(*) AS INTEGER) AS years,
             avg(precipitation_sum) AS baseline_mean,
             CASE WHEN count(*) > 1 THEN stddev_samp(precipitation_sum) END AS baseline_std
      FROM wk GROUP BY ALL)
SELECT wk.county_name, wk.map_date, wk.week_of_year, wk.precipitation_sum, b.years, b.baseline_mean, b.baseline_std,
  CASE WHEN b.baseline_std IS NOT NULL AND b.baseline_std <> 0
       THEN (wk.precipitation_sum - b.baseline_mean) / b.baseline_std END AS anomaly
FROM wk JOIN b USING (county_name, week_of_year)
"""

ROLLING_PRECIP_4WK_SQL = f"""
SELECT county_name, map_date, precipitation_sum,
  sum(precipitation_sum) OVER w AS precip_4wk, CAST(count(*) OVER w AS INTEGER) AS weeks_present
FROM ({WEEKLY_SQL})
WINDOW w AS (PARTITION BY county_name ORDER BY map_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
"""

LATEST_DATES_SQL = f"""
SELECT (SELECT max(date) FROM {CLEAN_WEATHER_SQL}) AS latest_weather_date,
       (SELECT max(map_date) FROM {CLEAN_DROUGHT_SQL}) AS latest_drought_date
"""

DAILY_ROW_COUNTS_SQL = f"""
SELECT date, count(*) AS row_count FROM {CLEAN_WEATHER_SQL}
WHERE date >= DATE '2025-01-01' GROUP BY date ORDER BY date
"""
