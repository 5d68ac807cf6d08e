"""Readers of the raw tables and the cleaned rows most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aridity.operators.cleaning import county_silver, drought_silver, weather_silver


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drought_rows(spark: SparkSession, folder: str) -> DataFrame:
    return drought_silver(read_input(spark, folder, "drought_records"))


def weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    return weather_silver(read_input(spark, folder, "county_weather_fetch"))


def county_rows(spark: SparkSession, folder: str) -> DataFrame:
    return county_silver(read_input(spark, folder, "county_shapes"))


# Reference SQL (DuckDB) used by the tests to check the jobs independently.
# Raw tables are views under their own names.

# drought_records cleaned as drought_silver does, keeping the landing columns.
CLEAN_DROUGHT_SQL = r"""(
WITH texts AS (
  SELECT *, regexp_replace(dsci, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS dsci_text FROM drought_records
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(mapDate, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
         THEN CAST(try_strptime(substr(mapDate, 1, 10), '%Y-%m-%d') AS DATE) END AS map_date,
    CASE WHEN regexp_full_match(dsci_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND TRY_CAST(dsci_text AS DOUBLE) > -2147483649 AND TRY_CAST(dsci_text AS DOUBLE) < 2147483648
         THEN CAST(trunc(TRY_CAST(dsci_text AS DOUBLE)) AS INTEGER) END AS dsci_value
  FROM texts
)
SELECT county, state, fips, dsci_value AS dsci, map_date, CAST(year(map_date) AS INTEGER) AS year,
       file_key, landed_at
FROM typed
WHERE map_date IS NOT NULL AND dsci_value IS NOT NULL AND mapDate IS NOT NULL AND fips IS NOT NULL
  AND county IS NOT NULL AND state IS NOT NULL AND validStart IS NOT NULL AND validEnd IS NOT NULL
  AND statisticFormatID IS NOT NULL
)"""

# Weather lookups shaped as weather_silver does, over a relation named {source}.
CLEAN_WEATHER_SQL_TEMPLATE = r"""(
SELECT CAST(time AS DATE) AS date,
  CASE WHEN isnan(tavg) THEN NULL ELSE tavg END AS temperature_average,
  CASE WHEN isnan(tmin) THEN NULL ELSE tmin END AS temperature_min,
  CASE WHEN isnan(tmax) THEN NULL ELSE tmax END AS temperature_max,
  CASE WHEN isnan(prcp) THEN NULL ELSE prcp END AS precipitation,
  CASE WHEN isnan(snow) THEN NULL ELSE snow END AS snow,
  CASE WHEN isnan(wdir) THEN NULL ELSE wdir END AS wind_direction,
  CASE WHEN isnan(wspd) THEN NULL ELSE wspd END AS wind_speed,
  CASE WHEN isnan(wpgt) THEN NULL ELSE wpgt END AS peak_wind_gust,
  CASE WHEN isnan(pres) THEN NULL ELSE pres END AS pressure,
  CASE WHEN isnan(tsun) THEN NULL ELSE tsun END AS daily_sun_minutes,
  county_name,
  CAST(time AS DATE) - CAST((isodow(CAST(time AS DATE)) + 5) % 7 AS INTEGER) AS map_date,
  CAST(year(time) AS INTEGER) AS year
FROM {source}
)"""

CLEAN_WEATHER_SQL = CLEAN_WEATHER_SQL_TEMPLATE.format(source="county_weather_fetch")

# One lookup per (county_name, day): the newest fetch.
NEWEST_FETCH_SQL = """(
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY county_name, CAST(time AS DATE)
        ORDER BY fetched_at DESC, tavg DESC NULLS FIRST, prcp DESC NULLS FIRST) AS rn
  FROM county_weather_fetch
) WHERE rn = 1
)"""

# The newest scores: one row per (fips, map_date) after every landing.
CURRENT_SCORES_SQL = f"""(
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY fips, map_date
        ORDER BY landed_at DESC, file_key DESC, dsci DESC, county ASC, state ASC) AS rn
  FROM {CLEAN_DROUGHT_SQL}
) WHERE rn = 1
)"""
