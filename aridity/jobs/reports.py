"""Quality and monitoring reports over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aridity.jobs.common import (
    CLEAN_DROUGHT_SQL,
    CURRENT_SCORES_SQL,
    NEWEST_FETCH_SQL,
    county_rows,
    drought_rows,
    read_input,
)
from aridity.operators import analogs, counties, drought, readings, weather


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return drought.current_scores(read_input(spark, folder, "drought_records"))


def drought_episodes(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    return drought.drought_episodes(_current(spark, folder), threshold)


def state_weekly_dsci(spark: SparkSession, folder: str) -> DataFrame:
    return drought.state_weekly_dsci(_current(spark, folder))


def dsci_week_change(spark: SparkSession, folder: str) -> DataFrame:
    return drought.dsci_week_change(_current(spark, folder))


def weekly_dsci_top10(spark: SparkSession, folder: str) -> DataFrame:
    return drought.weekly_dsci_top10(_current(spark, folder))


def drought_analogs(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier stretches most like each county's latest twelve weeks, and what the scores did next."""
    return analogs.drought_analogs(read_input(spark, folder, "drought_records"))


def drought_score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return drought.drought_score_revisions(read_input(spark, folder, "drought_records"))


def county_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return drought.county_name_mismatches(drought_rows(spark, folder), county_rows(spark, folder))


def county_changes(spark: SparkSession, folder: str) -> DataFrame:
    return counties.county_changes(read_input(spark, folder, "county_shapes"))


def weather_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_gap_report(read_input(spark, folder, "county_weather_fetch"))


def duplicate_weather_days(spark: SparkSession, folder: str) -> DataFrame:
    return weather.duplicate_weather_days(read_input(spark, folder, "county_weather_fetch"))


def monthly_climate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return weather.monthly_climate_summary(read_input(spark, folder, "county_weather_fetch"))


def dry_spell_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return weather.dry_spell_lengths(read_input(spark, folder, "county_weather_fetch"))


def approx_precip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return weather.approx_precip_quantiles(read_input(spark, folder, "county_weather_fetch"))


def station_reporting_stats(spark: SparkSession, folder: str) -> DataFrame:
    return readings.station_reporting_stats(
        read_input(spark, folder, "station_readings"), read_input(spark, folder, "weather_stations")
    )


def late_arrivals(spark: SparkSession, folder: str, lag_days: int = 10) -> DataFrame:
    return readings.late_arrivals(read_input(spark, folder, "station_readings"), lag_days)


def approx_stations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return readings.approx_stations_per_day(read_input(spark, folder, "station_readings"))


def heavy_station_keys(spark: SparkSession, folder: str) -> DataFrame:
    return readings.heavy_station_keys(read_input(spark, folder, "station_readings"))


# Reference SQL (DuckDB) of these jobs, for the tests.
STATE_WEEKLY_DSCI_SQL = f"""
SELECT state, map_date, count(*) AS counties, avg(dsci) AS dsci_avg, min(dsci) AS dsci_min, max(dsci) AS dsci_max
FROM {CURRENT_SCORES_SQL} GROUP BY state, map_date
"""

DSCI_WEEK_CHANGE_SQL = f"""
SELECT fips, county, map_date, dsci,
  lag(map_date) OVER w AS prev_map_date, lag(dsci) OVER w AS prev_dsci, dsci - lag(dsci) OVER w AS change
FROM {CURRENT_SCORES_SQL}
WINDOW w AS (PARTITION BY fips ORDER BY map_date)
"""

WEEKLY_DSCI_TOP10_SQL = f"""
SELECT map_date, CAST(rank AS INTEGER) AS rank, fips, county, state, dsci FROM (
  SELECT *, row_number() OVER (PARTITION BY map_date ORDER BY dsci DESC, fips) AS rank FROM {CURRENT_SCORES_SQL}
) WHERE rank <= 10
"""

DROUGHT_EPISODES_SQL = f"""
WITH s AS (
  SELECT fips, map_date, dsci, dsci >= 200 AS hot,
    lag(map_date) OVER w AS prev_date, lag(dsci >= 200) OVER w AS prev_hot
  FROM {CURRENT_SCORES_SQL} WINDOW w AS (PARTITION BY fips ORDER BY map_date)
), e AS (
  SELECT *, sum(CASE WHEN hot AND NOT (coalesce(prev_hot, false) AND prev_date = map_date - 7) THEN 1 ELSE 0 END)
            OVER (PARTITION BY fips ORDER BY map_date ROWS UNBOUNDED PRECEDING) AS episode
  FROM s
)
SELECT fips, min(map_date) AS start_date, max(map_date) AS end_date, CAST(count(*) AS INTEGER) AS weeks,
       max(dsci) AS peak_dsci, avg(dsci) AS mean_dsci
FROM e WHERE hot GROUP BY fips, episode
"""

DROUGHT_SCORE_REVISIONS_SQL = f"""
SELECT fips, map_date, count(DISTINCT file_key) AS n_files, count(DISTINCT dsci) AS n_scores,
  arg_min(dsci, (landed_at, file_key, dsci)) AS first_dsci,
  arg_max(dsci, (landed_at, file_key, dsci)) AS last_dsci
FROM {CLEAN_DROUGHT_SQL} GROUP BY fips, map_date HAVING count(DISTINCT dsci) > 1
"""

WEATHER_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT county_name, CAST(time AS DATE) AS date FROM county_weather_fetch),
g AS (SELECT *, date - lag(date) OVER (PARTITION BY county_name ORDER BY date) - 1 AS gap FROM d)
SELECT county_name, min(date) AS first_date, max(date) AS last_date,
  CAST(max(date) - min(date) + 1 AS INTEGER) AS expected_days, CAST(count(*) AS INTEGER) AS observed_days,
  CAST(max(date) - min(date) + 1 - count(*) AS INTEGER) AS missing_days,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY county_name
"""

DUPLICATE_WEATHER_DAYS_SQL = """
SELECT county_name, CAST(time AS DATE) AS date, count(*) AS fetches,
  count(DISTINCT (tavg, tmin, tmax, prcp, snow, wdir, wspd, wpgt, pres, tsun)) AS versions,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM county_weather_fetch GROUP BY ALL HAVING count(*) > 1
"""

MONTHLY_CLIMATE_SUMMARY_SQL = f"""
WITH d AS (
  SELECT county_name, CAST(time AS DATE) AS date,
    CASE WHEN isnan(prcp) THEN NULL ELSE prcp END AS prcp, CASE WHEN isnan(tavg) THEN NULL ELSE tavg END AS tavg,
    CASE WHEN isnan(tmax) THEN NULL ELSE tmax END AS tmax, CASE WHEN isnan(tmin) THEN NULL ELSE tmin END AS tmin,
    CASE WHEN isnan(snow) THEN NULL ELSE snow END AS snow
  FROM {NEWEST_FETCH_SQL}
)
SELECT county_name, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
  sum(prcp) AS precipitation_total, CAST(count(*) FILTER (WHERE prcp > 0) AS INTEGER) AS wet_days,
  avg(tavg) AS temperature_mean, max(tmax) AS temperature_max, min(tmin) AS temperature_min, sum(snow) AS snow_total
FROM d GROUP BY ALL
"""

DRY_SPELL_LENGTHS_SQL = f"""
WITH d AS (SELECT county_name, CAST(time AS DATE) AS date FROM {NEWEST_FETCH_SQL} WHERE prcp = 0),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY county_name ORDER BY date) AS INTEGER) AS island FROM d),
s AS (SELECT county_name, min(date) AS start, CAST(count(*) AS INTEGER) AS length FROM i GROUP BY county_name, island)
SELECT county_name, CAST(year(start) AS INTEGER) AS year, max(length) AS longest_spell_days,
  arg_min(start, (-length, start)) AS longest_spell_start, count(*) AS dry_spells
FROM s GROUP BY ALL
"""

STATION_REPORTING_STATS_SQL = """
WITH g AS (
  SELECT station_id, count(*) AS rows, count(DISTINCT CAST(time AS DATE)) AS days,
    min(CAST(time AS DATE)) AS first_day, max(CAST(time AS DATE)) AS last_day,
    avg(CASE WHEN prcp IS NULL OR isnan(prcp) THEN 1.0 ELSE 0.0 END) AS prcp_missing,
    avg(CASE WHEN tavg IS NULL OR isnan(tavg) THEN 1.0 ELSE 0.0 END) AS tavg_missing
  FROM station_readings GROUP BY station_id
)
SELECT g.station_id, rows, days, first_day, last_day, rows - days AS extra_rows, prcp_missing, tavg_missing,
  g.station_id IN (SELECT station_id FROM weather_stations WHERE lat IS NOT NULL AND lon IS NOT NULL) AS in_registry
FROM g
"""

LATE_ARRIVALS_SQL = """
SELECT station_id, CAST(date_trunc('month', time) AS DATE) AS month, count(*) AS deliveries,
  count(*) FILTER (WHERE received_at > time + INTERVAL 10 DAYS) AS late_deliveries,
  CAST(max(trunc((epoch_us(received_at) - epoch_us(time)) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM station_readings GROUP BY ALL
"""

HEAVY_STATION_KEYS_SQL = """
SELECT station_id, count(*) AS rows_est, count(*) / (SELECT count(*) FROM station_readings) AS share
FROM station_readings GROUP BY station_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM station_readings)
"""

# Every latest stretch against every earlier one of its state, week by week.
DROUGHT_ANALOGS_SQL = f"""
WITH codes AS (SELECT * REPLACE (CASE WHEN length(fips) < 5 THEN lpad(fips, 5, '0') ELSE fips END AS fips) FROM {CLEAN_DROUGHT_SQL}),
tuesdays AS (
  SELECT fips, map_date, dsci FROM codes WHERE isodow(map_date) = 2
  QUALIFY row_number() OVER (PARTITION BY fips, map_date ORDER BY landed_at DESC, file_key DESC, dsci DESC) = 1
), weeks AS (
  SELECT fips, CAST(unnest(generate_series(min(map_date), max(map_date), INTERVAL 7 DAY)) AS DATE) AS week FROM tuesdays GROUP BY fips
), f AS (SELECT w.fips, w.week, t.dsci FROM weeks w ASOF JOIN tuesdays t ON w.fips = t.fips AND w.week >= t.map_date),
latest AS (SELECT fips, max(week) AS ending FROM f GROUP BY fips HAVING count(*) >= 12),
stretches AS (
  SELECT l.fips, a.fips AS analog_fips, a.week AS analog_end, a.dsci, sum(abs(x.dsci - y.dsci)) AS apart
  FROM latest l JOIN f a ON left(a.fips, -3) = left(l.fips, -3) AND a.week < l.ending - 77
  JOIN f x ON x.fips = l.fips AND x.week > l.ending - 84
  JOIN f y ON y.fips = a.fips AND a.week - y.week = l.ending - x.week
  GROUP BY ALL HAVING count(*) = 12
), offers AS (
  SELECT * FROM stretches QUALIFY row_number() OVER (PARTITION BY fips, analog_fips ORDER BY apart, analog_end DESC) = 1
)
SELECT o.fips, CAST(row_number() OVER (PARTITION BY o.fips ORDER BY apart, analog_fips) AS INTEGER) AS rank,
  analog_fips, analog_end, apart / 12 AS distance, later.dsci - o.dsci AS change_after
FROM offers o LEFT JOIN f later ON later.fips = analog_fips AND later.week = analog_end + 28
QUALIFY rank <= 5
"""
