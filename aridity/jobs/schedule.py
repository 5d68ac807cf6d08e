"""Schedule jobs over the table of load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aridity.jobs.common import read_input
from aridity.plans import schedule as sch
from aridity.sources.fetch import fetch_payloads as fetch


def load_windows(spark: SparkSession, folder: str) -> DataFrame:
    return sch.load_windows(read_input(spark, folder, "load_runs"))


def missed_runs(spark: SparkSession, folder: str) -> DataFrame:
    return sch.missed_runs(read_input(spark, folder, "load_runs"))


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    states = sch.archive_states(read_input(spark, folder, "county_shapes"))
    return sch.build_requests(read_input(spark, folder, "load_runs"), states)


def fetch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every weekly drought request URL (short timeout; failures are reported per row)."""
    return fetch(build_requests(spark, folder), "url", timeout=10.0)


# Reference SQL (DuckDB) of these jobs, for the tests.
LOAD_WINDOWS_SQL = """
SELECT run_id, dag_id, CAST(scheduled_at AS DATE) AS run_date,
  CAST(scheduled_at AS DATE) - CASE dag_id WHEN 'drought_weekly' THEN 1 ELSE 9 END AS window_start,
  CAST(scheduled_at AS DATE) - CASE dag_id WHEN 'drought_weekly' THEN 1 ELSE 9 END AS window_end
FROM load_runs WHERE dag_id IN ('drought_weekly', 'weather_daily')
"""

MISSED_RUNS_SQL = """
SELECT run_id, dag_id, scheduled_at, run_state, try_number,
  CASE dag_id WHEN 'drought_weekly' THEN CAST(scheduled_at AS DATE) - 1
              WHEN 'weather_daily' THEN CAST(scheduled_at AS DATE) - 9 END AS data_day
FROM load_runs WHERE run_state IS DISTINCT FROM 'success'
"""

BUILD_REQUESTS_SQL = """
WITH s AS (SELECT DISTINCT split_part(archive_key, '/', 2) AS state FROM county_shapes),
r AS (SELECT run_id, strftime(CAST(scheduled_at AS DATE) - 1, '%m/%d/%Y') AS d,
             strftime(scheduled_at, '%Y%m%d_%H%M%S') AS stamp
      FROM load_runs WHERE dag_id = 'drought_weekly')
SELECT r.run_id, s.state,
  'https://drought-feed.example.invalid/api/CountyStatistics/GetDSCI?aoi=' || s.state || '&startdate=' || r.d
    || '&enddate=' || r.d || '&statisticsType=1' AS url,
  'drought-monitor/' || s.state || '/bronze/' || r.stamp || '_data.json' AS landing_key
FROM r CROSS JOIN s
"""
