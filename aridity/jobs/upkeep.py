"""Jobs that check, compact and fill the stored tables, and one that looks ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.jobs.common import (
    CLEAN_DROUGHT_SQL,
    CLEAN_WEATHER_SQL,
    county_rows,
    drought_rows,
    read_input,
    weather_rows,
)
from aridity.jobs.landing import land_raw_into
from aridity.jobs.silver import COUNTY_SILVER_SQL, WEATHER_PARTITIONS, load_weather_batch
from aridity.operators import forecast
from aridity.operators.checks import silver_checks as check_tables
from aridity.operators.marts import publish_mart_view
from aridity.schemas import WEATHER
from aridity.session import Workspace
from aridity.sinks.compact import compact_table


def dsci_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the drought scores of the latest year, each from what was known before its map."""
    ws = Workspace(spark, "dsci_forecast")
    raw, fetch = read_input(spark, folder, "drought_records"), read_input(spark, folder, "county_weather_fetch")
    return forecast.dsci_forecast(forecast.forecast_cases(raw, fetch).checkpoint(), ws.folder("model"))


def silver_checks(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the cleaned tables anew, check them, and publish the mart from them only if all checks pass.

    If one fails, the mart's view stays on the tables of the last run that passed.
    """
    ws = workspace or Workspace(spark, "silver_checks")
    run = spark.sql("SELECT replace(uuid(), '-', '')").first()[0]
    tables = {}
    for name, rows in (("drought", drought_rows), ("weather", weather_rows), ("counties", county_rows)):
        tables[name] = ws.table(f"{name}_{run}")
        rows(spark, folder).write.format("parquet").saveAsTable(tables[name])
    checks = check_tables(*(spark.table(t) for t in tables.values())).checkpoint()
    if checks.where("not passed").isEmpty():
        publish_mart_view(spark, ws.table("drought_weather_mart"), tables["drought"], tables["weather"])
    return checks


def compact_weather_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the weather table in two appends, then compact it to one file per county and year."""
    ws = Workspace(spark, "compact_weather_table")
    fetch = read_input(spark, folder, "county_weather_fetch")
    middle = fetch.agg(F.percentile_approx(F.unix_micros(F.col("fetched_at").cast("timestamp")), 0.5)).first()[0] or 0
    early = F.unix_micros(F.col("fetched_at").cast("timestamp")) <= middle
    for part in (fetch.where(early), fetch.where(~early)):
        load_weather_batch(part, ws.table("weather_loaded"))
    return compact_table(
        spark, ws.table("county_weather"), ws.table("weather_loaded"), ws.table("weather_compact"), WEATHER, WEATHER_PARTITIONS
    )


def fetch_to_bronze(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Make every request, land the usable payloads, and tell how each request ended.

    The landing table stands in for the source: it holds what each request was answered with.  Failed
    requests are recorded in a table of their own.  A repeated run lands and records nothing twice.
    """
    ws = workspace or Workspace(spark, "fetch_to_bronze")
    bronze, errors = ws.table("bronze_objects"), ws.table("failed_requests")
    requests = read_input(spark, folder, "landing_objects")
    land_raw_into(requests, bronze)
    failed = requests.where(~F.col("http_status").eqNullSafe(200)).select(
        "object_key", "feed", "url", "requested_at", F.concat(F.lit("status "), F.coalesce(F.col("http_status").cast("string"), F.lit("unknown"))).alias("error")
    )
    if spark.catalog.tableExists(errors):
        failed = failed.join(spark.table(errors).select("object_key"), "object_key", "left_anti")
    failed.write.mode("append").format("parquet").saveAsTable(errors)
    spark.catalog.refreshTable(bronze)
    landed = spark.table(bronze).select("object_key", F.col("content").alias("landed"), F.lit(True).alias("kept"))
    outcome = F.when(~F.col("http_status").eqNullSafe(200), "failed").when(F.col("kept"), "landed").otherwise("no_data")
    return requests.drop("content").join(landed, "object_key", "left").select(
        "object_key", "feed", F.to_date("requested_at").alias("file_date"), outcome.alias("outcome"), F.col("landed").alias("content")
    )


# Reference SQL (DuckDB) for the tests.
SILVER_CHECKS_SQL = f"""
WITH d AS (SELECT * FROM {CLEAN_DROUGHT_SQL}), w AS (SELECT * FROM {CLEAN_WEATHER_SQL}), c AS ({COUNTY_SILVER_SQL}),
found AS (
  SELECT 'drought_key' AS "check", (SELECT count(*) FROM d) AS n, (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT fips, map_date FROM d)) AS failures
  UNION ALL SELECT 'weather_key', (SELECT count(*) FROM w) AS n, (SELECT count(*) FROM w) - (SELECT count(*) FROM (SELECT DISTINCT county_name, date FROM w))
  UNION ALL SELECT 'county_key', (SELECT count(*) FROM c) AS n, (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT county_name FROM c))
  UNION ALL SELECT 'drought_range', count(*), count(*) FILTER (dsci < 0 OR dsci > 500) FROM d
  UNION ALL SELECT 'drought_weekday', count(*), count(*) FILTER (isodow(map_date) <> 2) FROM d
  UNION ALL SELECT 'drought_county', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM c WHERE county_name = county)) FROM d
  UNION ALL SELECT 'weather_county', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM c WHERE c.county_name = w.county_name)) FROM w
  UNION ALL SELECT 'weather_order', count(*), count(*) FILTER (temperature_min > temperature_max) FROM w
  UNION ALL SELECT 'county_point', count(*), count(*) FILTER (county_name IS NULL OR lat IS NULL OR lon IS NULL) FROM c
)
SELECT "check", n, failures, failures = 0 FROM found
"""
