"""Silver loads: typed drought, county and weather tables, keyed loads and
table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aridity.jobs.common import (
    CLEAN_DROUGHT_SQL,
    CLEAN_WEATHER_SQL,
    CLEAN_WEATHER_SQL_TEMPLATE,
    NEWEST_FETCH_SQL,
    county_rows,
    drought_rows,
    read_input,
    weather_rows,
)
from aridity.operators.cleaning import drought_quarantine as quarantine_rows
from aridity.operators.drought import KEY, cleaned_with_landing, first_write_per_key
from aridity.operators.drought import read_as_of as as_of_rows
from aridity.operators.weather import newest_fetch_per_day
from aridity.operators.cleaning import weather_silver as shape_weather
from aridity.schemas import COUNTY, DROUGHT, WEATHER, columns, conform_schema
from aridity.session import Workspace
from aridity.sinks.merge import merge_into, union_and
from aridity.sinks.tables import append_partitioned, ensure_table, read_table, replace_table, truncate_table
from aridity.operators.picking import DESC, pick_one

DROUGHT_TABLE = "county_drought"
WEATHER_TABLE = "county_weather"
COUNTY_TABLE = "counties"
DROUGHT_PARTITIONS = ("year",)
WEATHER_PARTITIONS = ("county_name", "year")


def load_drought(rows: DataFrame, table: str) -> bool:
    """Append cleaned drought rows to the drought table, partitioned by year."""
    return append_partitioned(rows, table, DROUGHT, DROUGHT_PARTITIONS)


def load_weather(rows: DataFrame, table: str) -> bool:
    """Append weather rows, clustered by county and year, to the weather table."""
    return append_partitioned(rows, table, WEATHER, WEATHER_PARTITIONS, cluster=True)


def append_new_drought_keys(cleaned: DataFrame, table: str) -> None:
    """Idempotent drought load: append only rows whose (fips, map_date) the table lacks.

    Per key the first write wins: the row from the earliest landed file (see
    ``first_write_per_key``).  Loading the same files again appends nothing.
    """
    spark = cleaned.sparkSession
    ensure_table(spark, table, DROUGHT, DROUGHT_PARTITIONS)
    first = first_write_per_key(cleaned).select(*columns(DROUGHT))
    existing = spark.table(table).select(*KEY)
    new = first.join(existing, list(KEY), "left_anti")
    load_drought(new, table)


def drought_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly silver load: clean every raw drought record and append it to the drought table."""
    ws = Workspace(spark, "drought_silver")
    table = ws.table(DROUGHT_TABLE)
    load_drought(drought_rows(spark, folder), table)
    return read_table(spark, table, DROUGHT)


def county_silver(spark: SparkSession, folder: str) -> DataFrame:
    """County refresh from the boundary attributes: replace the county table."""
    ws = Workspace(spark, "county_silver")
    table = ws.table(COUNTY_TABLE)
    replace_table(county_rows(spark, folder), table, COUNTY)
    return read_table(spark, table, COUNTY)


def load_weather_batch(fetch: DataFrame, table: str) -> bool:
    """Type a batch of weather lookups and append it; an empty batch is neither
    transformed nor loaded (the check reads at most one row)."""
    if fetch.isEmpty():
        return False
    return load_weather(shape_weather(fetch), table)


def weather_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Weather load: type every per-county daily lookup and append it to the weather table."""
    ws = Workspace(spark, "weather_silver")
    table = ws.table(WEATHER_TABLE)
    load_weather_batch(read_input(spark, folder, "county_weather_fetch"), table)
    ensure_table(spark, table, WEATHER, WEATHER_PARTITIONS)
    return read_table(spark, table, WEATHER)


def append_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed drought load of every landed record, in landing order, first write winning."""
    ws = Workspace(spark, "append_new_keys")
    table = ws.table(DROUGHT_TABLE)
    append_new_drought_keys(cleaned_with_landing(read_input(spark, folder, "drought_records")), table)
    return read_table(spark, table, DROUGHT)


def conform_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the weather batch against the declared weather schema before a write."""
    return conform_schema(weather_rows(spark, folder), WEATHER)


def truncate_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Load the weather table, then delete every row while keeping its definition."""
    ws = Workspace(spark, "truncate_weather")
    table = ws.table(WEATHER_TABLE)
    load_weather(weather_rows(spark, folder), table)
    truncate_table(spark, table)
    return read_table(spark, table, WEATHER)


def weather_latest_keyed(batch: DataFrame) -> DataFrame:
    """Reduce weather rows that carry fetched_at to the newest per (county_name, date)."""
    return pick_one(batch, ["county_name", "date"], [("fetched_at", DESC)])


KEYED_WEATHER = T.StructType([*WEATHER.fields, T.StructField("fetched_at", T.TimestampNTZType())])


def merge_weather(fetch: DataFrame, table: str) -> None:
    """Merge a batch of fetched weather into the keyed weather table (newest fetch wins)."""
    rows = shape_weather(newest_fetch_per_day(fetch), keep=("fetched_at",))
    merge_into(rows, table, KEYED_WEATHER, WEATHER_PARTITIONS, union_and(weather_latest_keyed))


def weather_latest_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed weather table: one row per county and day holding the newest fetch."""
    ws = Workspace(spark, "weather_latest_merge")
    table = ws.table(WEATHER_TABLE)
    merge_weather(read_input(spark, folder, "county_weather_fetch"), table)
    return read_table(spark, table, WEATHER)


def drought_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the drought records the silver load drops, with reasons, to a rejects table."""
    ws = Workspace(spark, "drought_quarantine")
    table = ws.table("county_drought_rejects")
    rows = quarantine_rows(read_input(spark, folder, "drought_records"))
    rows.write.mode("append").format("parquet").saveAsTable(table)
    return spark.table(table)


def read_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The drought feed as loaded at a past instant (2024-01-01 00:00)."""
    from datetime import datetime

    return as_of_rows(read_input(spark, folder, "drought_records"), datetime(2024, 1, 1))


# Reference SQL (DuckDB) of these jobs, for the tests.

DROUGHT_SILVER_SQL = f"SELECT county, state, fips, dsci, map_date, year FROM {CLEAN_DROUGHT_SQL}"

WEATHER_SILVER_SQL = f"SELECT * FROM {CLEAN_WEATHER_SQL}"

APPEND_NEW_KEYS_SQL = f"""
SELECT county, state, fips, dsci, map_date, year FROM (
  SELECT *, row_number() OVER (PARTITION BY fips, map_date
        ORDER BY landed_at, file_key, dsci DESC, county, state) AS rn
  FROM {CLEAN_DROUGHT_SQL}
) WHERE rn = 1
"""

READ_AS_OF_SQL = f"""
SELECT county, state, fips, dsci, map_date, year, landed_at AS loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY fips, map_date
        ORDER BY landed_at DESC, file_key DESC, dsci DESC, county, state) AS rn
  FROM {CLEAN_DROUGHT_SQL} WHERE landed_at <= TIMESTAMP '2024-01-01 00:00:00'
) WHERE rn = 1
"""

DROUGHT_QUARANTINE_SQL = r"""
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
), reasons AS (
  SELECT *, CASE WHEN map_date IS NULL THEN 'map_date'
                 WHEN dsci_value IS NULL THEN 'dsci'
                 WHEN fips IS NULL OR county IS NULL OR state IS NULL OR validStart IS NULL
                   OR validEnd IS NULL OR statisticFormatID IS NULL THEN 'missing_field' END AS reason
  FROM typed
)
SELECT file_key, mapDate, fips, county, state, dsci, reason FROM reasons WHERE reason IS NOT NULL
"""

WEATHER_LATEST_MERGE_SQL = "SELECT * FROM " + CLEAN_WEATHER_SQL_TEMPLATE.format(source=NEWEST_FETCH_SQL)

COUNTY_SILVER_SQL = r"""
SELECT NAMELSAD AS county_name,
  CAST(regexp_replace(INTPTLAT, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) AS lat,
  CAST(regexp_replace(INTPTLON, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) AS lon
FROM county_shapes WHERE archive_key IN (
  SELECT arg_max(archive_key, (modified_at, archive_key)) FROM county_shapes GROUP BY split_part(archive_key, '/', 2))
"""

TRUNCATE_WEATHER_SQL = WEATHER_SILVER_SQL + " WHERE false"
