"""Single steps of the loads, each run on its own over the raw tables.

These expose the building blocks the pipelines compose (casts, renames,
partitioned writes, views, ordering) as jobs a user can run and inspect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity import functions as fn
from aridity.jobs.common import CLEAN_DROUGHT_SQL, CLEAN_WEATHER_SQL, county_rows, drought_rows, read_input, weather_rows
from aridity.jobs.gold import MART_SQL
from aridity.jobs.silver import COUNTY_SILVER_SQL, DROUGHT_SILVER_SQL, WEATHER_SILVER_SQL
from aridity.operators import marts, transforms
from aridity.operators.cleaning import newest_archives
from aridity.operators.stations import station_weather_imperial
from aridity.operators.cleaning import weather_silver as shape_weather
from aridity.schemas import COUNTY, DROUGHT, WEATHER, WEATHER_RENAMES
from aridity.session import Workspace
from aridity.sinks import tables as tb
from aridity.sources.tables import scan_table as scan


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the county table, then read it back by name."""
    ws = Workspace(spark, "scan_table")
    table = ws.table("counties")
    tb.replace_table(county_rows(spark, folder), table, COUNTY)
    return scan(spark, table)


def append_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Append the cleaned drought rows to a year-partitioned table created on first use."""
    ws = Workspace(spark, "append_partitioned")
    table = ws.table("county_drought")
    tb.append_partitioned(drought_rows(spark, folder), table, DROUGHT, ["year"])
    return tb.read_table(spark, table, DROUGHT)


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the county table twice; the second replace leaves only its own rows."""
    ws = Workspace(spark, "replace_table")
    table = ws.table("counties")
    rows = county_rows(spark, folder)
    tb.replace_table(rows, table, COUNTY)
    tb.replace_table(rows, table, COUNTY)
    return tb.read_table(spark, table, COUNTY)


def create_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart as a catalog view over stored drought and weather tables."""
    ws = Workspace(spark, "create_view")
    drought, weather, view = ws.table("county_drought"), ws.table("county_weather"), ws.table("drought_weather_mart")
    tb.append_partitioned(drought_rows(spark, folder), drought, DROUGHT, ["year"])
    tb.append_partitioned(weather_rows(spark, folder), weather, WEATHER, ["year"])
    marts.publish_mart_view(spark, view, drought, weather)
    return spark.table(view)


def truncate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the drought table, then truncate it: the table stays, empty."""
    ws = Workspace(spark, "truncate_table")
    table = ws.table("county_drought")
    tb.append_partitioned(drought_rows(spark, folder), table, DROUGHT, ["year"])
    tb.truncate_table(spark, table)
    return tb.read_table(spark, table, DROUGHT)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Weather lookups with the feed measures renamed and the first column named date."""
    fetch = read_input(spark, folder, "county_weather_fetch")
    return transforms.rename_columns(fetch, WEATHER_RENAMES, first_as="date")


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.select_columns(read_input(spark, folder, "drought_records"), ["county", "state", "fips", "dsci"])


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Raw drought records without a NULL in any field."""
    return transforms.drop_incomplete(read_input(spark, folder, "drought_records"))


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Weather rows of 2025, both bounds inclusive."""
    w = weather_rows(spark, folder)
    return transforms.filter_date_range(w, "date", date(2025, 1, 1), date(2025, 12, 31), "year")


def batch_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return weather_rows(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))


def join_drought_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every drought-weather pair of the mart join, before aggregation."""
    return marts.join_drought_weather(drought_rows(spark, folder), weather_rows(spark, folder))


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The sum and means of every drought score's map week, from weather reduced to weeks before the join."""
    pairs = marts.join_drought_weather(drought_rows(spark, folder), marts.weather_weeks(weather_rows(spark, folder)))
    return marts.weekly_rollup(pairs)


def order_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.order_by_date(weather_rows(spark, folder), "date", ["county_name"])


def cluster_for_write(spark: SparkSession, folder: str) -> DataFrame:
    return tb.cluster_for_write(weather_rows(spark, folder), ["county_name", "year"])


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.preview_rows(weather_rows(spark, folder), ["county_name", "date"], 5)


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Weather rows from the per-county lookups stacked with station-based rows."""
    looked_up = weather_rows(spark, folder)
    stations = shape_weather(
        station_weather_imperial(
            county_rows(spark, folder),
            read_input(spark, folder, "weather_stations"),
            read_input(spark, folder, "station_readings"),
            None,
            None,
        )
    )
    return transforms.union_batches([looked_up, stations])


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_input(spark, folder, "drought_records")
    return raw.select("mapDate", fn.parse_map_date("mapDate").alias("map_date"))


def partition_year(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_input(spark, folder, "drought_records")
    d = fn.parse_map_date("mapDate")
    return raw.select(d.alias("map_date"), fn.partition_year(d).alias("year"))


def cast_index(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_input(spark, folder, "drought_records")
    return raw.select("dsci", fn.cast_index("dsci").alias("dsci_value"))


def cast_code(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_input(spark, folder, "drought_records")
    return raw.select(fn.cast_code("fips").alias("fips"))


def parse_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of the newest archive of each state, strictly parsed."""
    shapes = read_input(spark, folder, "county_shapes")
    kept = shapes.join(newest_archives(shapes), "archive_key", "left_semi")
    return kept.select(
        "INTPTLAT",
        "INTPTLON",
        fn.parse_coordinate("INTPTLAT").alias("lat"),
        fn.parse_coordinate("INTPTLON").alias("lon"),
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return fn.coerce_numeric(read_input(spark, folder, "county_weather_fetch"))


def nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    fetch = read_input(spark, folder, "county_weather_fetch")
    return fetch.withColumns({m: fn.nan_to_null(m) for m in WEATHER_RENAMES})


def week_anchor(spark: SparkSession, folder: str) -> DataFrame:
    fetch = read_input(spark, folder, "county_weather_fetch")
    d = F.to_date("time")
    return fetch.select(d.alias("date"), fn.week_anchor(d).alias("map_date"))


def to_imperial(spark: SparkSession, folder: str) -> DataFrame:
    return fn.to_imperial(read_input(spark, folder, "station_readings"))


# Reference SQL (DuckDB) of these steps, for the tests.
_DATE_SQL = r"""CASE WHEN regexp_full_match(mapDate, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
         THEN CAST(try_strptime(substr(mapDate, 1, 10), '%Y-%m-%d') AS DATE) END"""
_TRIMMED_DSCI = r"regexp_replace(dsci, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
_INDEX_SQL = rf"""CASE WHEN regexp_full_match({_TRIMMED_DSCI}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND TRY_CAST({_TRIMMED_DSCI} AS DOUBLE) > -2147483649 AND TRY_CAST({_TRIMMED_DSCI} AS DOUBLE) < 2147483648
         THEN CAST(trunc(TRY_CAST({_TRIMMED_DSCI} AS DOUBLE)) AS INTEGER) END"""
_MEASURES = ("tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun")

SCAN_TABLE_SQL = COUNTY_SILVER_SQL
APPEND_PARTITIONED_SQL = DROUGHT_SILVER_SQL
REPLACE_TABLE_SQL = COUNTY_SILVER_SQL
CREATE_VIEW_SQL = MART_SQL
TRUNCATE_TABLE_SQL = "SELECT * FROM (" + DROUGHT_SILVER_SQL + ") WHERE false"
RENAME_COLUMNS_SQL = """
SELECT time AS date, tavg AS temperature_average, tmin AS temperature_min, tmax AS temperature_max,
  prcp AS precipitation, snow, wdir AS wind_direction, wspd AS wind_speed, wpgt AS peak_wind_gust,
  pres AS pressure, tsun AS daily_sun_minutes, county_name, fetched_at
FROM county_weather_fetch
"""
SELECT_COLUMNS_SQL = "SELECT county, state, fips, dsci FROM drought_records"
DROP_INCOMPLETE_SQL = "SELECT * FROM drought_records WHERE " + " AND ".join(
    f"{c} IS NOT NULL"
    for c in ("file_key", "landed_at", "mapDate", "fips", "county", "state", "dsci", "validStart", "validEnd", "statisticFormatID")
)
FILTER_DATE_RANGE_SQL = WEATHER_SILVER_SQL + " WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
BATCH_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM county_weather_fetch"
JOIN_DROUGHT_WEATHER_SQL = f"""
SELECT d.county, d.state, d.fips, d.dsci, d.map_date, d.year, w.date, w.temperature_average, w.temperature_min,
  w.temperature_max, w.precipitation, w.snow, w.wind_direction, w.wind_speed, w.peak_wind_gust, w.pressure,
  w.daily_sun_minutes, w.county_name, w.year AS weather_year
FROM (SELECT county, state, fips, dsci, map_date, year FROM {CLEAN_DROUGHT_SQL}) d
JOIN {CLEAN_WEATHER_SQL} w ON d.county = w.county_name AND d.map_date = w.map_date
"""
WEEKLY_ROLLUP_SQL = MART_SQL
ORDER_BY_DATE_SQL = WEATHER_SILVER_SQL
CLUSTER_FOR_WRITE_SQL = WEATHER_SILVER_SQL
PARSE_DATE_SQL = f"SELECT mapDate, {_DATE_SQL} AS map_date FROM drought_records"
PARTITION_YEAR_SQL = f"SELECT {_DATE_SQL} AS map_date, CAST(year({_DATE_SQL}) AS INTEGER) AS year FROM drought_records"
CAST_INDEX_SQL = f"SELECT dsci, {_INDEX_SQL} AS dsci_value FROM drought_records"
CAST_CODE_SQL = "SELECT fips FROM drought_records"
COERCE_NUMERIC_SQL = "SELECT * FROM county_weather_fetch"
NAN_TO_NULL_SQL = (
    "SELECT time, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in _MEASURES)
    + ", county_name, fetched_at FROM county_weather_fetch"
)
WEEK_ANCHOR_SQL = """
SELECT CAST(time AS DATE) AS date, CAST(time AS DATE) - CAST((isodow(CAST(time AS DATE)) + 5) % 7 AS INTEGER) AS map_date
FROM county_weather_fetch
"""
TO_IMPERIAL_SQL = """
SELECT station_id, time, tavg * 9 / 5 + 32 AS tavg, tmin * 9 / 5 + 32 AS tmin, tmax * 9 / 5 + 32 AS tmax,
  prcp / 25.4 AS prcp, snow / 25.4 AS snow, wdir, wspd / 1.609344 AS wspd, wpgt / 1.609344 AS wpgt, pres, tsun,
  received_at
FROM station_readings
"""
