"""Marts stay views over their tables, and jobs go on with the tables of earlier runs."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from aridity.jobs import gold
from aridity.operators import stations as st
from aridity.operators.transforms import filter_date_range, preview_rows, union_batches
from aridity.schemas import MEASURES
from aridity.session import Workspace
from aridity.sources.fetch import as_landing_objects, fetch_payloads
from aridity.sources.landing import DROUGHT_FEED, land_raw


@pytest.mark.parametrize(
    "job", [gold.drought_weather_mart, gold.keyed_drought_weather_mart, gold.station_drought_weather_mart]
)
def test_later_loads_show_in_the_mart(spark, sf001, job):
    ws = Workspace(spark, "published")
    mart = job(spark, sf001, ws)
    one = mart.where("weekly_percipitation > 0").first()
    weather = spark.table(ws.table("county_weather"))
    week = weather.where((F.col("county_name") == one.county) & (F.col("map_date") == one.map_date))
    week.checkpoint(eager=True).write.mode("append").insertInto(ws.table("county_weather"))
    key = (F.col("county") == one.county) & (F.col("map_date") == one.map_date) & (F.col("dsci") == one.dsci)
    seen = spark.table(ws.table("drought_weather_mart")).where(key).first()
    assert seen.weekly_percipitation == pytest.approx(2 * one.weekly_percipitation)


def test_fetched_payloads_can_be_landed(spark):
    folder = tempfile.mkdtemp(prefix="fetched-")
    requests = []
    for i in range(40):
        path = os.path.join(folder, f"{i}.json")
        with open(path, "w") as f:
            f.write('[{"fips": "01001"}]' if i else "[]")
        requests.append((f"file://{path}", f"drought-monitor/AL/bronze/{i}.json", datetime(2025, 1, 7)))
    df = spark.createDataFrame(requests, "url string, landing_key string, requested_at timestamp_ntz")
    fetched = fetch_payloads(df, tasks=8, keep=["landing_key", "requested_at"])
    assert fetched.select(F.spark_partition_id()).distinct().count() > 1
    landed = land_raw(as_landing_objects(fetched, DROUGHT_FEED)).collect()
    assert {r.object_key for r in landed} == {r[1] for r in requests[1:]}
    assert {r.file_date for r in landed} == {date(2025, 1, 7)}


def _weather(spark):
    """Two stations near one county, made up for the test; the nearer one misses the second day."""
    counties = spark.createDataFrame([("Elm County", 40.0, -90.0)] * 2, "county_name string, lat double, lon double")
    places = spark.createDataFrame([(1, 40.01, -90.0), (2, 40.1, -90.0)], "station_id long, lat double, lon double")
    days = [(1, 1, None), (2, 1, 20.0), (2, 2, 25.0)]
    rows = [
        (s, datetime(2025, 1, d), datetime(2025, 1, d + 1), *(t if m == "tavg" else 350.0 if m == "wdir" else None for m in MEASURES))
        for s, d, t in days
    ]
    measures = ", ".join(f"{m} double" for m in MEASURES)
    schema = f"station_id long, time timestamp_ntz, received_at timestamp_ntz, {measures}"
    return counties, places, spark.createDataFrame(rows, schema)


def test_gaps_are_filled_by_the_next_station(spark):
    got = st.station_weather_gapfill(*_weather(spark)).orderBy("time").collect()
    assert [(r.time.day, r.station_id, r["rank"], r.tavg) for r in got] == [(1, 1, 1, None)] * 2 + [(2, 2, 2, 77.0)] * 2


def test_disagreement_of_sources(spark):
    schema = "county_name string, date date, temperature_average double, wind_direction double"
    from aridity.schemas import WEATHER_RENAMES

    def rows(values, extra=""):
        df = spark.createDataFrame(values, schema + extra)
        return df.withColumns({m: F.lit(None).cast("double") for m in WEATHER_RENAMES.values() if m not in df.columns})

    day = date(2025, 1, 1)
    lookups = rows([("Elm County", day, 50.5, 350.0), ("Oak County", day, 1.0, 1.0)])
    station = rows([("Elm County", day, 50.0, 10.0, 7), ("Elm County", day, None, 170.0, 8)], ", station_id long")
    got = st.weather_source_disagreement(lookups, station).orderBy("station_id").collect()
    assert [(r.station_id, r.temperature_average_diff, r.wind_direction_diff, r.snow_diff) for r in got] == [
        (7, 0.5, 20.0, None),
        (8, None, 180.0, None),
    ]


def test_previews_unions_and_year_bounds(spark):
    df = spark.range(8).select("id", F.date_add(F.lit(date(2024, 12, 28)), F.col("id").cast("int")).alias("date"))
    df = df.withColumn("year", F.year("date"))
    assert [r.id for r in preview_rows(df, ["date"], 3).collect()] == [0, 1, 2]
    assert union_batches([df, df.drop("year")]).where("year is null").count() == 8
    assert union_batches([]).count() == 0
    assert [r.id for r in filter_date_range(df, "date", date(2025, 1, 1), date(2025, 1, 2), "year").collect()] == [4, 5]
