"""Silver cleaning and the mart on small hand-made rows (all values invented)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aridity.jobs import steps
from aridity.operators import marts
from aridity.operators.cleaning import county_silver, drought_quarantine, drought_silver, weather_silver
from aridity.operators.marts import drought_weather_mart, join_drought_weather, weekly_rollup
from aridity.schemas import COUNTY
from aridity.session import Workspace
from aridity.sinks.tables import read_table, replace_table

D = dt.date
RAW_COLS = "file_key string, landed_at timestamp_ntz, mapDate string, fips string, county string, state string, dsci string, validStart string, validEnd string, statisticFormatID string"


def raw_drought(spark):
    t = dt.datetime(2025, 1, 17, 4, 0)
    rows = [
        ("2024-12-31T00:00:00", "06001", "Alder County", "CA", "120", "a"),
        ("2025-01-07T00:00:00", "06001", "Alder County", "CA", "135.7", "b"),
        ("2025-01-14T00:00:00", "06001", "Alder County", "CA", "140", "c"),
        ("2024-12-31T00:00:00", "6003", "Birch County", "CA", "0", "d"),
        ("junk", "06003", "Birch County", "CA", "10", "e"),
        ("2025-01-07T00:00:00", "06003", "Birch County", "CA", "n/a", "f"),
        ("2025-01-14T00:00:00", "06003", "Birch County", "CA", "20", None),
    ]
    return spark.createDataFrame(
        [("k/CA/bronze/x.json", t, m, f, c, s, d, "v", "v", n) for m, f, c, s, d, n in rows], RAW_COLS
    )


def raw_weather(spark):
    nan = float("nan")
    rows = [
        (dt.datetime(2024, 12, 30), 40.0, 9.0, 1.0, 1000.0, "Alder County"),
        (dt.datetime(2024, 12, 31), 50.0, 0.25, 4.0, 1010.0, "Alder County"),
        (dt.datetime(2025, 1, 1), nan, 0.5, 6.0, 1020.0, "Alder County"),
        (dt.datetime(2025, 1, 6), 54.0, nan, None, 1015.0, "Alder County"),
        (dt.datetime(2025, 1, 7), 60.0, None, 3.0, 1005.0, "Alder County"),
        (dt.datetime(2025, 1, 2), 30.0, 0.0, 10.0, 990.0, "Birch County"),
        (dt.datetime(2025, 1, 2), 70.0, 1.0, 2.0, 1001.0, "Cedar County"),
    ]
    df = spark.createDataFrame(rows, "time timestamp_ntz, tavg double, prcp double, wspd double, pres double, county_name string")
    for m in ("tmin", "tmax", "snow", "wdir", "wpgt", "tsun"):
        df = df.withColumn(m, F.lit(None).cast("double"))
    return df.withColumn("fetched_at", F.col("time"))


def test_drought_silver_golden_rows(spark):
    got = {tuple(r) for r in drought_silver(raw_drought(spark)).collect()}
    assert got == {
        ("Alder County", "CA", "06001", 120, D(2024, 12, 31), 2024),
        ("Alder County", "CA", "06001", 135, D(2025, 1, 7), 2025),
        ("Alder County", "CA", "06001", 140, D(2025, 1, 14), 2025),
        ("Birch County", "CA", "6003", 0, D(2024, 12, 31), 2024),
    }


def test_quarantine_complements_silver(spark):
    raw = raw_drought(spark)
    q = {(r.mapDate, r.reason) for r in drought_quarantine(raw).collect()}
    assert q == {("junk", "map_date"), ("2025-01-07T00:00:00", "dsci"), ("2025-01-14T00:00:00", "missing_field")}
    assert drought_silver(raw).count() + len(q) == raw.count()


def test_weather_silver_anchor_and_year(spark):
    w = {r.date: r for r in weather_silver(raw_weather(spark)).where("county_name = 'Alder County'").collect()}
    assert w[D(2024, 12, 30)].map_date == D(2024, 12, 24)
    assert w[D(2025, 1, 1)].map_date == D(2024, 12, 31) and w[D(2025, 1, 1)].year == 2025
    assert w[D(2025, 1, 1)].temperature_average is None


def test_mart_golden_rows(spark):
    mart = drought_weather_mart(drought_silver(raw_drought(spark)), weather_silver(raw_weather(spark)))
    got = [tuple(r) for r in mart.collect()]
    assert got[0][1] == D(2024, 12, 31) and got[-1][1] == D(2025, 1, 7)
    rows = {r[:3]: r[3:] for r in got}
    assert rows[("Alder County", D(2024, 12, 31), 120)] == (0.75, 52.0, 5.0, 1015.0)
    assert rows[("Birch County", D(2024, 12, 31), 0)] == (0.0, 30.0, 10.0, 990.0)
    assert rows[("Alder County", D(2025, 1, 7), 135)] == (None, 60.0, 3.0, 1005.0)
    assert len(rows) == 3


def test_repeated_drought_rows_double_the_sum_only(spark):
    d = drought_silver(raw_drought(spark))
    w = weather_silver(raw_weather(spark))
    twice = drought_weather_mart(d.unionByName(d), w)
    r = twice.where("county = 'Alder County' AND dsci = 120").first()
    assert r.weekly_percipitation == 1.5 and r.weekly_avg_temperature == 52.0


def test_preaggregated_mart_equals_pairwise_rollup(spark, sf001):
    from aridity.jobs.common import drought_rows, weather_rows
    from tests.compare import mismatches

    d, w = drought_rows(spark, sf001), weather_rows(spark, sf001)
    d = d.unionByName(d.limit(50))
    fast = drought_weather_mart(d, w).collect()
    slow = weekly_rollup(join_drought_weather(d, w)).collect()
    assert mismatches(fast, slow, rel=1e-9) == []


def test_county_silver_bad_coordinate_keeps_previous_table(spark):
    cols = "archive_key string, modified_at timestamp_ntz, record_no int, NAMELSAD string, INTPTLAT string, INTPTLON string"
    old = spark.createDataFrame(
        [("gis/CA/bronze/1.zip", dt.datetime(2025, 1, 1), 0, "Alder County", "+37.5", "-122.0")], cols
    )
    bad = spark.createDataFrame(
        [
            ("gis/CA/bronze/1.zip", dt.datetime(2025, 1, 1), 0, "Alder County", "+37.5", "-122.0"),
            ("gis/CA/bronze/2.zip", dt.datetime(2025, 2, 1), 0, "Alder County", "N/A", "-122.0"),
        ],
        cols,
    )
    ws = Workspace(spark, "county_test")
    table = ws.table("counties")
    replace_table(county_silver(old), table, COUNTY)
    with pytest.raises(Exception):
        replace_table(county_silver(bad), table, COUNTY)
    assert [tuple(r) for r in read_table(spark, table, COUNTY).collect()] == [("Alder County", 37.5, -122.0)]


def _year_of_pairs(spark):
    """The pairs of 52 weeks with four weather rows a day, and the task that each is made in."""
    days = "explode(sequence(date'2024-01-02', date'2024-12-30')) date"
    w = spark.range(4).selectExpr("'Alder ' || id div 4 county_name", days, "1.0D precipitation", "2.0D temperature_average", "3.0D wind_speed", "4.0D pressure")
    w = w.repartition(3).selectExpr("*", "date_sub(date, weekday(date_sub(date, 1))) map_date", "2024 year")
    d = w.select(F.col("county_name").alias("county"), "map_date", F.lit(7).alias("dsci")).distinct()
    return join_drought_weather(d, w).withColumn("task", F.spark_partition_id())


def test_pairs_of_a_week_share_a_task(spark):
    pairs = _year_of_pairs(spark)
    tasks = pairs.groupBy("county", "map_date").agg(F.collect_set("task").alias("tasks")).collect()
    assert len(tasks) == 52 and all(len(r.tasks) == 1 for r in tasks)
    assert {r.weekly_percipitation for r in weekly_rollup(pairs).collect()} == {28.0}


def test_pairs_are_spread_over_more_tasks_than_the_weather_files(spark):
    assert _year_of_pairs(spark).select("task").distinct().count() > 4


def test_weekly_rollup_pairs_a_score_once_with_its_week(spark, tmp_path, monkeypatch):
    raw_drought(spark).write.parquet(f"{tmp_path}/drought_records.parquet")
    raw_weather(spark).write.parquet(f"{tmp_path}/county_weather_fetch.parquet")
    rows = {tuple(r) for r in steps.weekly_rollup(spark, str(tmp_path)).collect()}
    assert rows == {
        ("Alder County", D(2024, 12, 31), 120, 0.75, 52.0, 5.0, 1015.0),
        ("Birch County", D(2024, 12, 31), 0, 0.0, 30.0, 10.0, 990.0),
        ("Alder County", D(2025, 1, 7), 135, None, 60.0, 3.0, 1005.0),
    }
    monkeypatch.setattr(marts, "weekly_rollup", lambda pairs: pairs)
    assert steps.weekly_rollup(spark, str(tmp_path)).count() == 3
