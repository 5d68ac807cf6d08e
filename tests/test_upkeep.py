"""Forecasts, checks before publishing, compaction, and requests landed as bronze rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aridity.jobs import upkeep
from aridity.jobs.common import read_input, weather_rows
from aridity.operators import forecast
from aridity.operators.checks import silver_checks
from aridity.session import Workspace
from aridity.sinks import compact
from tests.compare import duck, mismatches


def test_forecasts_keep_up_with_the_last_score(spark, sf001):
    rows = upkeep.dsci_forecast(spark, sf001).collect()
    newest = max(r.map_date for r in rows)
    assert rows and all(r.map_date > newest - dt.timedelta(364) and r.forecast == r.forecast for r in rows)
    error = sum(abs(r.forecast - r.dsci) for r in rows) / len(rows)
    assert error <= 1 + 1.1 * sum(abs(r.last_dsci - r.dsci) for r in rows) / len(rows)


def test_a_score_never_changes_its_own_forecast(spark, sf001, tmp_path):
    cases = forecast.forecast_cases(read_input(spark, sf001, "drought_records"), read_input(spark, sf001, "county_weather_fetch"))
    cases = cases.checkpoint()
    last = cases.agg(F.max("map_date")).first()[0]
    changed = cases.withColumn("dsci", F.when(F.col("map_date") > last - dt.timedelta(364), 500 - F.col("dsci")).otherwise(F.col("dsci")))
    one, two = (
        {(r.fips, r.map_date): r.forecast for r in forecast.dsci_forecast(c, str(tmp_path / n)).collect()}
        for n, c in (("one", cases), ("two", changed))
    )
    assert one.keys() == two.keys() and all(abs(one[k] - two[k]) < 1e-6 for k in one)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_silver_checks(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert mismatches(upkeep.silver_checks(spark, folder).collect(), duck(folder).execute(upkeep.SILVER_CHECKS_SQL).fetchall()) == []


def test_checks_pass_on_clean_and_empty_tables(spark):
    drought = spark.createDataFrame([("A", "06001", 10, dt.date(2024, 5, 7))], "county string, fips string, dsci int, map_date date")
    weather = spark.createDataFrame(
        [("A", dt.date(2024, 5, 7), 1.0, None)], "county_name string, date date, temperature_min double, temperature_max double"
    )
    counties = spark.createDataFrame([("A", 1.0, 2.0)], "county_name string, lat double, lon double")
    for n in (1, 0):
        found = silver_checks(drought.limit(n), weather.limit(n), counties.limit(n)).collect()
        assert len(found) == 9 and all(r.passed and r.failures == 0 and r.rows_checked == n for r in found)


def test_compaction_keeps_every_row(spark, sf0001, monkeypatch):
    rows = upkeep.compact_weather_table(spark, sf0001).collect()
    expected = weather_rows(spark, sf0001).groupBy("county_name", "year").count().collect()
    assert sorted((r.county_name, r.year, r.rows) for r in rows) == sorted(map(tuple, expected))
    assert all(r.files_after == 1 and r.files_before >= 1 for r in rows) and any(r.files_before > 1 for r in rows)


def test_a_stopped_compaction_leaves_the_view(spark, monkeypatch):
    ws = Workspace(spark, "compact_test")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "A"), (3, None)], "n int, k string")
    for _ in range(2):
        rows.write.mode("append").format("parquet").partitionBy("k").saveAsTable(ws.table("loaded"))
    view, before = ws.table("shown"), sorted(map(str, spark.table(ws.table("loaded")).collect()))
    compact.compact_table(spark, view, ws.table("loaded"), ws.table("first"), rows.schema, ["k"])
    assert sorted(map(str, spark.table(view).collect())) == before

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(compact, "partition_files", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        compact.compact_table(spark, view, ws.table("first"), ws.table("second"), rows.schema, ["k"])
    assert sorted(map(str, spark.table(view).collect())) == before
