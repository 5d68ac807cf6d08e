"""Table maintenance: schema conformance, truncation, views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aridity.jobs.common import weather_rows
from aridity.schemas import WEATHER, SchemaMismatch, columns, conform_schema
from aridity.session import Workspace
from aridity.sinks.tables import append_partitioned, read_table, truncate_table
from tests.compare import mismatches


def test_conform_schema_rules(spark, sf0001):
    batch = weather_rows(spark, sf0001)
    with pytest.raises(SchemaMismatch):
        conform_schema(batch.drop("snow"), WEATHER)
    with pytest.raises(SchemaMismatch):
        conform_schema(batch.withColumn("extra", F.lit(1)), WEATHER)
    shuffled = batch.select(*reversed(batch.columns))
    assert conform_schema(shuffled, WEATHER).columns == columns(WEATHER)
    as_text = batch.withColumn("pressure", F.col("pressure").cast("string"))
    conformed = conform_schema(as_text, WEATHER)
    assert [(f.name, f.dataType) for f in conformed.schema.fields] == [(f.name, f.dataType) for f in WEATHER.fields]
    assert mismatches(conformed.collect(), batch.select(*columns(WEATHER)).collect()) == []
    junk = batch.withColumn("pressure", F.lit("not a number"))
    with pytest.raises(Exception):
        conform_schema(junk, WEATHER).collect()


def test_truncate_keeps_table_for_later_appends(spark, sf0001):
    ws = Workspace(spark, "truncate_test")
    table = ws.table("weather")
    rows = weather_rows(spark, sf0001)
    append_partitioned(rows, table, WEATHER, ["county_name", "year"], cluster=True)
    truncate_table(spark, table)
    after = read_table(spark, table, WEATHER)
    assert after.count() == 0 and after.schema == read_table(spark, table, WEATHER).schema
    assert [f.name for f in after.schema.fields] == columns(WEATHER)
    later = rows.where("date < DATE'2020-02-01'")
    append_partitioned(later, table, WEATHER, ["county_name", "year"])
    spark.catalog.refreshTable(table)
    assert later.count() > 0
    assert mismatches(read_table(spark, table, WEATHER).collect(), later.collect()) == []


def test_truncating_clears_all_partitions_at_once(spark):
    rows = spark.createDataFrame([(1, "a", 2024), (2, None, 2025)], "n int, name string, year int")
    schema = rows.schema
    table = Workspace(spark, "truncate_test").table("parts")
    append_partitioned(rows, table, schema, ("name", "year"))
    truncate_table(spark, table)
    assert spark.table(table).count() == 0
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 0
    assert [c.name for c in spark.catalog.listColumns(table) if c.isPartition] == ["name", "year"]
    append_partitioned(rows.where("n = 1"), table, schema, ("name", "year"))
    assert [tuple(row) for row in spark.table(table).collect()] == [(1, "a", 2024)]
