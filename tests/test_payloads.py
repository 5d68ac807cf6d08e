"""JSON payloads: what counts as valid, how values read as text, and which rows come out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aridity.operators.cleaning import weather_silver
from aridity.operators.transforms import preview_rows, union_batches
from aridity.schemas import SchemaMismatch
from aridity.sources.landing import bronze_rejects, land_raw, read_json_payloads
from tests.test_cleaning_and_mart import raw_weather

# Made-up payloads, most of them broken on purpose.
PAYLOADS = {
    "numbers": (b'[{"fips": 6003, "dsci": 135.70}, 7, {"fips": 1.5e2, "state": {"a": [1.0, "x"]}}]', None),
    "two_arrays": (b'[{"fips": 1}][{"fips": 2}]', "json"),
    "trailing": (b'[{"fips": 1}] junk', "json"),
    "constant": (b'[{"fips": NaN}]', "json"),
    "not_utf8": (b'["\xff"]', "json"),
    "repeated_field": (b'[{"fips": "1", "fips": "2"}]', None),
    "object": (b'{"a": 1}', "shape"),
    "zero": (b"0.0", "shape"),
    "no_records": (b" [ ] ", "no_records"),
    "no_bytes": (b"", "empty"),
    "null": (None, "empty"),
}


@pytest.fixture(scope="module")
def objects(spark):
    now = dt.datetime(2024, 1, 2)
    rows = [(key, "drought", 200, now, None if c is None else bytearray(c)) for key, (c, _) in PAYLOADS.items()]
    rows.append(("failed", "drought", 500, now, bytearray(b"[]")))
    return spark.createDataFrame(
        rows, "object_key string, feed string, http_status int, requested_at timestamp_ntz, content binary"
    )


def test_records_keep_number_text(objects):
    rows = {(r.object_key, r.element_no): r for r in read_json_payloads(objects).collect()}
    assert set(rows) == {("numbers", 0), ("numbers", 2), ("repeated_field", 0)}
    assert (rows["numbers", 0].fips, rows["numbers", 0].dsci) == ("6003", "135.70")
    assert (rows["numbers", 2].fips, rows["numbers", 2].state) == ("1.5e2", '{"a":[1.0,"x"]}')
    assert rows["repeated_field", 0].fips == "2"


def test_rejects_and_landed_objects(objects):
    rejects = {r.object_key: r.reason for r in bronze_rejects(objects).collect()}
    assert rejects == {k: reason for k, (_, reason) in PAYLOADS.items() if reason} | {"failed": "status"}
    assert {r.object_key for r in land_raw(objects).collect()} == {"numbers", "repeated_field", "object"}


def test_large_payload(spark):
    one = '{"fips": "06003", "county": "' + "x" * 1000 + '"}'
    content = F.concat(F.lit("["), F.repeat(F.lit(one + ","), F.col("id").cast("int") + 39_999), F.lit(one + "]")).cast("binary")
    df = spark.range(1).select(
        F.lit("k").alias("object_key"), F.lit("drought").alias("feed"), F.lit(200).alias("http_status"), content.alias("content")
    )
    assert read_json_payloads(df).count() == 40_000


def test_weather_feed_with_other_columns_is_refused(spark):
    with pytest.raises(SchemaMismatch):
        weather_silver(raw_weather(spark).drop("prcp"))
    with pytest.raises(SchemaMismatch):
        weather_silver(raw_weather(spark).withColumn("new", F.lit(1)))


def test_stacked_and_previewed_rows(spark):
    a, b = spark.createDataFrame([(3, "x")], "n int, s string"), spark.createDataFrame([("y", 1), ("z", 2)], "s string, n int")
    assert sorted(tuple(r) for r in union_batches([a, b, a]).collect()) == [(1, "y"), (2, "z"), (3, "x"), (3, "x")]
    assert union_batches([]).count() == 0
    assert [r.n for r in preview_rows(union_batches([a, b]), ["n"], 2).collect()] == [1, 2]
