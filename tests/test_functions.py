"""Column functions: lenient and strict casts, week anchors, units, distances."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aridity.functions import cast_index, haversine_km, parse_coordinate, parse_map_date, to_imperial, week_anchor


def _one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_map_date(spark):
    values = [
        "2020-01-07T00:00:00",
        "2020-01-07",
        "2020-01-07 12:00",
        "2020-01-07x",
        "04/23/2024",
        "junk",
        "",
        None,
        "2021-02-30",
        "2024-02-29T00:00:00",
    ]
    got = _one_col(spark, values, parse_map_date)
    d = dt.date
    assert got == [d(2020, 1, 7), d(2020, 1, 7), d(2020, 1, 7), None, None, None, None, None, None, d(2024, 2, 29)]


def test_cast_index(spark):
    values = ["120", "135.7", "1.35e2", "5.00e2", " 12 ", "-2.9", "n/a", "-", "", None, "NaN", "Infinity", "1d", "3e9", "0.0"]
    got = _one_col(spark, values, cast_index)
    assert got == [120, 135, 135, 500, 12, -2, None, None, None, None, None, None, None, None, 0]


def test_parse_coordinate_strict(spark):
    assert _one_col(spark, ["+37.5000000", " -122.25 ", None], parse_coordinate) == [37.5, -122.25, None]
    with pytest.raises(Exception):
        _one_col(spark, ["+37.5", "N/A"], parse_coordinate)


def test_week_anchor_is_tuesday_on_or_before(spark):
    start = dt.date(2019, 12, 1)
    days = [start + dt.timedelta(days=i) for i in range(2200)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", week_anchor("d").alias("a"))
    for d, a in df.collect():
        assert a.weekday() == 1  # Python: Monday = 0, Tuesday = 1
        assert 0 <= (d - a).days <= 6


def test_to_imperial(spark):
    df = spark.createDataFrame([(0.0, 25.4, 1.609344, 1000.0, None)], "tavg double, prcp double, wspd double, pres double, snow double")
    r = to_imperial(df).first()
    assert r.tavg == 32.0 and r.prcp == 1.0 and abs(r.wspd - 1.0) < 1e-12 and r.pres == 1000.0 and r.snow is None


def test_haversine_wraps_antimeridian(spark):
    df = spark.createDataFrame([(0.0, 179.9, 0.0, -179.9)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(km - 22.239) < 0.01
