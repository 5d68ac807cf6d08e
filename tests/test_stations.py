"""Station matching equals a brute-force search, without pairing every row."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from aridity.operators.stations import (
    county_station_matches,
    interpolated_point_weather,
    nearest_k_stations,
    nearest_station,
    radius_fallback_station,
    readings_of,
    station_coverage,
)
from aridity.schemas import MEASURES

R = 6371.0


def _km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, x)))


def _points(seed=7):
    rnd = random.Random(seed)
    counties = []
    # Invented county points: clusters, the antimeridian, the poles, repeats and a missing point.
    for i in range(60):
        lat = rnd.uniform(-89.9, 89.9) if i % 5 == 0 else rnd.uniform(30, 40)
        lon = rnd.choice([179.95, -179.95]) if i % 7 == 0 else rnd.uniform(-125, -115)
        counties.append((f"County {i}", lat, lon))
    counties += [("County 1", counties[1][1], counties[1][2]), ("Polar County", 89.99, 10.0), ("Lost County", None, None)]
    stations = []
    for i in range(150):
        lat = rnd.uniform(-90, 90) if i % 6 == 0 else rnd.uniform(29.5, 40.5)
        lon = rnd.choice([-179.9, 179.9]) if i % 9 == 0 else rnd.uniform(-126, -114)
        stations.append((1000 + i, lat, lon))
    stations += [(5000, stations[3][1], stations[3][2]), (5001, None, 10.0), (5002, 89.98, -170.0)]
    return counties, stations


def _frames(spark):
    counties, stations = _points()
    c = spark.createDataFrame(counties, "county_name string, lat double, lon double")
    s = spark.createDataFrame(stations, "station_id long, lat double, lon double")
    return counties, stations, c, s


def _brute(counties, stations, radius, k=1):
    out = []
    for name, lat, lon in counties:
        if lat is None:
            continue
        ds = sorted(
            (round(_km(lat, lon, sl, so), 6), sid, _km(lat, lon, sl, so))
            for sid, sl, so in stations
            if sl is not None and so is not None
        )
        ranked = [d for d in ds if d[2] <= radius][:k]
        if k == 1:
            if ds and ds[0][2] <= radius:
                out.append((name, lat, lon, ds[0][1], ds[0][2]))
        else:
            out += [(name, lat, lon, i + 1, d[1], d[2]) for i, d in enumerate(ranked)]
    return out


def _rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_nearest_station_equals_brute_force(spark):
    counties, stations, c, s = _frames(spark)
    for radius in (50.0, 120.0, 400.0):
        got = nearest_station(c, s, radius).collect()
        assert _rounded(got) == _rounded(_brute(counties, stations, radius))


def test_nearest_three_equals_brute_force(spark):
    counties, stations, c, s = _frames(spark)
    got = nearest_k_stations(c, s, 150.0, 3).collect()
    assert _rounded(got) == _rounded(_brute(counties, stations, 150.0, k=3))


def test_fallback_is_overall_nearest_with_least_radius(spark):
    counties, stations, c, s = _frames(spark)
    got = radius_fallback_station(c, s).collect()
    want = {}
    for name, lat, lon, sid, km in _brute(counties, stations, 1e9):
        if km <= 400:
            want.setdefault((name, lat, lon), []).append((sid, min(r for r in (50, 100, 200, 400) if r >= km)))
    for r in got:
        assert (r.station_id, r.radius_km) in want[(r.county_name, r.lat, r.lon)]
    assert len(got) == sum(len(v) for v in want.values())


def test_coverage_is_complement_with_any_range_distance(spark):
    counties, stations, c, s = _frames(spark)
    got = station_coverage(c, s, 50.0).collect()
    matched = {(r[0], r[1], r[2]) for r in _brute(counties, stations, 50.0)}
    expected = [x for x in counties if (x[0], x[1], x[2]) not in matched]
    assert len(got) == len(expected)
    nearest = {(r[0], r[1], r[2]): r[4] for r in _brute(counties, stations, 1e9)}
    for r in got:
        want = nearest.get((r.county_name, r.lat, r.lon))
        assert (r.nearest_km is None and want is None) or abs(r.nearest_km - want) < 1e-6


def test_matching_plan_has_no_pairwise_join(spark):
    _, _, c, s = _frames(spark)
    plan = nearest_station(c, s, 50.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _hub(spark):
    """Three counties around two stations, one of which reports 300 days, each ten times."""
    counties = spark.createDataFrame([("A", 41.0, 1.0), ("B", 41.1, 1.0), (None, 41.0, 1.1)], "county_name string, lat double, lon double")
    stations = spark.createDataFrame([(1, 41.0, 1.05), (2, 41.05, 1.0)], "station_id long, lat double, lon double")
    rows = spark.range(3000).selectExpr("1L station_id", "timestamp_ntz'2024-01-01' + make_dt_interval(id % 300) time",
        "timestamp_ntz'2025-01-01' + make_dt_interval(id) received_at", *(f"double(id) {m}" for m in MEASURES))
    return counties, stations, rows


def test_readings_of_a_hub_station_are_not_gathered(spark):
    counties, stations, rows = _hub(spark)
    matches = county_station_matches(counties, stations)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = readings_of(matches, rows.repartition(6)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(kept) == 6 and sum(r["count"] for r in kept) == 3000


def test_a_region_month_is_averaged_in_one_task(spark):
    found = interpolated_point_weather(*_hub(spark), None, None).withColumn("task", F.spark_partition_id())
    months = found.groupBy(F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), F.collect_set("task").alias("tasks")).collect()
    assert sum(r.n for r in months) == 900 and all(len(r.tasks) == 1 for r in months)
    assert len({r.tasks[0] for r in months}) > 1
    assert found.where("abs(tavg - 2700 - datediff(date, date'2024-01-01')) > 1e-6 or stations_used <> 1").isEmpty()
