"""Property tests of the custom building blocks against plain Python."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aridity.operators.picking import ASC, DESC, pick_one, top_k_per_group
from aridity.operators.stations import nearest_station

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(0, 3),
        st.one_of(st.none(), st.sampled_from(["x", "y", "z"])),
        st.integers(-2, 2),
    ),
    min_size=1,
    max_size=40,
)


def _python_pick(rows, order):
    best = {}
    for r in rows:
        key = r[0]

        if key not in best:
            best[key] = r
        else:
            cur = best[key]
            for (idx, direction) in order:
                a, b = r[idx], cur[idx]
                if a == b:
                    continue
                if a is None or b is None:
                    r_first = (a is None) if direction == ASC else (b is None)
                else:
                    r_first = (a < b) if direction == ASC else (a > b)
                if r_first:
                    best[key] = r
                break
    return best


@SETTINGS
@given(rows_strategy)
def test_pick_one_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, n int, s string, m int")
    order = [("n", DESC), ("s", ASC), ("m", DESC)]
    got = {r.k: (r.n, r.s, r.m) for r in pick_one(df, ["k"], order).collect()}
    want = _python_pick(rows, [(1, DESC), (2, ASC), (3, DESC)])
    assert set(got) == set(want)
    for k, r in want.items():
        # Rows equal on every order column are interchangeable.
        assert got[k] == (r[1], r[2], r[3])


@SETTINGS
@given(rows_strategy, st.integers(1, 4))
def test_top_k_matches_sorting(spark, rows, k):
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "k string, n int, s string, m int, id int")
    got = {(r.k, r.rank): r.id for r in top_k_per_group(df, ["k"], [df.n.desc(), df.id.asc()], k, salt_column="id").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        members = sorted(((r[1], i) for i, r in enumerate(rows) if r[0] == key), key=lambda t: (-t[0], t[1]))
        for rank, (_, i) in enumerate(members[:k], start=1):
            want[(key, rank)] = i
    assert got == want


def _km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, x)))


points = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@SETTINGS
@given(st.lists(points, min_size=1, max_size=8), st.lists(points, min_size=1, max_size=25), st.sampled_from([5.0, 50.0, 300.0, 2000.0]))
def test_grid_matching_equals_brute_force(spark, counties, stations, radius):
    c = spark.createDataFrame([(f"c{i}", a, b) for i, (a, b) in enumerate(counties)], "county_name string, lat double, lon double")
    s = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(stations)], "station_id long, lat double, lon double")
    got = {r.county_name: (r.station_id, r.distance_km) for r in nearest_station(c, s, radius).collect()}
    want = {}
    for i, (a, b) in enumerate(counties):
        best = min((round(_km(a, b, x, y), 6), j, _km(a, b, x, y)) for j, (x, y) in enumerate(stations))
        if best[2] <= radius:
            want[f"c{i}"] = (best[1], best[2])
    assert set(got) == set(want)
    for k, (sid, km) in want.items():
        assert got[k][0] == sid and abs(got[k][1] - km) < 1e-6
