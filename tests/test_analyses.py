"""Analyses without reference SQL, checked against direct computations in Python."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import numpy as np

from aridity.jobs import gold, reports
from aridity.jobs.common import  read_input
from aridity.operators.marts import dsci_regression
from aridity.operators.weather import approx_precip_quantiles, newest_fetch_per_day


def test_regression_matches_least_squares(spark, sf001):
    mart = gold.drought_weather_mart(spark, sf001)
    rows = mart.where("weekly_percipitation IS NOT NULL AND weekly_avg_temperature IS NOT NULL").collect()
    by_county = defaultdict(list)
    for r in rows:
        by_county[r.county].append((r.dsci, r.weekly_percipitation, r.weekly_avg_temperature))
    got = {r.county: r for r in dsci_regression(mart).collect()}
    assert set(got) == {c for c, v in by_county.items() if len(v) >= 4}
    for county, vals in by_county.items():
        if len(vals) < 4:
            continue
        y = np.array([v[0] for v in vals], dtype=float)
        x = np.column_stack([np.ones(len(vals)), [v[1] for v in vals], [v[2] for v in vals]])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        r = got[county]
        assert math.isclose(r.intercept, coef[0], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.b_precip, coef[1], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.b_temp, coef[2], rel_tol=1e-6, abs_tol=1e-6)
        resid = y - x @ coef
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        assert math.isclose(r.r2, r2, rel_tol=1e-6, abs_tol=1e-6)


def test_regression_singular_fit_is_null(spark):
    # Invented rows: constant temperature makes the fit non-unique.
    rows = [("A", i, float(i), 10.0) for i in range(6)]
    df = spark.createDataFrame(rows, "county string, dsci int, weekly_percipitation double, weekly_avg_temperature double")
    r = dsci_regression(df).first()
    assert r.n == 6 and r.b_precip is None and r.b_temp is None and r.intercept is None and r.r2 is None


def test_precip_quantiles_rank_error(spark, sf001):
    fetch = read_input(spark, sf001, "county_weather_fetch")
    daily = newest_fetch_per_day(fetch).select("county_name", "prcp").collect()
    values = defaultdict(list)
    for r in daily:
        if r.prcp is not None and not math.isnan(r.prcp):
            values[r.county_name].append(r.prcp)
    for r in approx_precip_quantiles(fetch).collect():
        xs = sorted(values[r.county_name])
        n = len(xs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(xs) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_county_changes_against_python(spark, sf001):
    shapes = read_input(spark, sf001, "county_shapes").collect()
    archives = defaultdict(dict)
    meta = {}
    for r in sorted(shapes, key=lambda r: r.record_no):
        if r.GEOID is None:
            continue
        meta[r.archive_key] = r.modified_at
        archives[r.archive_key].setdefault(r.GEOID, r)
    by_state = defaultdict(list)
    for key in meta:
        by_state[key.split("/")[1]].append(key)
    want = set()
    for state, keys in by_state.items():
        keys.sort(key=lambda k: (meta[k], k))
        for old, new in zip(keys, keys[1:]):
            a, b = archives[old], archives[new]
            for g in set(a) | set(b):
                if g not in a:
                    want.add((new, state, g, "added", b[g].NAMELSAD))
                elif g not in b:
                    want.add((new, state, g, "removed", a[g].NAMELSAD))
                else:
                    strip = lambda v: None if v is None else v.strip()
                    if strip(a[g].INTPTLAT) != strip(b[g].INTPTLAT) or strip(a[g].INTPTLON) != strip(b[g].INTPTLON):
                        want.add((new, state, g, "moved", b[g].NAMELSAD))
                    elif a[g].NAMELSAD != b[g].NAMELSAD:
                        want.add((new, state, g, "renamed", b[g].NAMELSAD))
    got = {tuple(r) for r in reports.county_changes(spark, sf001).collect()}
    assert got == want
