"""Precipitation index, similar droughts, suspect readings and late repairs, against plain versions and laws."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from aridity.functions.gamma import fit_gamma, gamma_tails, standard_scores
from aridity.jobs import gold
from aridity.jobs.common import read_input
from aridity.operators.analogs import drought_analogs
from aridity.operators.precipitation import precipitation_index
from aridity.operators.suspects import suspect_readings
from aridity.schemas import  columns
from aridity.sinks.tables import read_table
from tests.compare import mismatches


def likelihood(values, shape):
    scale = np.mean(values) / shape
    return sum((shape - 1) * math.log(v) - v / scale for v in values) - len(values) * (math.lgamma(shape) + shape * math.log(scale))


def plain_lower_tail(shape, mean, value):
    """The gamma density, summed up in small steps of the logarithm."""
    scale = mean / shape
    logs = np.linspace(math.log(value) - 60 / min(shape, 1), math.log(value), 400_001)
    density = np.exp(shape * (logs - math.log(scale)) - np.exp(logs) / scale - math.lgamma(shape))
    return float(np.sum((density[1:] + density[:-1]) / 2) * (logs[1] - logs[0]))


@pytest.mark.parametrize("shape", [0.3, 1.0, 4.5, 60.0])
def test_gamma_fit_and_tails(shape):
    r = random.Random(int(shape * 10))
    values = [r.gammavariate(shape, 20) for _ in range(30)]
    fitted, mean = fit_gamma(values)
    best = likelihood(values, fitted)
    assert all(best >= likelihood(values, fitted * f) for f in (0.5, 0.99, 0.9999, 1.0001, 1.01, 2))
    for v in values:
        less, more = gamma_tails(fitted, mean, v)
        assert less + more == pytest.approx(1) and less == pytest.approx(plain_lower_tail(fitted, mean, v), abs=1e-6)


def test_gamma_tails_of_large_shapes_continue_those_of_small_ones():
    for z in (-5, -1, 0, 0.5, 4):
        below, above = (gamma_tails(k, 1.0, 1 + z / 100) for k in (9_999.999, 10_000.001))
        assert below == pytest.approx(above, rel=1e-4, abs=1e-12)


def test_scores_of_odd_samples():
    assert standard_scores([]) == [] and standard_scores([None, 0.0, 5.0, 5.0]) == [None] * 4
    assert standard_scores([math.inf, 1.0, 2.0]) == [None] * 3
    found = standard_scores([0.0, 1.0, 2.0, None, 0.0])
    assert found[0] == found[4] == pytest.approx(NormalDist().inv_cdf(0.5)) and found[3] is None and found[1] < found[2]
    close = standard_scores([100.0, 100.000001])
    assert close == pytest.approx([-1, 1], abs=1e-3)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_precipitation_index(spark, tables, request):
    folder = request.getfixturevalue(tables)
    days = {}
    for r in read_input(spark, folder, "county_weather_fetch").select("county_name", "time", "fetched_at", "prcp").collect():
        if r.prcp is not None and r.prcp == r.prcp:
            key = r.county_name, r.time.date()
            days[key] = max(days.get(key, (dt.datetime.min, 0.0)), (r.fetched_at, r.prcp))
    weeks, samples = defaultdict(float), defaultdict(dict)
    for (county, day), (_, value) in days.items():
        weeks[county, day - dt.timedelta((day.weekday() - 1) % 7)] += value
    for county, week in weeks:
        for n in (4, 12):
            parts = [weeks.get((county, week - dt.timedelta(7 * i))) for i in range(n)]
            total = None if None in parts else round(sum(parts), 6)
            samples[county, n, week.isocalendar().week][week] = total
    expected = defaultdict(dict)
    for (county, n, _), totals in samples.items():
        for week, score in zip(totals, standard_scores(list(totals.values()))):
            expected[county, week][n] = score
    rows = gold.precipitation_index(spark, folder).collect()
    assert mismatches(rows, [(*k, v[4], v[12]) for k, v in expected.items()], rel=1e-6) == []
    assert sum(r.spi_12 is not None for r in rows) > len(rows) / 2


def test_precipitation_index_without_rows(spark):
    empty = spark.createDataFrame([], "county_name string, map_date date, total double")
    assert precipitation_index(empty).collect() == []


def scores_of(spark, series):
    """Drought records made up for the test: (fips, first map date, scores)."""
    rows = [
        ("C", "S", fips, str(score), str(first + dt.timedelta(7 * i)), "a", "b", "1", "f", dt.datetime(2024, 1, 1))
        for fips, first, scores in series
        for i, score in enumerate(scores)
        if score is not None
    ]
    names = "county, state, fips, dsci, mapDate, validStart, validEnd, statisticFormatID, file_key".replace(",", " string,")
    return spark.createDataFrame(rows, names + " string, landed_at timestamp_ntz")


def test_drought_analogs(spark):
    first = dt.date(2020, 1, 7)
    rise = [10 * i for i in range(12)]
    series = [
        ("06001", first, [0] * 12 + rise),
        ("06003", first, rise + [300, 300, 300, 310] + [0] * 8),
        ("06005", first, [5] * 11),
        ("07001", first, rise),
        ("6007", first, [7] + [None] * 10 + [7] + [9] * 12),
    ]
    found = {(r.fips, r["rank"]): r[2:] for r in drought_analogs(scores_of(spark, series)).collect()}
    assert found["06001", 1] == ("06003", first + dt.timedelta(77), 0.0, 200)
    assert found["06007", 1] == ("06007", first + dt.timedelta(77), 2.0, 2)
    assert {f for f, _ in found} == {"06001", "06003", "06007"}


def test_suspect_readings_allow_for_height(spark):
    """Five made-up stations, one always 15 degrees colder; a single reading is off."""
    stations = spark.createDataFrame(
        [(i, 40 + i / 100, -100.0) for i in range(5)] + [(9, None, None)], "station_id long, lat double, lon double"
    )
    days = [dt.datetime(2024, 5, 1) + dt.timedelta(d) for d in range(7)]
    rows = [(i, d, d + dt.timedelta(1), 20.0 - 15 * (i == 0)) for i in (0, 1, 2, 3, 4, 9) for d in days]
    rows += [(2, days[3], days[3] + dt.timedelta(2), 35.0), (3, days[5], days[5] + dt.timedelta(2), float("nan"))]
    readings = spark.createDataFrame(rows, "station_id long, time timestamp_ntz, received_at timestamp_ntz, tavg double")
    found = suspect_readings(readings, stations).collect()
    assert [(r.station_id, r.date, r.tavg, r.neighbour_median, r.departure) for r in found] == [(2, days[3].date(), 35.0, 20.0, 15.0)]
