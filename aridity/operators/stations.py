"""County-to-station matching and station-based county weather.

Matching never pairs every county with every station.  Stations are placed
in a latitude/longitude grid whose cells are at least as wide as the search
radius; each county probes only the cells its search cap can reach (three
latitude bands, and in each the longitude cells spanned by the cap, wrapping
at the antimeridian and widening toward the poles).  The probe is an
equi-join on the cell, followed by an exact great-circle filter, so the
result equals a brute-force search.

Counties are reduced to distinct (name, point) rows with a copy count before
matching and expanded back at the end: a repeated county record gives
repeated output rows without repeating the work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions import haversine_km, to_imperial
from aridity.functions.numeric import EARTH_RADIUS_KM
from aridity.operators.picking import dealt_by_key, top_k_per_group
from aridity.operators.readings import latest_readings
from aridity.schemas import MEASURES, WEATHER_RENAMES
from aridity.session import checkpoint_root

KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
COUNTY_POINT = ("county_name", "lat", "lon")
# Distances are compared after rounding to this many decimals, so that ties
# are broken by station id the same way on every engine.
DISTANCE_DECIMALS = 6
# Width of the regions whose county days are averaged together.
REGION_DEGREES = 5.0
_SLACK = 1e-6


def distinct_points(counties: DataFrame) -> DataFrame:
    """Distinct county (name, lat, lon) rows with the number of records of each."""
    return counties.groupBy(*COUNTY_POINT).agg(F.count(F.lit(1)).alias("_copies"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row by its ``_copies`` count and drop the count."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop(
        "_copy", "_copies"
    )


def _join_points(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on county-point keys with NULL-safe equality (a county name may be NULL)."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out if how in ("left_anti", "left_semi") else out.drop(*[f"_r_{k}" for k in keys])


def located_stations(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")
    )


class _Grid:
    def __init__(self, radius_km: float):
        self.cell = max(radius_km / KM_PER_DEGREE, 1e-6) * (1 + 1e-9)
        self.n_cols = max(1, int(math.floor(360.0 / self.cell)))
        self.col_width = 360.0 / self.n_cols
        self.ang = min(radius_km / EARTH_RADIUS_KM, math.pi)

    def band(self, lat: Column) -> Column:
        return F.floor((lat + F.lit(90.0)) / F.lit(self.cell))

    def col(self, lon: Column) -> Column:
        return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(self.col_width)), F.lit(self.n_cols))

    def probe_cols(self, lat: Column, lon: Column) -> Column:
        """Longitude cells a search cap around (lat, lon) can reach."""
        all_cols = F.sequence(F.lit(0), F.lit(self.n_cols - 1).cast("long"))
        phi = F.radians(lat)
        polar = F.abs(phi) + F.lit(self.ang) >= F.lit(math.pi / 2 - 1e-9)
        dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(self.ang)) / F.cos(phi)))) + F.lit(1e-7)
        lo = F.floor((lon - dlon + F.lit(180.0)) / F.lit(self.col_width))
        hi = F.floor((lon + dlon + F.lit(180.0)) / F.lit(self.col_width))
        span = F.sequence(lo, hi)
        wrapped = F.array_distinct(F.transform(span, lambda c: F.pmod(c, F.lit(self.n_cols))))
        wide = polar | (hi - lo + 1 >= F.lit(self.n_cols)) | (dlon >= F.lit(180.0))
        return F.when(wide, all_cols).otherwise(wrapped)


def station_candidates(points: DataFrame, stations: DataFrame, radius_km: float) -> DataFrame:
    """Every (county point, located station) pair within ``radius_km``, with the distance.

    ``points`` needs lat and lon (rows without them never match); ``stations``
    is a weather_stations-shaped table.  The station side is one row per
    station; whether it is broadcast is left to adaptive execution, which
    decides on its measured size.
    """
    g = _Grid(radius_km)
    st = located_stations(stations).withColumns({"_band": g.band(F.col("s_lat")), "_col": g.col(F.col("s_lon"))})
    probes = (
        points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .withColumn("_band", F.explode(F.sequence(g.band(F.col("lat")) - 1, g.band(F.col("lat")) + 1)))
        .withColumn("_col", F.explode(g.probe_cols(F.col("lat"), F.col("lon"))))
    )
    pairs = probes.join(st, ["_band", "_col"], "inner").drop("_band", "_col")
    d = haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
    return pairs.withColumn("distance_km", d).where(F.col("distance_km") <= F.lit(radius_km + _SLACK)).drop(
        "s_lat", "s_lon"
    )


def _nearest_of(cands: DataFrame, keys: Sequence[str], radius_km: float) -> DataFrame:
    best = F.min(
        F.struct(F.round("distance_km", DISTANCE_DECIMALS).alias("r"), "station_id", "distance_km")
    ).alias("_best")
    g = cands.groupBy(*keys).agg(best)
    return g.select(
        *keys, F.col("_best.station_id").alias("station_id"), F.col("_best.distance_km").alias("distance_km")
    ).where(F.col("distance_km") <= F.lit(radius_km))


def nearest_station(counties: DataFrame, stations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Each county record's nearest located station within ``radius_km``.

    Nearest compares distances rounded to 6 decimals, ties to the lowest
    station id; the choice qualifies when its distance is within the radius.
    Counties without one give no row.
    """
    pts = distinct_points(counties)
    cands = station_candidates(pts, stations, radius_km)
    nearest = _nearest_of(cands, [*COUNTY_POINT, "_copies"], radius_km)
    return expand_copies(nearest).select(*COUNTY_POINT, "station_id", "distance_km")


def nearest_k_stations(
    counties: DataFrame, stations: DataFrame, radius_km: float = 50.0, k: int = 3
) -> DataFrame:
    """Up to ``k`` nearest stations within the radius per county record, ranked from 1."""
    pts = distinct_points(counties)
    cands = station_candidates(pts, stations, radius_km).where(F.col("distance_km") <= F.lit(radius_km))
    ranked = top_k_per_group(
        cands.withColumn("_r6", F.round("distance_km", DISTANCE_DECIMALS)),
        [*COUNTY_POINT, "_copies"],
        [F.col("_r6").asc(), F.col("station_id").asc()],
        k,
        salt_column="station_id",
    )
    return expand_copies(ranked).select(
        *COUNTY_POINT, F.col("rank").cast("int"), "station_id", "distance_km"
    )


def _radius_rounds(
    pts: DataFrame, stations: DataFrame, radii: Sequence[float]
) -> tuple[DataFrame | None, DataFrame]:
    """Match points round by round with growing radii; returns (matched, unmatched).

    Each round handles only the points still unmatched, which are
    checkpointed between rounds so the plan does not grow with the rounds.
    """
    keys = [*COUNTY_POINT, "_copies"]
    remaining = pts
    matched: DataFrame | None = None
    for radius in radii:
        cands = station_candidates(remaining, stations, radius)
        found = _nearest_of(cands, keys, radius).withColumn("radius_km", F.lit(radius))
        found = found.checkpoint(eager=True)
        matched = found if matched is None else matched.unionByName(found)
        remaining = _join_points(remaining, found.select(*keys), keys, "left_anti").checkpoint(eager=True)
        if remaining.isEmpty():
            break
    return matched, remaining


def radius_fallback_station(
    counties: DataFrame, stations: DataFrame, radii: Sequence[int] = (50, 100, 200, 400)
) -> DataFrame:
    """Give each county record a station, widening the radius in rounds until one qualifies."""
    pts = distinct_points(counties).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    matched, _ = _radius_rounds(pts, stations, [float(r) for r in radii])
    return expand_copies(matched).select(
        *COUNTY_POINT, "station_id", "distance_km", F.col("radius_km").cast("int").alias("radius_km")
    )


def station_coverage(counties: DataFrame, stations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """County records with no located station within the radius, and the distance to
    the nearest station at any range (NULL when no station has coordinates or the
    county has no point).

    The nearest station beyond the radius is found by doubling the radius in
    rounds up to half the circumference, again without pairing all rows.
    """
    pts = distinct_points(counties)
    keys = [*COUNTY_POINT, "_copies"]
    covered = _nearest_of(station_candidates(pts, stations, radius_km), keys, radius_km)
    uncovered = _join_points(pts, covered.select(*keys), keys, "left_anti")
    uncovered = uncovered.checkpoint(eager=True)
    radii = []
    r = radius_km * 2
    while r < HALF_CIRCUMFERENCE_KM:
        radii.append(r)
        r *= 2
    radii.append(HALF_CIRCUMFERENCE_KM + 1.0)
    located = uncovered.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    matched, _ = _radius_rounds(located, stations, radii) if not located.isEmpty() else (None, None)
    if matched is None:
        out = uncovered.withColumn("nearest_km", F.lit(None).cast("double"))
    else:
        near = matched.select(*keys, F.col("distance_km").alias("nearest_km"))
        out = _join_points(uncovered, near, keys, "left")
    return expand_copies(out).select(*COUNTY_POINT, "nearest_km")


def _day_bounds(readings: DataFrame, lo: date | None, hi: date | None) -> DataFrame:
    """Readings whose day lies in [lo, hi]; the bound is on the raw timestamp so it
    reaches the Parquet scan as a pushed filter."""
    t = F.col("time")
    if lo is not None:
        readings = readings.where(t >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        readings = readings.where(t < F.lit(hi + timedelta(days=1)).cast("timestamp_ntz"))
    return readings


def point_weather(
    counties: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    lo: date | None,
    hi: date | None,
    radius_km: float = 50.0,
) -> DataFrame:
    """Daily readings of each county's nearest station over [lo, hi], as delivered."""
    pts = distinct_points(counties)
    keys = [*COUNTY_POINT, "_copies"]
    matches = _nearest_of(station_candidates(pts, stations, radius_km), keys, radius_km)
    rows = _day_bounds(readings, lo, hi)
    j = matches.select("county_name", "_copies", "station_id").join(rows, "station_id", "inner")
    return expand_copies(j).select(
        "county_name", "station_id", "time", *MEASURES, "received_at"
    )


def _kept(matches: DataFrame) -> DataFrame:
    """Matches of counties and stations, computed once: they both choose the readings and join them."""
    checkpoint_root(matches.sparkSession)
    return matches.checkpoint(eager=True)


def county_station_matches(counties: DataFrame, stations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Each distinct county point's nearest station within the radius, with its record count
    (``county_name``, ``_copies``, ``station_id``)."""
    pts = distinct_points(counties)
    keys = [*COUNTY_POINT, "_copies"]
    matches = _nearest_of(station_candidates(pts, stations, radius_km), keys, radius_km)
    return _kept(matches.select("county_name", "_copies", "station_id"))


def readings_of(matches: DataFrame, readings: DataFrame) -> DataFrame:
    """The readings of the stations in ``matches``.

    The station ids, one number each, go to the readings: a shuffle by station would put all
    readings of a hub station into one task.
    """
    return readings.join(F.broadcast(matches.select("station_id").distinct()), "station_id", "left_semi")


def _daily_of(matches: DataFrame, readings: DataFrame, lo: date | None, hi: date | None) -> DataFrame:
    """The newest reading of each day in [lo, hi] of the stations in ``matches``; others
    are left out before the readings are shuffled."""
    return latest_readings(readings_of(matches, _day_bounds(readings, lo, hi)))


def weather_from_matches(
    matches: DataFrame, readings: DataFrame, lo: date | None, hi: date | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Per matched county record and day in [lo, hi], the station's newest reading in
    imperial units, shaped as the per-point weather lookup (time, measures, county_name).

    Readings are reduced to one row per station and day before the join, so
    a station delivered many times over joins once per day.  ``keep`` adds columns of
    the matches.
    """
    daily = _daily_of(matches, readings, lo, hi)
    j = matches.join(daily, "station_id", "inner")
    out = to_imperial(j).select(
        F.col("date").cast("timestamp_ntz").alias("time"), *MEASURES, "county_name", *keep, "_copies"
    )
    return expand_copies(out)


def station_weather_imperial(
    counties: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    lo: date | None,
    hi: date | None,
    radius_km: float = 50.0,
) -> DataFrame:
    """Per county record and day in [lo, hi], its nearest station's newest reading in
    imperial units, shaped as the per-point weather lookup (time, measures, county_name)."""
    return weather_from_matches(county_station_matches(counties, stations, radius_km), readings, lo, hi)


def interpolated_point_weather(
    counties: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    lo: date | None,
    hi: date | None,
    radius_km: float = 50.0,
    min_distance_km: float = 0.1,
) -> DataFrame:
    """County daily weather as the inverse-distance-squared weighted mean of the
    newest readings of all stations within the radius (metric units).

    A station's day is shuffled once for each region with counties in range, along with the
    list of them, and not once for each county.  A region's month is averaged in one task.
    """
    pts = distinct_points(counties)
    cands = station_candidates(pts, stations, radius_km).where(F.col("distance_km") <= F.lit(radius_km))
    cands = _kept(cands.withColumn("_w", F.lit(1.0) / F.pow(F.greatest("distance_km", F.lit(min_distance_km)), 2)))
    daily = _daily_of(cands, readings, lo, hi)
    measures = [m for m in MEASURES if m != "wdir"]
    region = F.struct(*(F.floor(F.col(c) / REGION_DEGREES).alias(c) for c in ("lat", "lon"))).alias("_region")
    in_range = F.collect_list(F.struct(*COUNTY_POINT, "_copies", "_w")).alias("_counties")
    served = cands.groupBy("station_id", region).agg(in_range)
    days = served.join(daily.withColumn("_month", F.trunc("date", "month")), "station_id")
    days = dealt_by_key(days.select("_region", "_month", "date", *measures, "_counties"), "_region", "_month")
    j = days.select("_region", "_month", "date", *measures, F.inline("_counties"))
    aggs = []
    for m in measures:
        ok = F.col(m).isNotNull() & ~F.isnan(F.col(m))
        aggs.append((F.sum(F.when(ok, F.col("_w") * F.col(m))) / F.sum(F.when(ok, F.col("_w")))).alias(m))
    g = j.groupBy("_region", "_month", *COUNTY_POINT, "_copies", "date").agg(
        *aggs, F.count(F.lit(1)).cast("int").alias("stations_used")
    )
    return expand_copies(g).select("county_name", "date", *measures, "stations_used")


def station_weather_gapfill(
    counties: DataFrame, stations: DataFrame, readings: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Per county record and day, the newest reading of the nearest station that reported.

    All stations within the radius are ranked by distance.  A day that the nearest one
    didn't report is taken from the next that did, whole: a single missing measure is
    not filled.  Rows of rank 1 are those of ``station_weather_imperial``.
    """
    keys = [*COUNTY_POINT, "_copies"]
    near = station_candidates(distinct_points(counties), stations, radius_km)
    order = Window.partitionBy(*keys).orderBy(F.round("distance_km", DISTANCE_DECIMALS), "station_id")
    ranked = _kept(near.where(F.col("distance_km") <= F.lit(radius_km)).withColumn("rank", F.row_number().over(order)))
    days = ranked.join(_daily_of(ranked, readings, None, None), "station_id")
    best = days.groupBy(*keys, "date").agg(F.min(F.struct("rank", "station_id", *MEASURES)).alias("best"))
    found = to_imperial(best.select("county_name", "_copies", "date", "best.*"))
    time = F.col("date").cast("timestamp_ntz").alias("time")
    return expand_copies(found.select(time, *MEASURES, "county_name", "station_id", "rank", "_copies"))


def weather_source_disagreement(lookups: DataFrame, station_weather: DataFrame) -> DataFrame:
    """Per county name and day, each measure of the per-point lookup minus the station's.

    Both sides are weather-table rows, the station's with ``station_id``.  Differences
    are rounded to 6 decimals and NULL where a side has no value; wind directions differ
    by the smaller angle between them.  Days of one side only give no row.
    """
    pairs = lookups.alias("l").join(station_weather.alias("s"), ["county_name", "date"])

    def difference(measure: str) -> Column:
        apart = F.col(f"l.{measure}") - F.col(f"s.{measure}")
        if measure == "wind_direction":
            turn = F.abs(apart) % 360
            apart = F.least(turn, 360 - turn)
        return F.round(apart, 6).alias(f"{measure}_diff")

    return pairs.select("county_name", "date", "s.station_id", *map(difference, WEATHER_RENAMES.values()))
