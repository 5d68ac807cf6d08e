"""Station temperatures that don't fit those of the stations around."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridity.functions import nan_to_null
from aridity.operators.picking import top_k_per_group
from aridity.operators.stations import DISTANCE_DECIMALS, located_stations, station_candidates


def station_neighbours(stations: DataFrame, radius_km: float = 100.0, k: int = 5) -> DataFrame:
    """(station_id, neighbour_id): up to ``k`` nearest other stations of each one within the radius."""
    places = located_stations(stations).select(F.col("station_id").alias("of"), F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"))
    near = station_candidates(places, stations, radius_km).where((F.col("distance_km") <= radius_km) & (F.col("of") != F.col("station_id")))
    order = [F.round("distance_km", DISTANCE_DECIMALS), F.col("station_id")]
    ranked = top_k_per_group(near, ["of"], order, k, salt_column="station_id")
    return ranked.select(F.col("of").alias("station_id"), F.col("station_id").alias("neighbour_id"))


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """(station_id, date, tavg): the newest known mean temperature of each station and day."""
    known = readings.select("station_id", F.to_date("time").alias("date"), "received_at", nan_to_null("tavg").alias("tavg"))
    newest = known.where("tavg is not null").groupBy("station_id", "date").agg(F.max(F.struct("received_at", "tavg")).alias("n"))
    return newest.select("station_id", "date", "n.tavg")


def _middle(values: Column) -> Column:
    """The median of a short array."""
    ordered, size = F.sort_array(values), F.size(values)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2


def suspect_readings(
    readings: DataFrame, stations: DataFrame, radius_km: float = 100.0, limit: float = 10.0, neighbours: int = 5, least: int = 3
) -> DataFrame:
    """Temperatures more than ``limit`` degrees from what the neighbouring stations suggest.

    A temperature is tested if at least ``least`` of the station's nearest ``neighbours`` have one that day.  It is compared
    with the median of theirs, plus the station's usual difference from it (a mountain is always colder).
    Returns (station_id, date, tavg, neighbour_median, departure).
    """
    daily = daily_temperatures(readings)
    around = station_neighbours(stations, radius_km, neighbours)
    theirs = daily.select(F.col("station_id").alias("neighbour_id"), "date", F.col("tavg").alias("their_tavg"))
    medians = (
        around.join(theirs, "neighbour_id")
        .groupBy("station_id", "date")
        .agg(F.collect_list("their_tavg").alias("near"))
        .where(F.size("near") >= least)
        .select("station_id", "date", _middle(F.col("near")).alias("neighbour_median"))
    )
    tested = daily.join(medians, ["station_id", "date"]).withColumn("apart", F.col("tavg") - F.col("neighbour_median"))
    usual = tested.groupBy("station_id").agg(F.median("apart").alias("usual"))
    departure = (F.col("apart") - F.col("usual")).alias("departure")
    judged = tested.join(usual, "station_id").select("station_id", "date", "tavg", "neighbour_median", departure)
    return judged.where(F.abs(F.round("departure", 6)) > limit)
