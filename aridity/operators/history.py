"""County details over time, from one boundary archive to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions import read_coordinate
from aridity.operators.cleaning import archive_state
from aridity.operators.drought import padded_code
from aridity.operators.picking import ASC, pick_one

DETAILS = ("county_name", "lat", "lon")


def county_periods(shapes: DataFrame) -> DataFrame:
    """Periods in which a county's details stayed the same: geoid, archive_key, valid_from, valid_to
    and the details (county_name, lat, lon).

    Archives of a state follow each other by modification time, then key.  A period ends with the
    first archive that lacks the county or has other details; NULLs are equal.  It lasts from its first
    archive's time up to, but not including, that archive's; ``valid_to`` is NULL if no archive follows.
    """
    archives = shapes.select("archive_key", "modified_at").distinct().withColumn("state", archive_state("archive_key"))
    order = Window.partitionBy("state").orderBy("modified_at", "archive_key")
    archives = archives.withColumns({"place": F.row_number().over(order), "until": F.lead("modified_at").over(order)})
    records = pick_one(
        shapes.where("GEOID is not null").select(
            F.col("GEOID").alias("geoid"),
            "archive_key",
            "record_no",
            F.struct(
                F.col("NAMELSAD").alias("county_name"),
                read_coordinate("INTPTLAT").alias("lat"),
                read_coordinate("INTPTLON").alias("lon"),
            ).alias("details"),
        ),
        ["archive_key", "geoid"],
        [("record_no", ASC)],
    )
    county = Window.partitionBy("state", "geoid").orderBy("place")
    held = records.join(archives, "archive_key")
    goes_on = (F.col("place") == F.lag("place").over(county) + 1) & F.col("details").eqNullSafe(F.lag("details").over(county))
    held = held.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    held = held.withColumn("period", F.sum("new").over(county))
    first = F.min(F.struct("place", "archive_key", "modified_at", "details"))
    periods = held.groupBy("state", "geoid", "period").agg(first.alias("first"), F.max(F.struct("place", "until")).alias("last"))
    return periods.select(
        "geoid",
        "first.archive_key",
        F.col("first.modified_at").alias("valid_from"),
        F.col("last.until").alias("valid_to"),
        *(f"first.details.{c}" for c in DETAILS),
    )


def with_county_details(drought: DataFrame, periods: DataFrame) -> DataFrame:
    """Drought rows with the details of their county in force on the map date.

    Adds geoid, archive_key and ``registered_name``, lat and lon; all are NULL for maps older than the
    county's first archive and for unknown counties.
    """
    known = periods.withColumnRenamed("county_name", "registered_name")
    day = F.col("map_date").cast("timestamp_ntz")
    in_force = (
        (padded_code() == F.col("geoid"))
        & (day >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    return drought.join(known, in_force, "left").drop("valid_from", "valid_to")
