"""Silver-layer cleaning of the three raw feeds.

* drought feed records  -> typed county drought rows (``drought_silver``)
* boundary attributes   -> county names with interior points (``county_silver``)
* per-county daily fetch -> the weather table (``weather_silver``)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridity.functions import (
    cast_code,
    cast_index,
    coerce_numeric,
    nan_to_null,
    coordinate_ok,
    parse_map_date,
    read_coordinate,
    partition_year,
    week_anchor,
)
from aridity.operators.transforms import drop_incomplete
from aridity.schemas import DROUGHT, WEATHER, WEATHER_RENAMES, SchemaMismatch, columns

# Fields of a drought feed record; a NULL in any of them drops the record,
# even in fields the silver table does not keep.
DROUGHT_FEED_FIELDS = ("mapDate", "fips", "county", "state", "validStart", "validEnd", "statisticFormatID")
# The subset a landed JSON payload carries.
PAYLOAD_FEED_FIELDS = ("mapDate", "fips", "county", "state", "dsci", "statisticFormatID")


def type_drought(raw: DataFrame) -> DataFrame:
    """Add the typed drought columns next to the raw ones (nothing dropped yet)."""
    return raw.withColumns(
        {
            "map_date": parse_map_date("mapDate"),
            "dsci_value": cast_index("dsci"),
            "fips_code": cast_code("fips"),
        }
    ).withColumn("year", partition_year("map_date"))


def drought_silver(
    raw: DataFrame,
    feed_fields: Sequence[str] = DROUGHT_FEED_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean raw drought feed records into typed county drought rows.

    The date must start with a real YYYY-MM-DD; the score is read as a decimal
    number and truncated; the code is kept as delivered.  A record is dropped
    when the date, the score or any feed field is NULL.  One output row per
    surviving record: repeats and revisions stay.  ``keep`` carries extra raw
    columns (such as the landing key) through.
    """
    typed = type_drought(raw)
    kept = drop_incomplete(typed, ["map_date", "dsci_value", *feed_fields])
    return kept.select(
        "county",
        "state",
        F.col("fips_code").alias("fips"),
        F.col("dsci_value").alias("dsci"),
        "map_date",
        "year",
        *keep,
    )


def drought_drop_reason(feed_fields: Sequence[str] = DROUGHT_FEED_FIELDS) -> Column:
    """Why ``drought_silver`` drops a typed record: the first reason that applies, else NULL."""
    others = [f for f in feed_fields if f != "mapDate"]
    missing = F.lit(False)
    for f in others:
        missing = missing | F.col(f).isNull()
    return (
        F.when(F.col("map_date").isNull(), F.lit("map_date"))
        .when(F.col("dsci_value").isNull(), F.lit("dsci"))
        .when(missing, F.lit("missing_field"))
    )


def drought_quarantine(raw: DataFrame, feed_fields: Sequence[str] = DROUGHT_FEED_FIELDS) -> DataFrame:
    """The records ``drought_silver`` drops, each with its reason, repeats included."""
    typed = type_drought(raw).withColumn("reason", drought_drop_reason(feed_fields))
    return typed.where(F.col("reason").isNotNull()).select(
        "file_key", "mapDate", "fips", "county", "state", "dsci", "reason"
    )


def archive_state(key: str | Column) -> Column:
    """State code of a landing key: its second '/'-separated segment."""
    k = F.col(key) if isinstance(key, str) else key
    return F.try_element_at(F.split(k, "/"), F.lit(2))


def newest_archives(shapes: DataFrame) -> DataFrame:
    """The newest archive of each state (greatest modified_at, then greatest key)."""
    per_archive = shapes.select("archive_key", "modified_at").distinct()
    return (
        per_archive.groupBy(archive_state("archive_key").alias("state"))
        .agg(F.max(F.struct("modified_at", "archive_key")).alias("newest"))
        .select(F.col("newest.archive_key").alias("archive_key"))
    )


class BadCoordinate(ValueError):
    """A kept boundary record holds coordinate text that is not a number."""


def require_numeric_coordinates(records: DataFrame, lat: str | Column, lon: str | Column) -> None:
    """Fail when any record's coordinate text is not a number (NULL is allowed).

    A separate check, run before the rows are used: an expression that raises
    inside the projection could be evaluated on rows a later filter pushed
    below the archive choice, and fail on superseded archives.
    """
    bad = records.where(~coordinate_ok(lat) | ~coordinate_ok(lon)).limit(1).collect()
    if bad:
        raise BadCoordinate(f"coordinate is not a number in {bad[0].asDict()}")


def county_silver(shapes: DataFrame, strict: bool = True) -> DataFrame:
    """County names and interior points from the newest boundary archive of each state.

    Older archives are ignored entirely; records repeated inside the kept
    archive stay.  A non-numeric coordinate in a kept record fails the job
    (``BadCoordinate``), before any row is returned.
    """
    kept = shapes.join(newest_archives(shapes), "archive_key", "left_semi")
    if strict:
        require_numeric_coordinates(kept.select("INTPTLAT", "INTPTLON"), "INTPTLAT", "INTPTLON")
    return kept.select(
        F.col("NAMELSAD").alias("county_name"),
        read_coordinate("INTPTLAT").alias("lat"),
        read_coordinate("INTPTLON").alias("lon"),
    )


def weather_silver(fetch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type per-county daily weather into the weather table shape.

    Measures are renamed and widened to DOUBLE, NaN becomes NULL, each day is
    tagged with its Tuesday-anchored map week, and ``year`` is the year of the
    day (not of the week).  One output row per input row.  ``keep`` carries
    extra input columns (such as the fetch time) through.  A feed that lacks a
    measure, or has a column that nothing here knows, raises ``SchemaMismatch``.
    """
    typed = coerce_numeric(fetch.withColumn("date", F.to_date(F.col(fetch.columns[0]))))
    expected = {fetch.columns[0], *WEATHER_RENAMES, "county_name", "fetched_at", *keep}
    missing = [m for m in WEATHER_RENAMES if m not in fetch.columns]
    extra = [c for c in fetch.columns if c not in expected]
    if missing or extra:
        raise SchemaMismatch(f"missing columns {missing}, unexpected columns {extra}")
    out = typed.select(
        "date",
        *[nan_to_null(m).alias(WEATHER_RENAMES[m]) for m in WEATHER_RENAMES],
        "county_name",
        week_anchor("date").alias("map_date"),
        partition_year("date").alias("year"),
        *keep,
    )
    return out.select(*columns(WEATHER), *keep)


def drought_columns() -> list[str]:
    return columns(DROUGHT)
