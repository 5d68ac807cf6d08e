"""Checks of the cleaned tables before the mart is published from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGHEST_SCORE = 500
TUESDAY = 1


def _repeats(*key: str) -> Column:
    """Rows beyond the first of each key; NULL is a value like any other."""
    return F.count("*") - F.count_distinct(F.struct(*key))


def _unmatched(rows: DataFrame, name: str, counties: DataFrame) -> DataFrame:
    """Rows, and those whose county name the county table lacks."""
    known = counties.select(F.col("county_name").alias("known")).distinct()
    per_name = rows.groupBy(F.col(name).alias("name")).agg(F.count("*").alias("rows"))
    missing = F.sum(F.when(F.col("known").isNull(), F.col("rows")))
    return per_name.join(known, F.col("name") == F.col("known"), "left").agg(F.sum("rows"), missing)


def silver_checks(drought: DataFrame, weather: DataFrame, counties: DataFrame) -> DataFrame:
    """One row per check of the silver tables: check, rows_checked, failures, and passed if there are none.

    They look for repeated keys, county names that the county table lacks, scores and weekdays that no
    drought map has, temperatures out of order, and counties without a name or a point.
    """
    found = {
        ("drought_key", "drought_range", "drought_weekday"): drought.agg(
            F.count("*"),
            _repeats("fips", "map_date"),
            F.count_if(~F.col("dsci").between(0, HIGHEST_SCORE)),
            F.count_if(F.weekday("map_date") != TUESDAY),
        ),
        ("weather_key", "weather_order"): weather.agg(
            F.count("*"), _repeats("county_name", "date"), F.count_if(F.col("temperature_min") > F.col("temperature_max"))
        ),
        ("county_key", "county_point"): counties.agg(
            F.count("*"), _repeats("county_name"), F.count_if(F.isnull("county_name") | F.isnull("lat") | F.isnull("lon"))
        ),
        ("drought_county",): _unmatched(drought, "county", counties),
        ("weather_county",): _unmatched(weather, "county_name", counties),
    }
    parts = []
    for names, totals in found.items():
        totals = totals.toDF("rows", *names)
        each = F.explode(F.array(*(F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("failures")) for n in names)))
        parts.append(totals.select(F.coalesce("rows", F.lit(0)).alias("rows_checked"), each.alias("found")))
    checks = parts[0]
    for part in parts[1:]:
        checks = checks.unionByName(part)
    failures = F.coalesce("found.failures", F.lit(0))
    return checks.select(
        "found.check", F.col("rows_checked").cast("long"), failures.cast("long").alias("failures"), (failures == 0).alias("passed")
    )
