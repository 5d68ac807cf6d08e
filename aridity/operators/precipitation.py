"""The standardised precipitation index: how unusually dry or wet the last weeks were."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from aridity.functions import nan_to_null, week_anchor
from aridity.functions.gamma import standard_scores


def weekly_precipitation(fetch: DataFrame) -> DataFrame:
    """(county_name, map_date, total): each map week's sum of the newest known value of each day."""
    known = fetch.select("county_name", F.to_date("time").alias("date"), "fetched_at", nan_to_null("prcp").alias("prcp"))
    daily = (
        known.where("prcp is not null")
        .groupBy("county_name", "date")
        .agg(F.max(F.struct("fetched_at", "prcp")).alias("newest"))
    )
    return daily.groupBy("county_name", week_anchor("date").alias("map_date")).agg(F.sum("newest.prcp").alias("total"))


@F.pandas_udf(ArrayType(DoubleType()))
def _scores(samples: pd.Series) -> pd.Series:
    return pd.Series([standard_scores([None if v is None or v != v else float(v) for v in s]) for s in samples])


def precipitation_index(weekly: DataFrame, spans: Sequence[int] = (4, 12)) -> DataFrame:
    """Standardised precipitation index of each county and map week, one column ``spi_N`` for each span of N weeks.

    ``weekly`` has the columns of ``weekly_precipitation``.  The total of the N weeks up to a map is compared with the totals
    of the same county and week of the year in all years: a gamma distribution is fitted to those above
    zero, and the total's probability becomes a standard-normal score.  Below -2 is extremely dry.  The score
    is NULL where one of the N weeks has no value, and where fewer than two different totals are above zero.
    A sample holds one total for each year, so it stays small however many rows there are.
    """
    day = F.unix_date("map_date")
    totals = weekly.select("county_name", "map_date", F.weekofyear("map_date").alias("week"), *(
        F.when(F.count("total").over(w) == n, F.round(F.sum("total").over(w), 6)).alias(f"total_{n}")
        for n in spans
        for w in [Window.partitionBy("county_name").orderBy(day).rangeBetween(-7 * (n - 1), 0)]
    ))
    samples = totals.groupBy("county_name", "week").agg(
        F.collect_list(F.struct("map_date", *(f"total_{n}" for n in spans))).alias("years")
    )
    scored = samples.select(
        "county_name", F.col("years.map_date").alias("map_date"), *(_scores(f"years.total_{n}").alias(f"spi_{n}") for n in spans)
    )
    rows = F.explode(F.arrays_zip("map_date", *(f"spi_{n}" for n in spans))).alias("row")
    return scored.select("county_name", rows).select("county_name", "row.*")
