"""Past droughts that resemble the present one, and how they went on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions import week_anchor
from aridity.operators.drought import scores_by_county_code
from aridity.operators.picking import top_k_per_group

FIRST_TUESDAY = 5  # 6 January 1970, counted in days; weeks are counted from it
OFFERS = "array<struct<fips string, ending int, apart long, change_after int>>"


def weekly_series(scores: DataFrame) -> DataFrame:
    """(fips, first, scores): each county's scores of all weeks from its first on.

    ``scores`` are (fips, map_date, dsci), one a map.  Only Tuesdays count.  A week without a score takes the last
    one before it.  ``first`` is the number of the first week.
    """
    tuesdays = scores.where(F.col("map_date") == week_anchor("map_date"))
    week = ((F.unix_date("map_date") - FIRST_TUESDAY) / 7).cast("int").alias("week")
    until = F.lead("week").over(Window.partitionBy("fips").orderBy("week"))
    held = tuesdays.select("fips", week, "dsci").withColumn("weeks", F.coalesce(until - F.col("week"), F.lit(1)))
    runs = held.select("fips", F.struct("week", F.array_repeat("dsci", F.col("weeks")).alias("scores")).alias("run"))
    ordered = runs.groupBy("fips").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    return ordered.select("fips", F.col("runs")[0]["week"].alias("first"), F.flatten("runs.scores").alias("scores"))


def nearest_stretch(first: int, scores: np.ndarray, begin: int, latest: np.ndarray, ahead: int) -> tuple | None:
    """The stretch of ``scores`` closest to ``latest`` that ends before week ``begin``, or None without one.

    Returns its last week, the sum of the differences, and how the score had changed ``ahead`` weeks on (None if
    the scores end sooner).  Of equally close stretches, the last counts.
    """
    length = len(latest)
    starts = min(len(scores), begin - first) - length + 1
    if starts <= 0:
        return None
    apart = np.zeros(starts, np.int64)
    for k, score in enumerate(latest):
        apart += np.abs(scores[k : k + starts] - score)
    end = starts - 1 - int(np.argmin(apart[::-1])) + length - 1
    change = int(scores[end + ahead] - scores[end]) if end + ahead < len(scores) else None
    return first + end, int(apart[end - length + 1]), change


def drought_analogs(raw: DataFrame, weeks: int = 12, ahead: int = 4, nearest: int = 5) -> DataFrame:
    """For the latest ``weeks`` scores of each county, the most similar earlier stretches in its state.

    Each county of the state, itself included, offers its nearest stretch; the ``nearest`` best offers are
    returned as (fips, rank, analog_fips, analog_end, distance, change_after), where ``distance`` is the mean
    difference of the scores and ``change_after`` what the score did in the ``ahead`` weeks that followed.
    The latest stretches are compared with every series of the state in blocks of counties whose
    codes share all but the last two digits.
    """
    series = weekly_series(scores_by_county_code(raw)).where(F.size("scores") >= weeks)
    state = F.expr("left(fips, length(fips) - 3)").alias("state")
    begin = (F.col("first") + F.size("scores") - weeks).alias("begin")
    asked = series.select(state, "fips", begin, F.slice("scores", -weeks, weeks).alias("latest"))
    blocks = asked.groupBy("state", F.expr("left(fips, length(fips) - 2)").alias("block")).agg(
        F.collect_list("fips").alias("asking"), F.collect_list("begin").alias("begins"), F.collect_list("latest").alias("latests")
    )

    @F.pandas_udf(OFFERS)
    def offers(first: pd.Series, scores: pd.Series, asking: pd.Series, begins: pd.Series, latests: pd.Series) -> pd.Series:
        made = []
        for start, values, *questions in zip(first, scores, asking, begins, latests):
            values = np.asarray(values, np.int64)
            row = []
            for fips, begun, latest in zip(*questions):
                found = nearest_stretch(int(start), values, int(begun), np.asarray(latest, np.int64), ahead)
                if found:
                    row.append(dict(zip(("fips", "ending", "apart", "change_after"), (fips, *found))))
            made.append(row)
        return pd.Series(made)

    offered = series.select(state, F.col("fips").alias("analog_fips"), "first", "scores").join(blocks, "state")
    offered = offered.select("analog_fips", F.explode(offers("first", "scores", "asking", "begins", "latests")).alias("o"))
    best = top_k_per_group(
        offered.select("analog_fips", "o.*"), ["fips"], [F.col("apart"), F.col("analog_fips")], nearest, salt_column="analog_fips"
    )
    return best.select(
        "fips",
        F.col("rank").cast("int").alias("rank"),
        "analog_fips",
        F.date_from_unix_date(F.col("ending") * 7 + FIRST_TUESDAY).alias("analog_end"),
        (F.col("apart") / weeks).alias("distance"),
        "change_after",
    )
