"""Weather operators: keyed daily weather, weekly and monthly roll-ups, gaps,
duplicates, anomalies, rolling sums and dry spells."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridity.functions import month_start, nan_to_null, partition_year
from aridity.operators.cleaning import weather_silver
from aridity.operators.picking import dealt_by_key
from aridity.schemas import MEASURES

DAY_KEY = ("county_name", "date")


def newest_fetch_per_day(fetch: DataFrame) -> DataFrame:
    """One fetched row per (county_name, day): the one with the greatest fetched_at.

    A single ``max(struct)`` aggregate over rows dealt by county and day, so a county
    fetched many times over never lands whole in one task, and a task sorts only its
    share of the rows, not a whole file.  Rows tied on fetched_at are expected to be
    equal; the greatest values win otherwise.
    """
    fetch = dealt_by_key(fetch.withColumn("date", F.to_date("time")), *DAY_KEY)
    latest = F.max(F.struct("fetched_at", *MEASURES, "time")).alias("_n")
    g = fetch.groupBy(*DAY_KEY).agg(latest)
    return g.select(
        F.col("_n.time").alias("time"),
        *[F.col(f"_n.{m}").alias(m) for m in MEASURES],
        "county_name",
        F.col("_n.fetched_at").alias("fetched_at"),
    )


def weather_latest_merge(fetch: DataFrame) -> DataFrame:
    """Keyed weather: one weather-table row per county and day, from the newest fetch."""
    return weather_silver(newest_fetch_per_day(fetch))


def weekly_county_weather(weather: DataFrame) -> DataFrame:
    """Weekly weather per county name and Tuesday-anchored map week."""
    return weather.groupBy("county_name", "map_date").agg(
        F.countDistinct("date").cast("int").alias("days"),
        F.sum("precipitation").alias("precipitation_sum"),
        F.avg("temperature_average").alias("temperature_avg"),
        F.min("temperature_min").alias("temperature_min"),
        F.max("temperature_max").alias("temperature_max"),
        F.avg("wind_speed").alias("wind_speed_avg"),
        F.avg("pressure").alias("pressure_avg"),
    )


def precip_anomaly(weekly: DataFrame) -> DataFrame:
    """Each county week's precipitation against the same ISO week of other years."""
    rows = weekly.where(F.col("precipitation_sum").isNotNull()).withColumn(
        "week_of_year", F.weekofyear("map_date")
    )
    base = rows.groupBy("county_name", "week_of_year").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.avg("precipitation_sum").alias("baseline_mean"),
        F.stddev_samp("precipitation_sum").alias("baseline_std"),
    ).withColumn("baseline_std", F.when(F.col("years") > 1, F.col("baseline_std")))
    j = rows.join(base, ["county_name", "week_of_year"], "inner")
    anomaly = F.when(
        F.col("baseline_std").isNotNull() & (F.col("baseline_std") != 0),
        (F.col("precipitation_sum") - F.col("baseline_mean")) / F.col("baseline_std"),
    )
    return j.select(
        "county_name",
        "map_date",
        "week_of_year",
        "precipitation_sum",
        "years",
        "baseline_mean",
        "baseline_std",
        anomaly.alias("anomaly"),
    )


def weather_gap_report(fetch: DataFrame) -> DataFrame:
    """Per county: first and last fetched day, expected, observed and missing days,
    and the longest run of missing days in between."""
    days = fetch.select("county_name", F.to_date("time").alias("date")).distinct()
    w = Window.partitionBy("county_name").orderBy("date")
    gaps = days.withColumn("_gap", F.datediff("date", F.lag("date").over(w)) - 1)
    g = gaps.groupBy("county_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("observed_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    expected = (F.datediff("last_date", "first_date") + 1).cast("int")
    return g.select(
        "county_name",
        "first_date",
        "last_date",
        expected.alias("expected_days"),
        "observed_days",
        (expected - F.col("observed_days")).cast("int").alias("missing_days"),
        "longest_gap_days",
    )


def duplicate_weather_days(fetch: DataFrame) -> DataFrame:
    """County days fetched more than once, with the number of distinct value sets.

    Distinct counting treats NaN as equal to NaN and NULL as equal to NULL,
    but NaN and NULL as different values.
    """
    g = fetch.groupBy("county_name", F.to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct(F.struct(*MEASURES)).alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return g.where(F.col("fetches") > 1)


def monthly_climate_summary(fetch: DataFrame) -> DataFrame:
    """Monthly climate per county from the newest fetch of each day."""
    daily = newest_fetch_per_day(fetch).withColumns({m: nan_to_null(m) for m in MEASURES})
    prcp = F.col("prcp")
    return daily.groupBy("county_name", month_start("time").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum(prcp).alias("precipitation_total"),
        F.count(F.when(prcp > 0, 1)).cast("int").alias("wet_days"),
        F.avg("tavg").alias("temperature_mean"),
        F.max("tmax").alias("temperature_max"),
        F.min("tmin").alias("temperature_min"),
        F.sum("snow").alias("snow_total"),
    )


def dry_spell_lengths(fetch: DataFrame) -> DataFrame:
    """Per county and year: the longest run of consecutive dry days (precipitation
    exactly 0) starting that year, its earliest start, and the number of spells.

    Dry days of one spell share ``date - row_number`` (gaps-and-islands), so
    each spell is one group and a spell keeps its full length across New Year.
    """
    daily = newest_fetch_per_day(fetch).select("county_name", F.to_date("time").alias("date"), nan_to_null("prcp").alias("prcp"))
    dry = daily.where(F.col("prcp") == 0)
    w = Window.partitionBy("county_name").orderBy("date")
    islands = dry.withColumn("_island", F.date_sub("date", F.row_number().over(w).cast("int")))
    spells = islands.groupBy("county_name", "_island").agg(
        F.min("date").alias("start"), F.count(F.lit(1)).cast("int").alias("length")
    )
    per_year = spells.groupBy("county_name", partition_year("start").alias("year")).agg(
        F.max(F.struct("length", F.date_diff(F.lit(date(9999, 12, 31)), "start").alias("_rev"), "start")).alias("_best"),
        F.count(F.lit(1)).alias("dry_spells"),
    )
    return per_year.select(
        "county_name",
        F.col("year").cast("int").alias("year"),
        F.col("_best.length").alias("longest_spell_days"),
        F.col("_best.start").alias("longest_spell_start"),
        "dry_spells",
    )


def rolling_precip_4wk(weekly: DataFrame) -> DataFrame:
    """Per county week, the precipitation of that week and the three before (28 days)."""
    day_no = F.unix_date("map_date")
    w = Window.partitionBy("county_name").orderBy(day_no).rangeBetween(-27, 0)
    return weekly.select(
        "county_name",
        "map_date",
        "precipitation_sum",
        F.sum("precipitation_sum").over(w).alias("precip_4wk"),
        F.count(F.lit(1)).over(w).cast("int").alias("weeks_present"),
    )


def daily_row_counts(weather: DataFrame, cutoff: date) -> DataFrame:
    """Weather rows per day on or after ``cutoff``, in date order; days without rows give none."""
    return (
        weather.where(F.col("date") >= F.lit(cutoff))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("date")
    )


def latest_dates(weather: DataFrame, drought: DataFrame) -> DataFrame:
    """One row: the newest weather date and the newest drought map date (NULL when empty)."""
    both = weather.select(F.col("date").alias("w"), F.lit(None).cast("date").alias("d")).unionByName(
        drought.select(F.lit(None).cast("date").alias("w"), F.col("map_date").alias("d"))
    )
    return both.agg(F.max("w").alias("latest_weather_date"), F.max("d").alias("latest_drought_date"))


def approx_precip_quantiles(fetch: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per county: exact count of days with precipitation and approximate p50, p90 and
    p99 of daily precipitation (newest fetch of each day).

    ``percentile_approx`` keeps a bounded sketch per county (rank error at most
    n / accuracy, here 0.1% of the county's days against an allowed 1%) and
    merges sketches across partitions.
    """
    daily = newest_fetch_per_day(fetch).select("county_name", nan_to_null("prcp").alias("prcp"))
    rows = daily.where(F.col("prcp").isNotNull())
    q = F.percentile_approx("prcp", [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("county_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "county_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
