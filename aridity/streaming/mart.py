"""The flagship mart kept current while drought records and weather lookups
both arrive as streams.

Each stream folds its micro-batches into a small aggregate table: drought
rows into copies per (county, map_date, dsci), weather rows into sums and
counts per (county_name, map_date).  The mart rows of every (county,
map_date) a batch touches are then recomputed from the two aggregates and
upserted, so a weather row that lands after its week's drought row (or the
reverse) still pairs, and earlier weeks update when late weather arrives.
The aggregates are decomposable (sums and counts), so the result equals the
batch mart over everything received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridity.operators.cleaning import weather_silver
from aridity.schemas import MART, columns
from aridity.sinks.merge import merge_into, replace_keys, union_and
from aridity.streaming.loads import _run

S, D, I, L, DBL = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.DoubleType()

DROUGHT_KEYS = T.StructType(
    [T.StructField(n, t) for n, t in [("county", S), ("map_date", D), ("dsci", I), ("copies", L), ("year", I)]]
)
_SUMS = [
    ("precipitation", "p"),
    ("temperature_average", "t"),
    ("wind_speed", "w"),
    ("pressure", "pr"),
]
WEATHER_WEEKS = T.StructType(
    [T.StructField("county_name", S), T.StructField("map_date", D)]
    + [f for _, k in _SUMS for f in (T.StructField(f"{k}_sum", DBL), T.StructField(f"{k}_n", L))]
    + [T.StructField("year", I)]
)
STORED_MART = T.StructType([*MART.fields, T.StructField("year", I)])


def _drought_keys(rows: DataFrame) -> DataFrame:
    return rows.groupBy("county", "map_date", "dsci").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "year", F.year("map_date")
    )


def _add_drought_keys(rows: DataFrame) -> DataFrame:
    return rows.groupBy("county", "map_date", "dsci", "year").agg(F.sum("copies").alias("copies"))


def _weather_weeks(rows: DataFrame) -> DataFrame:
    aggs = [a for c, k in _SUMS for a in (F.sum(c).alias(f"{k}_sum"), F.count(c).alias(f"{k}_n"))]
    return rows.groupBy("county_name", "map_date").agg(*aggs).withColumn("year", F.year("map_date"))


def _add_weather_weeks(rows: DataFrame) -> DataFrame:
    aggs = [a for _, k in _SUMS for a in (F.sum(f"{k}_sum").alias(f"{k}_sum"), F.sum(f"{k}_n").alias(f"{k}_n"))]
    return rows.groupBy("county_name", "map_date", "year").agg(*aggs)


def _mean(k: str):
    return F.when(F.col(f"{k}_n") > 0, F.col(f"{k}_sum") / F.col(f"{k}_n"))


class StreamingMart:
    """Tables of a streaming mart: two aggregate tables and the upserted mart."""

    def __init__(self, spark: SparkSession, drought_keys: str, weather_weeks: str, mart: str):
        self.spark, self.drought_keys, self.weather_weeks, self.mart = spark, drought_keys, weather_weeks, mart

    def refresh(self, touched: DataFrame) -> None:
        """Recompute and upsert the mart rows of the touched (county, map_date) keys.

        Runs in the session of the micro-batch (``foreachBatch`` hands each
        batch its own session, with its own cache of table listings).
        """
        spark = touched.sparkSession
        for t in (self.drought_keys, self.weather_weeks):
            if spark.catalog.tableExists(t):
                spark.catalog.refreshTable(t)
        # The year partition column is part of the key, so only touched years are read.
        keys = touched.select("county", "map_date").distinct().withColumn("year", F.year("map_date"))
        if not spark.catalog.tableExists(self.drought_keys) or not spark.catalog.tableExists(self.weather_weeks):
            return
        d = spark.table(self.drought_keys).join(keys, ["year", "county", "map_date"], "left_semi")
        w = spark.table(self.weather_weeks).withColumnRenamed("county_name", "county")
        w = w.join(keys, ["year", "county", "map_date"], "left_semi").drop("year")
        rows = d.join(w, ["county", "map_date"], "inner").select(
            "county",
            "map_date",
            "dsci",
            F.when(F.col("p_n") > 0, F.col("p_sum") * F.col("copies")).alias("weekly_percipitation"),
            _mean("t").alias("weekly_avg_temperature"),
            _mean("w").alias("weekly_avg_winspeed"),
            _mean("pr").alias("weekly_avg_pressure"),
            "year",
        )
        merge_into(rows, self.mart, STORED_MART, ["year"], replace_keys(["county", "map_date"]))

    def drought_batch(self, batch: DataFrame, batch_id: int) -> None:
        merge_into(_drought_keys(batch), self.drought_keys, DROUGHT_KEYS, ["year"], union_and(_add_drought_keys), batch_id)
        self.refresh(batch.select("county", "map_date"))

    def weather_batch(self, batch: DataFrame, batch_id: int) -> None:
        merge_into(_weather_weeks(batch), self.weather_weeks, WEATHER_WEEKS, ["year"], union_and(_add_weather_weeks), batch_id)
        self.refresh(batch.select(F.col("county_name").alias("county"), "map_date"))

    def read(self) -> DataFrame:
        from aridity.sinks.tables import ensure_table

        ensure_table(self.spark, self.mart, STORED_MART, ["year"])
        self.spark.catalog.refreshTable(self.mart)
        return self.spark.table(self.mart).select(*columns(MART))


def run_streaming_mart(
    drought_rows: DataFrame,
    fetch: DataFrame,
    mart: StreamingMart,
    drought_checkpoint: str,
    weather_checkpoint: str,
) -> None:
    """Process what has arrived on both streams (drought rows cleaned, raw weather lookups)."""
    _run(drought_rows.writeStream.foreachBatch(mart.drought_batch).option("checkpointLocation", drought_checkpoint))
    _run(
        weather_silver(fetch)
        .writeStream.foreachBatch(mart.weather_batch)
        .option("checkpointLocation", weather_checkpoint)
    )
