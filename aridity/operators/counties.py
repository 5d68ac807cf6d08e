"""County boundary audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridity.operators.cleaning import archive_state
from aridity.operators.picking import ASC, pick_one


def county_changes(shapes: DataFrame) -> DataFrame:
    """Counties added, removed, moved or renamed between consecutive archives of a state.

    Archives of a state are ordered by modification time, then key; each
    archive is compared with the one before it.  Counties are identified by
    GEOID (a GEOID repeated inside an archive counts once, by its lowest
    record number).  The previous archive's records are re-keyed to the
    archive that follows them, so the comparison is one full outer equi-join.
    """
    archives = shapes.select("archive_key", "modified_at").distinct().withColumn("state", archive_state("archive_key"))
    w = Window.partitionBy("state").orderBy("modified_at", "archive_key")
    chain = archives.select("archive_key", "state", F.lead("archive_key").over(w).alias("next_key"),
                            F.lag("archive_key").over(w).alias("prev_key"))
    recs = pick_one(
        shapes.select(
            "archive_key",
            F.col("GEOID").alias("geoid"),
            "record_no",
            F.col("NAMELSAD").alias("namelsad"),
            F.trim("INTPTLAT").alias("lat_text"),
            F.trim("INTPTLON").alias("lon_text"),
        ).where(F.col("geoid").isNotNull()),
        ["archive_key", "geoid"],
        [("record_no", ASC)],
    ).drop("record_no")
    newer = recs.join(
        chain.where(F.col("prev_key").isNotNull()).select("archive_key", "state"), "archive_key"
    ).withColumn("_in_new", F.lit(True))
    older = recs.join(
        chain.where(F.col("next_key").isNotNull()).select("archive_key", "next_key", "state"), "archive_key"
    ).select(
        F.col("next_key").alias("archive_key"),
        "state",
        "geoid",
        F.col("namelsad").alias("old_name"),
        F.col("lat_text").alias("old_lat"),
        F.col("lon_text").alias("old_lon"),
        F.lit(True).alias("_in_old"),
    )
    j = newer.join(older, ["archive_key", "state", "geoid"], "full_outer")
    moved = ~F.col("lat_text").eqNullSafe(F.col("old_lat")) | ~F.col("lon_text").eqNullSafe(F.col("old_lon"))
    renamed = ~F.col("namelsad").eqNullSafe(F.col("old_name"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(moved, F.lit("moved"))
        .when(renamed, F.lit("renamed"))
    )
    out = j.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select(
        "archive_key",
        "state",
        "geoid",
        "change",
        F.when(F.col("change") == "removed", F.col("old_name")).otherwise(F.col("namelsad")).alias("namelsad"),
    )
