"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aridity.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round takes the smallest label among a node's neighbours and then the label
    of that label, which halves the distance to it, so rounds grow with the logarithm
    of the longest path.  No node or link is gathered in one place.
    """
    both = stored(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .distinct(),
        "links",
    )
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), F.col("label").alias("seen")), "other")
            .groupBy("node")
            .agg(F.min("seen").alias("seen"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "seen").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = stored(
            lower.join(jump, "next").select("node", "label", F.least("next", "beyond").alias("next")), "labels"
        )
        done = moved.where("next < label").isEmpty()
        labels = moved.select("node", F.col("next").alias("label"))
        if done:
            return labels.withColumnRenamed("label", "component")
