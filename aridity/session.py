"""Where jobs keep the tables and checkpoints they write.

Everything lands under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage on a cluster).  Only a local session that has none gets one
derived from its warehouse folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets its own."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Connect) session has no local context
        sc = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        if sc is None:
            spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/aridity/{name}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, name: str, location: str) -> str:
    """The database whose tables live under ``location``, created if missing; returns its name."""
    db = f"{name}_{hashlib.sha256(location.encode()).hexdigest()[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db


class Workspace:
    """The database and folder of a job that writes tables.

    Each is a fresh one, unless ``path`` names the folder of earlier runs, whose tables
    and stream checkpoints the job then goes on with.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        self.spark = spark
        checkpoint_root(spark)
        self.path = path.rstrip("/") if path else new_workspace(spark, name)
        self.database = new_database(spark, name, self.path)

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"
