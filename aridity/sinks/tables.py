"""Catalog table writes for the silver and gold layers.

Tables are Parquet data-source tables in the session catalog.  Partition
columns move to the end of a stored schema, so readers select the declared
column order back (``read_table``).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aridity.schemas import conform_schema

log = logging.getLogger(__name__)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def ensure_table(
    spark: SparkSession, table: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> None:
    """Create a Parquet table with a declared schema and partitioning when it is missing."""
    if spark.catalog.tableExists(table):
        return
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{part}")


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table back in its declared column order."""
    df = spark.table(table)
    return df.select(*[f"`{f.name}`" for f in schema.fields]) if schema is not None else df


def cluster_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate and sort rows by the partition columns, so each task writes few files.

    A rebalance rather than a plain repartition: adaptive execution keeps the
    rows of a key together but splits a key that holds an outsized share of
    the batch over several tasks, so a hot county never lands in one writer.
    """
    return rebalance(df, keys).sortWithinPartitions(*keys)


def rebalance(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-distribute rows by ``keys`` over the session's shuffle partitions, letting
    adaptive execution split a skewed key (the REBALANCE hint with a partition count)."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", n, *keys)


def append_partitioned(
    df: DataFrame,
    table: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    *,
    cluster: bool = False,
    skip_empty: bool = True,
) -> bool:
    """Append a batch to a partitioned table, creating the table on first use.

    The batch is checked against the declared schema first.  An empty batch
    writes nothing (the table is still created): a partitioned write of no
    rows creates no partition, so no separate emptiness pass is run over the
    batch; only an unpartitioned table is checked first.  Returns False when
    an emptiness check found nothing to write.
    """
    spark = df.sparkSession
    batch = conform_schema(df, schema)
    ensure_table(spark, table, schema, partition_by)
    if skip_empty and not partition_by and batch.isEmpty():
        log.info("nothing to append to %s", table)
        return False
    if cluster:
        batch = cluster_for_write(batch, partition_by)
    batch.write.mode("append").format("parquet").partitionBy(*partition_by).saveAsTable(table)
    return True


def replace_table(df: DataFrame, table: str, schema: T.StructType) -> None:
    """Replace every row of a table.

    The new rows are materialised (checkpointed to the shared folder) before
    the old ones are touched, so a batch that fails validation leaves the
    previous table as it was.
    """
    spark = df.sparkSession
    batch = conform_schema(df, schema).checkpoint(eager=True)
    ensure_table(spark, table, schema)
    batch.write.mode("overwrite").format("parquet").saveAsTable(table)


def replace_partitioned(df: DataFrame, table: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Write a partitioned table anew from rows that don't come from the table itself."""
    batch = rebalance(conform_schema(df, schema), partition_by)
    batch.write.mode("overwrite").format("parquet").partitionBy(*partition_by).saveAsTable(table)


def create_view(spark: SparkSession, view: str, sql: str, *, temporary: bool = False) -> None:
    """Publish a query as a view, so later loads show up without a rebuild."""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {view} AS {sql}")


def truncate_table(spark: SparkSession, table: str) -> None:
    """Delete every row and keep the table, its schema and partitioning.

    The table is overwritten with no rows, which clears its folder at once. ``TRUNCATE TABLE`` would
    empty and make anew the folder of one partition after the other, and later reads would list them all.
    """
    nothing = spark.createDataFrame([], spark.table(table).schema)
    with overwrite_mode(spark, "static"):
        nothing.write.mode("overwrite").insertInto(table)
    spark.catalog.refreshTable(table)


_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Table inserts take the overwrite mode from the session: set it for one write, then restore it."""
    previous = spark.conf.get(_MODE, None)
    spark.conf.set(_MODE, mode)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_MODE)
        else:
            spark.conf.set(_MODE, previous)
