"""Compaction of partitioned tables that many small appends have filled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridity.sinks.tables import create_view, ensure_table


def partition_files(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each partition's number of rows and of data files that hold them."""
    files = table.select(*keys, F.col("_metadata.file_path").alias("file")).groupBy(*keys, "file").agg(F.count("*").alias("rows"))
    return files.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))


class RowsChanged(RuntimeError):
    """The compacted table doesn't hold the rows of the old one."""


def compact_table(
    spark: SparkSession, view: str, stored: str, compacted: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    """Rewrite ``stored`` as ``compacted`` with one file per partition, then let ``view`` show that one.

    Readers use the view, which moves in one step once the new table is complete and its partitions hold as
    many rows as before.  A job that stops earlier leaves the view on the old table.  Returns the keys with
    rows, files_before and files_after.
    """
    ensure_table(spark, compacted, schema, keys)
    columns = spark.table(compacted).columns
    old = spark.table(stored)
    old.select(*columns).repartition(*keys).sortWithinPartitions(*keys).write.mode("overwrite").option(
        "maxRecordsPerFile", 0
    ).format("parquet").partitionBy(*keys).saveAsTable(compacted)
    spark.catalog.refreshTable(compacted)
    before, after = partition_files(old, keys).alias("b"), partition_files(spark.table(compacted), keys).alias("a")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}"))
    both = before.join(after, same, "full").select(
        *(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys),
        F.col("a.rows").alias("rows"),
        F.col("b.rows").alias("rows_before"),
        F.col("b.files").alias("files_before"),
        F.col("a.files").alias("files_after"),
    )
    both = both.checkpoint()
    if not both.where(~F.col("rows").eqNullSafe(F.col("rows_before"))).isEmpty():
        raise RowsChanged(compacted)
    create_view(spark, view, f"SELECT {', '.join(f'`{f.name}`' for f in schema.fields)} FROM {compacted}")
    return both.drop("rows_before")
