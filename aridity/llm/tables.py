"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aridity.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later uses neither compute it again nor depend on the executors that did,
    and Spark knows its true size when it picks a join.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
