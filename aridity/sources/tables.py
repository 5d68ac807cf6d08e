"""Catalog reads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_QUERY = re.compile(r"^\s*(select|with|from|table|values)\b", re.IGNORECASE)


def scan_table(spark: SparkSession, name_or_query: str) -> DataFrame:
    """Rows of a named table or view, or of a SQL query; the result stays distributed."""
    if _QUERY.match(name_or_query):
        return spark.sql(name_or_query)
    return spark.table(name_or_query)
