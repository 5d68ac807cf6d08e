"""Generic projection, filter, ordering and union steps used by the loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def rename_columns(df: DataFrame, mapping: Mapping[str, str], *, first_as: str | None = None) -> DataFrame:
    """Rename by mapping; ``first_as`` also renames the first column by position."""
    mapping = dict(mapping)
    if first_as is not None:
        mapping[df.columns[0]] = first_as
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns and k != v})


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep an ordered list of columns."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop a row holding NULL (or NaN) in any of the given columns (all when None)."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def filter_date_range(
    df: DataFrame, column: str, lo: date, hi: date | None = None, year_column: str | None = None
) -> DataFrame:
    """Rows from ``lo``, optionally up to ``hi``, both inclusive, on a DATE column.

    ``year_column`` names the column that holds the date's year, if there is one: bounds
    on it let a table partitioned by year skip the other years.
    """
    c = F.col(column)
    cond = c >= F.lit(lo)
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    if year_column is not None:
        cond = cond & (F.col(year_column) >= lo.year)
        if hi is not None:
            cond = cond & (F.col(year_column) <= hi.year)
    return df.where(cond)


def batch_row_count(df: DataFrame) -> int:
    """Number of rows of a batch (one aggregate job)."""
    return df.agg(F.count(F.lit(1)).alias("n")).first()["n"]


def order_by_date(df: DataFrame, column: str = "map_date", tie_breaks: Sequence[str] = ()) -> DataFrame:
    """Global ascending sort on a date column, with optional tie-break columns."""
    return df.orderBy(F.col(column).asc(), *[F.col(t).asc() for t in tie_breaks])


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of a batch by ``keys``, for a log line before a write."""
    return df.orderBy(*keys).limit(n)


def show_preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> None:
    """Print the first ``n`` rows of a batch by ``keys`` (a top-n, not a full sort)."""
    preview_rows(df, keys, n).show(n, truncate=False)


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; no frames give no rows and no columns."""
    if not frames:
        return SparkSession.active().createDataFrame([], StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
