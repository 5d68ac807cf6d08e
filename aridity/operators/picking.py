"""Pick one row per key by a lexicographic order, and top-k per group, without
sending a whole key group to one task.

Both are built from aggregations with map-side (partial) combine, so a key
that holds a large share of all rows is reduced on every mapper before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASC, DESC = "asc", "desc"


def dealt_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by ``keys`` over all of the session's shuffle partitions.

    Groupings and joins on these keys, or on more, then need no other shuffle.  The count is
    given, as adaptive execution would merge partitions by their compressed bytes, which say
    little of the memory and time that their rows take.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _runs(order: Sequence[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    runs: list[list[tuple[str, str]]] = []
    for name, direction in order:
        if runs and runs[-1][0][1] == direction:
            runs[-1].append((name, direction))
        else:
            runs.append([(name, direction)])
    return runs


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key: the first by ``order`` (a list of (column, 'asc'|'desc')).

    Consecutive columns sorted the same way are compared as one struct in a
    single ``min``/``max`` aggregate; each change of direction costs one more
    aggregation level, grouped by the key plus the columns before it.  Rows
    that tie on every order column are interchangeable (one is kept).
    Output columns are those of ``df``, in its order.
    """
    keys = list(keys)
    order_cols = [c for c, _ in order]
    payload = [c for c in df.columns if c not in keys and c not in order_cols]
    runs = _runs(order)
    cur = df
    carried: list[str] = list(payload)
    for i in reversed(range(len(runs))):
        prefix = [c for run in runs[:i] for c, _ in run]
        run_cols = [c for c, _ in runs[i]]
        agg = F.max if runs[i][0][1] == DESC else F.min
        fields = run_cols + carried
        best = agg(F.struct(*[F.col(f"`{c}`") for c in fields])).alias("_best")
        cur = cur.groupBy(*keys, *prefix).agg(best)
        cur = cur.select(*keys, *prefix, *[F.col(f"_best.`{c}`").alias(c) for c in fields])
        carried = fields
    return cur.select(*[F.col(f"`{c}`") for c in df.columns])


def as_of(
    rows: DataFrame,
    keys: Sequence[str],
    loaded_at: str,
    instant=None,
    tie_breaks: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Time travel on a load-stamped table: per key, the newest row loaded at or
    before ``instant`` (every row when ``None``), ties broken by ``tie_breaks``.

    ``instant`` is a wall-clock ``datetime`` compared with a TIMESTAMP_NTZ
    stamp, so no session time zone applies.
    """
    if instant is not None:
        at = F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        rows = rows.where(F.col(loaded_at) <= at)
    return pick_one(rows, keys, [(loaded_at, DESC), *tie_breaks])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    k: int,
    *,
    rank_col: str = "rank",
    salt_column: str | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (Column sort expressions),
    ranked 1..k without gaps.

    Two stages: the top ``k`` inside each (group, salt bucket), then the top
    ``k`` of those candidates.  A hot group is therefore sorted in up to
    ``salt_buckets`` tasks, and the final stage sees at most
    ``k * salt_buckets`` rows per group.  ``order`` must be a total order for
    the ranks to be unique.
    """
    group = list(group)
    salt_src = F.col(salt_column) if salt_column else F.monotonically_increasing_id()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
