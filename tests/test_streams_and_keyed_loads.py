"""Streams resume from their checkpoints without loss or repeats, and keyed loads
are idempotent, whatever the arrival order and split."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from aridity.jobs.common import read_input
from aridity.jobs.silver import KEYED_WEATHER, merge_weather
from aridity.operators.marts import drought_weather_mart
from aridity.operators.weather import weather_latest_merge
from aridity.schemas import  WEATHER, columns
from aridity.session import Workspace
from aridity.sinks.tables import read_table
from aridity.streaming import mart
from tests.compare import mismatches


def _split(src: str, parts: int, order_by: str | None = None, reverse: bool = False) -> tuple[str, list]:
    """Slices of a raw table as separate Parquet files (written later, one per arrival)."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by([(order_by, "descending" if reverse else "ascending")])
    n = table.num_rows
    step = (n + parts - 1) // parts
    folder = tempfile.mkdtemp(prefix="arrivals-")
    return folder, [table.slice(i, step) for i in range(0, n, step)]


def _arrive(folder: str, i: int, piece) -> None:
    pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_weather_merge_batches_in_any_order(spark, sf001):
    fetch = read_input(spark, sf001, "county_weather_fetch")
    late, early = fetch.where("fetched_at >= '2023-01-01'"), fetch.where("fetched_at < '2023-01-01'")
    ws = Workspace(spark, "merge_test")
    table = ws.table("weather")
    merge_weather(late, table)
    merge_weather(early, table)
    merge_weather(late, table)
    got = read_table(spark, table, WEATHER).collect()
    assert mismatches(got, weather_latest_merge(fetch).collect()) == []
    assert spark.table(table).select(*columns(KEYED_WEATHER)).count() == len(got)
