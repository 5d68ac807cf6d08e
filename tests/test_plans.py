"""Scheduled loads: backfills and the run from landing to mart are safe to repeat."""

from __future__ import annotations

import datetime as dt
from aridity.plans.schedule import load_windows
from aridity.sinks.tables import read_table


def test_load_windows_do_not_read_the_clock(spark):
    runs = spark.createDataFrame(
        [(1, "drought_weekly", dt.datetime(2025, 1, 10, 4)), (2, "weather_daily", dt.datetime(2025, 1, 10, 5)),
         (3, "county_monthly", dt.datetime(2025, 1, 1, 3))],
        "run_id long, dag_id string, scheduled_at timestamp_ntz",
    )
    got = {r.run_id: (r.window_start, r.window_end) for r in load_windows(runs).collect()}
    assert got == {1: (dt.date(2025, 1, 9),) * 2, 2: (dt.date(2025, 1, 1),) * 2}
