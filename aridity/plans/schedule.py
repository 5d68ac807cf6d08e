"""Run schedules as data: fetch windows, request URLs and missed runs.

Every date is derived from a run's scheduled time, never from the clock, so
the same functions plan today's run and a backfill of any past one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aridity.operators.cleaning import archive_state

# Days between a run's date and the single day of data it fetches.
FETCH_LAG_DAYS = {"drought_weekly": 1, "weather_daily": 9}

# The weekly drought request (state, start day, end day as MM/dd/yyyy) and the
# landing key it is stored under (state, run stamp as yyyyMMdd_HHmmss).
DROUGHT_URL = (
    "https://drought-feed.example.invalid/api/CountyStatistics/GetDSCI"
    "?aoi=%s&startdate=%s&enddate=%s&statisticsType=1"
)
DROUGHT_LANDING_KEY = "drought-monitor/%s/bronze/%s_data.json"


def data_day(dag: str = "dag_id", scheduled: str = "scheduled_at"):
    """The data day a run covers, NULL for runs without a fetch window."""
    run_date = F.to_date(scheduled)
    expr = None
    for dag_id, lag in FETCH_LAG_DAYS.items():
        cond = F.col(dag) == dag_id
        expr = F.when(cond, F.date_sub(run_date, lag)) if expr is None else expr.when(cond, F.date_sub(run_date, lag))
    return expr


def load_windows(runs: DataFrame) -> DataFrame:
    """The fetch window of every drought and weather run (inclusive, one day each)."""
    rows = runs.where(F.col("dag_id").isin(*FETCH_LAG_DAYS))
    day = data_day()
    return rows.select(
        "run_id",
        "dag_id",
        F.to_date("scheduled_at").alias("run_date"),
        day.alias("window_start"),
        day.alias("window_end"),
    )


def missed_runs(runs: DataFrame) -> DataFrame:
    """Runs that did not succeed (never-started runs included), with the day each left unfetched."""
    missed = runs.where(~F.coalesce(F.col("run_state") == "success", F.lit(False)))
    return missed.select("run_id", "dag_id", "scheduled_at", "run_state", "try_number", data_day().alias("data_day"))


def build_requests(runs: DataFrame, states: DataFrame) -> DataFrame:
    """One drought request per weekly run and state: the feed URL and the run-stamped landing key.

    The weekly schedule is one row per run (a fixed calendar, not data that
    grows with the tables), so it is broadcast to every state partition.
    """
    weekly = runs.where(F.col("dag_id") == "drought_weekly").select(
        "run_id",
        F.date_format(F.date_sub(F.to_date("scheduled_at"), FETCH_LAG_DAYS["drought_weekly"]), "MM/dd/yyyy").alias("_day"),
        F.date_format("scheduled_at", "yyyyMMdd_HHmmss").alias("_stamp"),
    )
    pairs = states.crossJoin(F.broadcast(weekly))
    url = F.format_string(DROUGHT_URL, "state", "_day", "_day")
    key = F.format_string(DROUGHT_LANDING_KEY, "state", "_stamp")
    return pairs.select("run_id", "state", url.alias("url"), key.alias("landing_key"))


def archive_states(shapes: DataFrame) -> DataFrame:
    """Distinct state codes of the boundary archives."""
    return shapes.select(archive_state("archive_key").alias("state")).distinct()
