"""Alerts for stations that stop reporting, raised while readings stream in."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DAY_MS = 86_400_000
SILENT_DAYS = 3
LATE_DAYS = 9
ALERTS = "station_id long, last_day int, alert_day int"


def silences(days: set[int], settled: int, silent_days: int) -> tuple[list[int], set[int]]:
    """The days after which a station was silent, and the days that aren't decided yet.

    ``days`` are numbers of days with a reading.  Nothing more can arrive for days before ``settled``,
    so a day is decided once the last of the days that would make a silence is one of them.
    """
    decided = {d for d in days if d + silent_days < settled}
    silent = [d for d in sorted(decided) if not days & set(range(d + 1, d + silent_days + 1))]
    return silent, days - decided


def silent_stations(readings: DataFrame, silent_days: int = SILENT_DAYS, late_days: int = LATE_DAYS) -> DataFrame:
    """A stream of alerts (station_id, last_day, alert_day) from a stream of station readings.

    An alert says that a station has no reading for ``silent_days`` days after ``last_day``; the last of
    these is ``alert_day``.  There is one alert for a silence, however long it lasts.  It is raised when the
    newest day of all readings is more than ``late_days`` past ``alert_day``: readings that arrive later than that don't
    count, so none can undo it.  The state of a station is the days not decided yet, a dozen or so.
    """

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for frame in frames:
                days.update(frame["day"].tolist())
        silent, days = silences(days, state.getCurrentWatermarkMs() // DAY_MS, silent_days)
        if days:
            state.update((sorted(days),))
            state.setTimeoutTimestamp((min(days) + silent_days) * DAY_MS + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"station_id": key[0], "last_day": silent, "alert_day": [d + silent_days for d in silent]})

    day = F.unix_date(F.to_date("time"))
    counted = readings.where(F.datediff(F.to_date("received_at"), F.to_date("time")) <= late_days)
    counted = counted.select("station_id", day.alias("day"), F.timestamp_seconds(day.cast("long") * 86_400).alias("at"))
    alerts = (
        counted.withWatermark("at", f"{late_days} days")
        .groupBy("station_id")
        .applyInPandasWithState(watch, ALERTS, "days array<int>", "append", GroupStateTimeout.EventTimeTimeout)
    )
    return alerts.select("station_id", *(F.date_from_unix_date(c).alias(c) for c in ("last_day", "alert_day")))


def stream_silence_alerts(readings: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append the alerts due after all readings that have arrived; a restart goes on where the last run stopped."""
    query = (
        silent_stations(readings)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
