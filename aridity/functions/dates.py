"""Date expressions: feed dates, partition years and map-week anchors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed date is valid when its text starts with YYYY-MM-DD followed by
# nothing, or by a blank or 'T' and anything after it.
_FEED_DATE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"

TUESDAY = 1  # Spark's weekday(): Monday = 0 ... Sunday = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_map_date(c: str | Column) -> Column:
    """Feed date text to DATE; anything that is not a real calendar date gives NULL.

    Never raises, whatever the session's ANSI setting.
    """
    c = _col(c)
    return F.when(c.rlike(_FEED_DATE), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def partition_year(c: str | Column) -> Column:
    """Calendar year of a date, the partition key of the silver tables."""
    return F.year(_col(c))


def week_anchor(c: str | Column, weekday: int = TUESDAY) -> Column:
    """The given weekday on or before a date (the date itself on that weekday).

    With the default, a map week runs Tuesday to Monday and starts at the map date.
    ``pmod`` keeps Mondays right, where ``%`` would go negative.
    """
    d = _col(c)
    return F.date_sub(d, F.pmod(F.weekday(d) - F.lit(weekday), F.lit(7)))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(_col(c)), "month")
