"""Column expressions shared by the operators (all JVM-side)."""

from aridity.functions.dates import month_start, parse_map_date, partition_year, week_anchor
from aridity.functions.numeric import (
    cast_code,
    cast_index,
    coerce_numeric,
    coordinate_ok,
    haversine_km,
    nan_to_null,
    parse_coordinate,
    read_coordinate,
    to_imperial,
)

__all__ = [
    "cast_code",
    "cast_index",
    "coerce_numeric",
    "coordinate_ok",
    "haversine_km",
    "month_start",
    "nan_to_null",
    "parse_coordinate",
    "parse_map_date",
    "partition_year",
    "read_coordinate",
    "to_imperial",
    "week_anchor",
]
