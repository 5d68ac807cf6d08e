"""Numeric expressions: lenient and strict casts, NaN handling, units, distance."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0

# Plain decimal text, optionally signed, optionally with an exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _BLANKS, "")


def cast_index(c: str | Column) -> Column:
    """Score text to INT, truncating toward zero; junk, NaN, infinities and
    values outside the integer range give NULL.

    Goes through DOUBLE so that '135.7' gives 135 (a direct cast to INT would
    reject it), and validates the text first so that forms such as 'NaN',
    'Infinity' or '1d' that a double cast accepts are refused.
    """
    s = _strip(_col(c).cast("string"))
    x = s.try_cast("double")
    ok = s.rlike(_DECIMAL) & (x > F.lit(_INT_MIN - 1.0)) & (x < F.lit(_INT_MAX + 1.0))
    return F.when(ok, x.cast("int"))


def cast_code(c: str | Column) -> Column:
    """County code to text exactly as delivered; a numeric 6003 becomes '6003', never padded."""
    return _col(c).cast("string")


def coordinate_ok(c: str | Column) -> Column:
    """Whether coordinate text is NULL or a signed decimal number (blanks allowed)."""
    c = _col(c)
    return c.isNull() | _strip(c).rlike(_DECIMAL)


def read_coordinate(c: str | Column) -> Column:
    """Signed decimal-degree text to DOUBLE; use after ``coordinate_ok`` has been checked."""
    return _strip(_col(c)).try_cast("double")


def parse_coordinate(c: str | Column) -> Column:
    """Signed decimal-degree text to DOUBLE, strictly.

    NULL stays NULL; text that is not a number fails the whole job, so a bad
    boundary file can never half-replace the county table.
    """
    c = _col(c)
    s = _strip(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(s.rlike(_DECIMAL), s.try_cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("coordinate is not a number: "), c)).cast("double"))
    )


def nan_to_null(c: str | Column) -> Column:
    """NaN to NULL, so that sums and means skip missing measures."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def coerce_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Widen every numeric column (not text, dates or timestamps) to DOUBLE in one projection."""
    skip = set(exclude)
    keep = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BinaryType, T.BooleanType)
    cols = []
    for f in df.schema.fields:
        if f.name in skip or isinstance(f.dataType, keep) or not isinstance(f.dataType, T.NumericType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast("double").alias(f.name))
    return df.select(*cols)


def c_to_f(c: str | Column) -> Column:
    return _col(c) * 9 / 5 + 32


def mm_to_in(c: str | Column) -> Column:
    return _col(c) / 25.4


def kmh_to_mph(c: str | Column) -> Column:
    return _col(c) / 1.609344


# Which feed measures convert how; pressure, direction and sunshine keep their units.
IMPERIAL = {
    "tavg": c_to_f,
    "tmin": c_to_f,
    "tmax": c_to_f,
    "prcp": mm_to_in,
    "snow": mm_to_in,
    "wspd": kmh_to_mph,
    "wpgt": kmh_to_mph,
}


def to_imperial(df: DataFrame) -> DataFrame:
    """Metric feed measures to imperial units, without rounding; NaN and NULL pass through."""
    return df.withColumns({name: fn(name) for name, fn in IMPERIAL.items() if name in df.columns})


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6,371 km (longitudes wrap at ±180°)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
