"""Declared schemas of the silver and gold tables, and the check applied before writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L, DBL = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DROUGHT = _schema(
    ("county", S), ("state", S), ("fips", S), ("dsci", I), ("map_date", D), ("year", I)
)

COUNTY = _schema(("county_name", S), ("lat", DBL), ("lon", DBL))

# Feed measure name -> weather table column name.
WEATHER_RENAMES = {
    "tavg": "temperature_average",
    "tmin": "temperature_min",
    "tmax": "temperature_max",
    "prcp": "precipitation",
    "snow": "snow",
    "wdir": "wind_direction",
    "wspd": "wind_speed",
    "wpgt": "peak_wind_gust",
    "pres": "pressure",
    "tsun": "daily_sun_minutes",
}
MEASURES = tuple(WEATHER_RENAMES)

WEATHER = _schema(
    ("date", D),
    *((name, DBL) for name in WEATHER_RENAMES.values()),
    ("county_name", S),
    ("map_date", D),
    ("year", I),
)

MART = _schema(
    ("county", S),
    ("map_date", D),
    ("dsci", I),
    ("weekly_percipitation", DBL),
    ("weekly_avg_temperature", DBL),
    ("weekly_avg_winspeed", DBL),
    ("weekly_avg_pressure", DBL),
)

LATEST_READINGS = _schema(
    ("station_id", L),
    ("date", D),
    *((m, DBL) for m in MEASURES),
    ("received_at", T.TimestampNTZType()),
    ("versions", L),
)


class SchemaMismatch(ValueError):
    """A batch does not carry exactly the declared columns."""


def _strict_cast(c: Column, name: str, to: T.DataType) -> Column:
    cast = c.try_cast(to)
    msg = F.concat(F.lit(f"value of {name} cannot be read as {to.simpleString()}: "), c.cast("string"))
    return F.when(c.isNull() | cast.isNotNull(), cast).otherwise(F.raise_error(msg).cast(to))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align a batch to a declared schema before it is written.

    Columns match by exact name.  A missing or an extra column raises
    ``SchemaMismatch`` at once, before any data is read; a batch that differs
    only in column order is reordered.  A value that cannot take its declared
    type fails the job instead of turning into NULL.
    """
    declared = [f.name for f in schema.fields]
    present = df.columns
    missing = [c for c in declared if c not in present]
    extra = [c for c in present if c not in declared]
    if missing or extra:
        raise SchemaMismatch(f"missing columns {missing}, unexpected columns {extra}")
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append((c if types[f.name] == f.dataType else _strict_cast(c, f.name, f.dataType)).alias(f.name))
    return df.select(*cols)


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
