"""The landing area: one row per fetched object (key, feed, request, status,
modification time and raw bytes), read as a table.

JSON payloads are decoded one at a time, which keeps numbers as written. Zip archives and their dBase
attribute tables are decoded in ``mapInPandas`` tasks, one archive at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridity.operators.cleaning import archive_state
from aridity.sources.archives import is_layer, layer_polygons, layer_records, zip_members
from aridity.sources.payloads import explode_records, json_kind

DROUGHT_FEED = "drought"
COUNTY_FEED = "county_gis"
PAYLOAD_FIELDS = ("mapDate", "fips", "county", "state", "dsci", "statisticFormatID")


class EmptyLandingArea(RuntimeError):
    """No stored object to load: an error, never an empty result."""


def object_prefix(key: str | Column) -> Column:
    """Feed and state prefix of a landing key: its first two '/'-separated segments."""
    k = F.col(key) if isinstance(key, str) else key
    parts = F.split(k, "/")
    return F.concat_ws("/", F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2)))


def _require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyLandingArea(f"no {what} in the landing area")


def latest_file(objects: DataFrame) -> DataFrame:
    """The newest stored object under each feed and state prefix.

    Candidates have a modification time; the newest has the greatest one,
    ties to the greatest key.  Raises ``EmptyLandingArea`` when there is none.
    """
    cands = objects.where(F.col("modified_at").isNotNull())
    _require_rows(cands.select("object_key"), "stored object")
    g = cands.groupBy(object_prefix("object_key").alias("prefix")).agg(
        F.max(F.struct("modified_at", "object_key", "feed")).alias("_n")
    )
    return g.select(
        "prefix",
        F.col("_n.feed").alias("feed"),
        F.col("_n.object_key").alias("object_key"),
        F.col("_n.modified_at").alias("modified_at"),
    )


def newest_per_state(objects: DataFrame, feed: str, require_ok: bool = False) -> DataFrame:
    """The newest stored object of ``feed`` per state (second key segment), content included.

    Candidates have a modification time, or with ``require_ok`` content that was fetched
    successfully.  Raises ``EmptyLandingArea`` when the feed has none.
    """
    usable = (F.col("http_status") == 200) & F.col("content").isNotNull()
    cands = objects.where((F.col("feed") == feed) & (usable if require_ok else F.col("modified_at").isNotNull()))
    _require_rows(cands.select("object_key"), f"{feed} object")
    newest = cands.groupBy(archive_state("object_key").alias("state")).agg(
        F.max(F.struct("modified_at", "object_key")).alias("_n")
    ).select(F.col("_n.object_key").alias("object_key"))
    return cands.join(newest, "object_key", "left_semi")


def read_json_payloads(objects: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Feed records of every successfully fetched drought payload.

    One row per array element that is a JSON object, with its 0-based
    position; fields are read as text (a number as written), missing fields
    and JSON null as NULL.  Content that is not a JSON array gives no rows.
    """
    ok = objects.where(
        (F.col("feed") == DROUGHT_FEED) & (F.col("http_status") == 200) & F.col("content").isNotNull()
    )
    return parse_records(ok, fields)


def parse_records(objects: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per object element of JSON-array payloads (see ``read_json_payloads``)."""
    return explode_records(objects, fields, ("object_key", *keep))


_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("is_layer", T.BooleanType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _members_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for key, content in zip(pdf["object_key"], pdf["content"]):
            members = zip_members(bytes(content)) if content is not None else None
            rows = [(key, name, len(data), is_layer(name), data) for name, data in members or ()]
            yield pd.DataFrame(rows, columns=_MEMBER_SCHEMA.names)


def county_archives(objects: DataFrame) -> DataFrame:
    return objects.where((F.col("feed") == COUNTY_FEED) & F.col("content").isNotNull()).select(
        "object_key", "content"
    )


def unzip_members(archives: DataFrame) -> DataFrame:
    """One row per file member of each archive: path, uncompressed size and bytes,
    and whether it is a '.shp' layer.  An unreadable archive gives no rows."""
    return archives.select("object_key", "content").mapInPandas(_members_of, _MEMBER_SCHEMA)


_ATTR_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    ]
)


def _attrs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for key, content in zip(pdf["object_key"], pdf["content"]):
            rows = [(key, record_no, attrs) for record_no, attrs in layer_records(content)]
            yield pd.DataFrame(rows, columns=_ATTR_SCHEMA.names)


def read_shapefile_attrs(archives: DataFrame) -> DataFrame:
    """Attribute records of the first layer (by name) of each archive, as text maps.

    Records flagged deleted are skipped but still count in ``record_no``.
    Archives without a layer or its '.dbf' table, and damaged ones, give no rows.
    """
    return archives.select("object_key", "content").mapInPandas(_attrs_of, _ATTR_SCHEMA)


_POLYGON_SCHEMA = T.StructType(
    [
        *_ATTR_SCHEMA.fields,
        *(T.StructField(c, T.DoubleType()) for c in ("min_lon", "min_lat", "max_lon", "max_lat")),
        T.StructField("edges", T.BinaryType()),
    ]
)


def _polygons_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for key, content in zip(pdf["object_key"], pdf["content"]):
            polygons = layer_polygons(content)
            rows = []
            for record_no, attrs in layer_records(content):
                edges = polygons.get(record_no)
                if edges is not None:
                    (west, south), (east, north) = edges[:, :2].min(axis=0), edges[:, :2].max(axis=0)
                    rows.append((key, record_no, attrs, west, south, east, north, edges.tobytes()))
            yield pd.DataFrame(rows, columns=_POLYGON_SCHEMA.names)


def read_polygons(archives: DataFrame) -> DataFrame:
    """The records of ``read_shapefile_attrs`` that have a polygon, with its bounds and edges.

    ``edges`` holds four doubles for each edge of any of its rings: longitude and
    latitude where it starts and where it ends.
    """
    return archives.select("object_key", "content").mapInPandas(_polygons_of, _POLYGON_SCHEMA)


def _archive_reason(content: pd.Series) -> pd.Series:
    out = []
    for c in content:
        members = zip_members(bytes(c)) if c is not None else []
        if c is None:
            out.append(None)
        elif members is None:
            out.append("zip")
        elif not any(is_layer(name) for name, _ in members):
            out.append("no_layer")
        else:
            out.append(None)
    return pd.Series(out, dtype="object")


archive_reason = F.pandas_udf(_archive_reason, T.StringType()).asNondeterministic()


def _of_feed(feed: str) -> Column:
    """The content of usable rows of a feed; NULL for others, so that only it reaches Python."""
    return F.when((F.col("feed") == feed) & (F.col("http_status") == 200), F.col("content"))


def bronze_rejects(objects: DataFrame) -> DataFrame:
    """Landing objects that cannot be loaded, each with the first reason that applies."""
    empty = F.col("content").isNull() | (F.octet_length("content") == 0)
    judged = objects.select(
        "object_key",
        "feed",
        "http_status",
        empty.alias("_empty"),
        json_kind(_of_feed(DROUGHT_FEED)).alias("_json"),
        archive_reason(_of_feed(COUNTY_FEED)).alias("_archive"),
    )
    kind = F.col("_json")
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), F.lit("status"))
        .when(F.col("_empty"), F.lit("empty"))
        .when(kind == "invalid", F.lit("json"))
        .when(kind.isin("value", "empty_value"), F.lit("shape"))
        .when(kind == "empty_array", F.lit("no_records"))
        .otherwise(F.col("_archive"))
    )
    return judged.select("object_key", "feed", "http_status", reason.alias("reason")).where("reason is not null")


def land_raw(objects: DataFrame) -> DataFrame:
    """Successful, non-empty payloads as bronze rows stamped by feed and file date.

    A drought payload must also be valid UTF-8 JSON holding a non-empty
    value; archive bytes are kept as they are.  One row per kept object.
    """
    ok = objects.where(
        (F.col("http_status") == 200) & F.col("content").isNotNull() & (F.octet_length("content") > 0)
    )
    landed = ok.select(
        "object_key",
        "feed",
        F.to_date("requested_at").alias("file_date"),
        "content",
        json_kind(_of_feed(DROUGHT_FEED)).alias("_json"),
    )
    return landed.where((F.col("feed") != DROUGHT_FEED) | F.col("_json").isin("array", "value")).drop("_json")
