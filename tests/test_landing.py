"""Landing-area readers on objects built by the test (all contents invented)."""

from __future__ import annotations

import datetime as dt
import io
import json
import struct
import zipfile

from aridity.sources.landing import (
    bronze_rejects,
    latest_file,
    land_raw,
    read_json_payloads,
)

SCHEMA = "object_key string, feed string, url string, requested_at timestamp_ntz, http_status int, modified_at timestamp_ntz, content binary"


def dbf(fields, records, deleted=()):
    """A dBase III table: fields are (name, width); records are lists of text."""
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(w for _, w in fields)
    out = bytearray(struct.pack("<BBBBIHH20x", 3, 125, 1, 1, len(records), header_len, record_len))
    for name, width in fields:
        out += struct.pack("<11sc4xBB14x", name.encode(), b"C", width, 0)
    out += b"\r"
    for i, rec in enumerate(records):
        out += b"*" if i in deleted else b" "
        for (_, width), text in zip(fields, rec):
            out += text.encode("utf-8").ljust(width, b" ")[:width]
    out += b"\x1a"
    return bytes(out)


def archive(records, deleted=(), layer="sub/layer.shp", extra=(), fields=(("NAMELSAD", 40), ("INTPTLAT", 12), ("INTPTLON", 13))):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("sub/", b"")
        if layer:
            z.writestr(layer, b"\x00" * 100)
            z.writestr(layer[:-4] + ".dbf", dbf(fields, records, deleted))
        z.writestr("README.txt", b"made up for the test")
        for name, data in extra:
            z.writestr(name, data)
    return buf.getvalue()


def obj(key, feed, content, status=200, modified=dt.datetime(2025, 1, 1), requested=dt.datetime(2025, 1, 1)):
    return (key, feed, "https://example.invalid/x", requested, status, modified, content)


def test_json_payloads_one_line_and_pretty_give_same_rows(spark):
    recs = [{"mapDate": "2025-01-07T00:00:00", "fips": 6003, "county": "Birch County", "state": "CA", "dsci": 135.7,
             "statisticFormatID": 1}, 5, None, {"fips": "06001", "county": "Alder County"}]
    one = json.dumps(recs).encode()
    pretty = json.dumps(recs, indent=2).encode()
    df = spark.createDataFrame(
        [obj("d/CA/a.json", "drought", one), obj("d/CA/b.json", "drought", pretty),
         obj("d/CA/c.json", "drought", b'[{"fips": 1'), obj("d/CA/d.json", "drought", b'{"fips": 1}')],
        SCHEMA,
    )
    rows = read_json_payloads(df).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.object_key, []).append(tuple(r)[1:])
    assert sorted(by_key) == ["d/CA/a.json", "d/CA/b.json"]
    assert sorted(by_key["d/CA/a.json"]) == sorted(by_key["d/CA/b.json"])
    first = sorted(by_key["d/CA/a.json"])[0]
    assert first == (0, "2025-01-07T00:00:00", "6003", "Birch County", "CA", "135.7", "1")
    assert sorted(r[0] for r in by_key["d/CA/a.json"]) == [0, 3]


def test_rejects_and_land_raw(spark):
    good_zip = archive([["Alder County", "+37.5", "-122.0"]])
    rows = [
        obj("d/CA/ok.json", "drought", b'[{"fips": "1"}]'),
        obj("d/CA/empty_array.json", "drought", b"[]"),
        obj("d/CA/broken.json", "drought", b"[{"),
        obj("d/CA/object.json", "drought", b'{"a": 1}'),
        obj("d/CA/html.json", "drought", b"<html>503</html>"),
        obj("d/CA/failed.json", "drought", None, status=503, modified=None),
        obj("d/CA/nobytes.json", "drought", b""),
        obj("g/CA/ok.zip", "county_gis", good_zip),
        obj("g/CA/bad.zip", "county_gis", b"PK\x03\x04 truncated"),
        obj("g/CA/nolayer.zip", "county_gis", archive([], layer=None)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    reasons = {r.object_key: r.reason for r in bronze_rejects(df).collect()}
    assert reasons == {
        "d/CA/empty_array.json": "no_records",
        "d/CA/broken.json": "json",
        "d/CA/object.json": "shape",
        "d/CA/html.json": "json",
        "d/CA/failed.json": "status",
        "d/CA/nobytes.json": "empty",
        "g/CA/bad.zip": "zip",
        "g/CA/nolayer.zip": "no_layer",
    }
    kept = {r.object_key for r in land_raw(df).collect()}
    assert kept == {"d/CA/ok.json", "d/CA/object.json", "g/CA/ok.zip", "g/CA/bad.zip", "g/CA/nolayer.zip"}


def test_empty_landing_area_is_an_error(spark):
    import pytest

    from aridity.sources.landing import EmptyLandingArea

    df = spark.createDataFrame([obj("d/CA/x.json", "drought", None, status=404, modified=None)], SCHEMA)
    with pytest.raises(EmptyLandingArea):
        latest_file(df)
