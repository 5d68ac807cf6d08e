"""URL fetches over file:// URLs, and the bronze landing rules against a plain
Python reading of every landing object."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

from aridity.jobs.common import read_input
from aridity.sources.fetch import fetch_payloads
from aridity.sources.landing import bronze_rejects, land_raw


def test_fetch_file_urls(spark):
    folder = tempfile.mkdtemp(prefix="fetch-")
    good, bad = os.path.join(folder, "good.json"), os.path.join(folder, "bad.json")
    with open(good, "w") as f:
        json.dump([{"fips": "06001"}], f)
    with open(bad, "w") as f:
        f.write("<html>made-up error page</html>")
    urls = [f"file://{good}", f"file://{bad}", f"file://{folder}/missing.json", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r for r in fetch_payloads(df).collect()}
    assert set(got) == set(urls[:3])
    assert got[urls[0]].status == 200 and json.loads(got[urls[0]].content) == [{"fips": "06001"}]
    assert got[urls[0]].error is None
    assert got[urls[1]].content is None and "JSON" in got[urls[1]].error
    assert got[urls[2]].content is None and got[urls[2]].error
    raw = {r.url: r for r in fetch_payloads(df, expect_json=False).collect()}
    assert raw[urls[1]].content.startswith(b"<html>")


def _python_reason(feed, status, content):
    if status != 200:
        return "status"
    if content is None or len(content) == 0:
        return "empty"
    if feed == "drought":
        try:
            value = json.loads(bytes(content).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            return "json"
        if not isinstance(value, list):
            return "shape"
        if not value:
            return "no_records"
        return None
    try:
        names = [i.filename for i in zipfile.ZipFile(io.BytesIO(bytes(content))).infolist()]
    except zipfile.BadZipFile:
        return "zip"
    return None if any(n.lower().endswith(".shp") for n in names) else "no_layer"


def _python_kept(feed, status, content):
    if status != 200 or content is None or len(content) == 0:
        return False
    if feed != "drought":
        return True
    try:
        return bool(json.loads(bytes(content).decode("utf-8")))
    except (ValueError, UnicodeDecodeError):
        return False


def test_bronze_rules_against_python(spark, odd, sf001):
    for folder in (odd, sf001):
        objects = read_input(spark, folder, "landing_objects")
        rows = objects.collect()
        want_rejects = {
            r.object_key: reason
            for r in rows
            if (reason := _python_reason(r.feed, r.http_status, r.content)) is not None
        }
        got_rejects = {r.object_key: r.reason for r in bronze_rejects(objects).collect()}
        assert got_rejects == want_rejects
        want_kept = {r.object_key for r in rows if _python_kept(r.feed, r.http_status, r.content)}
        assert {r.object_key for r in land_raw(objects).collect()} == want_kept
