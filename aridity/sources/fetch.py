"""Fetch a table of URLs in parallel, one row of (status, payload, error) per request.

Requests are spread over tasks by URL hash and fetched with a small thread
pool inside each task.  A response other than 200, or a body that is not
JSON when JSON is expected, gives no payload; failures are reported per row,
never raised.  Because a task can be re-run, fetched payloads should be
landed once (see the bronze landing) and read from there.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# (url, timeout seconds, headers) -> (status or None, body bytes or None)
Transport = Callable[[str, float, dict], tuple]

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)


def urllib_transport(url: str, timeout: float, headers: dict) -> tuple:
    """HTTP(S) and file:// through the standard library; the status of a file read is 200."""
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read()
    except urllib.error.HTTPError as e:
        return e.code, None


def _fetch_one(url: str, transport: Transport, timeout: float, headers: dict, expect_json: bool) -> tuple:
    try:
        status, body = transport(url, timeout, headers)
    except Exception as e:  # network and decoding failures are data, not job failures
        return url, None, None, f"{type(e).__name__}: {e}"
    if status != 200:
        return url, status, None, f"status {status}"
    if expect_json:
        try:
            json.loads(body.decode("utf-8"))
        except (ValueError, UnicodeDecodeError, AttributeError) as e:
            return url, status, None, f"undecodable JSON: {type(e).__name__}"
    return url, status, body, None


def fetch_payloads(
    requests: DataFrame,
    url_col: str = "url",
    *,
    expect_json: bool = True,
    accept: str = "application/json",
    timeout: float = 30.0,
    threads: int = 8,
    tasks: int = 32,
    keep: Sequence[str] = (),
    transport: Transport = urllib_transport,
) -> DataFrame:
    """Fetch every distinct request once; returns (url, status, content, error) and the columns ``keep``.

    The URLs are dealt to ``tasks`` tasks, each with ``threads`` requests at a time.
    """
    headers = {"Accept": accept} if accept else {}

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                urls = list(pdf["url"])
                rows = list(pool.map(lambda u: _fetch_one(u, transport, timeout, headers, expect_json), urls))
                fetched = pd.DataFrame(rows, columns=FETCH_SCHEMA.names)
                yield pd.concat([fetched, pdf[list(keep)].reset_index(drop=True)], axis=1)

    wanted = requests.select(F.col(url_col).alias("url"), *keep).where(F.col("url").isNotNull()).distinct()
    schema = T.StructType([*FETCH_SCHEMA.fields, *(wanted.schema[k] for k in keep)])
    return wanted.repartition(tasks, "url").mapInPandas(fetch_partition, schema)


def as_landing_objects(fetched: DataFrame, feed: str) -> DataFrame:
    """Fetched requests that kept ``landing_key`` and ``requested_at``, as rows of the landing area."""
    return fetched.select(
        F.col("landing_key").alias("object_key"),
        F.lit(feed).alias("feed"),
        "requested_at",
        F.col("status").alias("http_status"),
        "content",
    )
