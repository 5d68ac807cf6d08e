"""Finds documents that contain items of a benchmark, even with their parts reordered.

Words of both sides are hashed.  A document keeps only runs of words in which some
window of five words occurs in the benchmark: these hold every match there can be.
Documents and items that share a window are compared by greedy string tiling: the
longest common runs are marked first, without overlap, and the share of an item's
words that end up marked is its coverage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from aridity.llm.hashing import distinct, word_hashes
from aridity.llm.tables import stored

WINDOW = 5
MODULUS, BASE = (1 << 61) - 1, 1_000_003
MAX_FILTER_BITS = 24
GAP = 0  # between runs of words; no word has this hash

# ASCII punctuation counts as white space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text, whatever its case and punctuation."""
    return word_hashes(text.lower().encode().translate(_PLAIN) if text else b"") | np.uint64(1)


def windows(hashes: np.ndarray) -> np.ndarray:
    """A hash for each window of WINDOW words."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    found = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        found = (found ^ found >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n + i]
    return (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _rolled(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """(start, Karp-Rabin hash) of each run of ``size`` free words."""
    value, length, lead = 0, 0, pow(BASE, size - 1, MODULUS)
    for end, word in enumerate(words):
        if not free[end]:
            value, length = 0, 0
            continue
        if length == size:
            value = (value - words[end - size] * lead) % MODULUS
            length -= 1
        value, length = (value * BASE + word) % MODULUS, length + 1
        if length == size:
            yield end - size + 1, value


def tiled_words(item: list[int], text: list[int], least: int = WINDOW) -> int:
    """Words of ``item`` covered by its greedy tiling with runs of ``text``.

    Runs of at least ``least`` words are marked from the longest down, none
    overlapping another on either side.  Among runs of one length, the first in the
    item and then in the text is marked first.
    """
    free_item, free_text = [True] * len(item), [w != GAP for w in text]
    covered, size = 0, least
    while True:
        starts = defaultdict(list)
        for at, value in _rolled(text, free_text, size):
            starts[value].append(at)
        found, longest = [], size
        for i, value in _rolled(item, free_item, size):
            for j in starts.get(value, ()):
                k = 0
                while (
                    i + k < len(item) and j + k < len(text) and free_item[i + k] and free_text[j + k]
                    and item[i + k] == text[j + k]
                ):
                    k += 1
                if k >= longest:
                    longest = k
                    found.append((k, i, j))
        if not found:
            return covered
        for k, i, j in found:
            if k == longest and all(free_item[i : i + k]) and all(free_text[j : j + k]):
                free_item[i : i + k] = free_text[j : j + k] = [False] * k
                covered += k


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [plain_hashes(t) for t in batch.column("text").to_pylist()]
        arrays = [
            batch.column("item_id").cast(pa.int64()),
            pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())),
            pa.array([distinct(windows(w)).view(np.int64) for w in words], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=["item_id", "item", "seeds"])


def filled_slots(seeds: DataFrame, bits: int) -> np.ndarray:
    """One bit for each value of the first ``bits`` bits of a hash, set if a seed has it; 2 MB at most."""
    slot = F.shiftrightunsigned("seed", 64 - bits)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - bits}) & 63 as int))")
    words = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("filled")).toArrow()
    packed = np.zeros(1 << bits - 6, "<i8")
    packed[words["word"].to_numpy()] = words["filled"].to_numpy()
    return packed


def _runs(slots, bits: int):
    """Keeps the runs of each document that may match, and their windows' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(slots.value.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            ids, found = [], []
            for start in range(0, batch.num_rows, 256):
                doc_ids = batch.column("doc_id").slice(start, 256).to_pylist()
                for doc_id, text in zip(doc_ids, batch.column("text").slice(start, 256).to_pylist()):
                    words = plain_hashes(text)
                    seeds = windows(words)
                    hits = np.flatnonzero(known[seeds >> np.uint64(64 - bits)])
                    if not len(hits):
                        continue
                    held = np.zeros(len(words), bool)
                    for i in range(WINDOW):
                        held[hits + i] = True
                    at = np.flatnonzero(held)
                    cuts = np.flatnonzero(np.diff(at) > 1) + 1
                    ids.append(doc_id)
                    found.append((np.insert(words[at], cuts, GAP).view(np.int64), distinct(seeds[hits]).view(np.int64)))
            arrays = [pa.array(ids, pa.int64())] + [pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "runs", "seeds"])

    return run


@F.pandas_udf(LongType())
def _tiled(items: pd.Series, runs: pd.Series) -> pd.Series:
    unsigned = [(a.view(np.uint64).tolist(), b.view(np.uint64).tolist()) for a, b in zip(items, runs)]
    return pd.Series([tiled_words(a, b) for a, b in unsigned], dtype="int64")


def contaminated(docs: DataFrame, benchmark: DataFrame, *, min_coverage: float = 0.6) -> DataFrame:
    """(doc_id, item_id, covered_words, coverage) for each document and benchmark item
    (item_id, text) of which the document covers at least ``min_coverage``.

    Items under five words are too short to prove anything and match nothing, as do
    NULL and empty texts.  Rows that share an id are judged as one, by the best of them.
    """
    spark, longs = docs.sparkSession, ArrayType(LongType())
    schema = StructType([StructField("item_id", LongType()), StructField("item", longs), StructField("seeds", longs)])
    items = stored(benchmark.select("item_id", "text").mapInArrow(_hashed, schema), "benchmark-items")
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))

    # A filter of fixed size at most: a larger benchmark only lets more windows through to the join.
    bits = min(MAX_FILTER_BITS, max(16, math.ceil(math.log2(64 * max(1, seeds.count())))))
    slots = spark.sparkContext.broadcast(filled_slots(seeds, bits))
    schema = StructType([StructField("doc_id", LongType()), StructField("runs", longs), StructField("seeds", longs)])
    runs = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_runs(slots, bits), schema), "document-runs")

    pairs = runs.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "item_id").distinct()
    tiled = (
        pairs.join(runs.select("doc_id", "runs"), "doc_id")
        .join(items.select("item_id", "item"), "item_id")
        .select("doc_id", "item_id", F.size("item").alias("words"), _tiled.asNondeterministic()("item", "runs").alias("covered"))
    )
    best = tiled.groupBy("doc_id", "item_id").agg(
        F.max("covered").alias("covered_words"), F.max(F.col("covered") / F.col("words")).alias("coverage")
    )
    return best.where(F.col("coverage") >= min_coverage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = contaminated(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
