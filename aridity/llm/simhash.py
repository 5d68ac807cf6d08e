"""Near-duplicates by SimHash fingerprints of 64 bits that differ in three bits at most.

Two such fingerprints have a value in the middle: one bit from the one and two from the
other at most.  Every fingerprint therefore stands for itself and its variants, and
fingerprints that share a variant are compared.  The bits form two classes, even and odd
places; of three differing bits two lie in one class, so variants of two bits are
needed within a class only, which halves them.

Only the leading bits of variants are shuffled, since variants that differ further on go
to the same place; the rest are made there.  Leading bits that too many fingerprints
share take in more bits, until the groups are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from aridity.llm.components import components
from aridity.llm.tables import stored

BITS = 64
STEP = 16  # leading bits taken in at once
EVEN = 0x5555555555555555
MOST_VARIANTS = 2_000_000  # in a group of variants with equal leading bits, and on average in a task's batch
SEED = 42
BLOCK = 100_000


def fingerprint(text: bytes, width: int = 3) -> int:
    """Bits that are set in over half the hashes of a text's word shingles, as an unsigned number."""
    words = text.lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(width, len(words))
    starts = (ends - sizes)[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        part = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def simhash(text: Column, width: int = 3) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number; 0 for texts without words and NULL."""

    @F.arrow_udf(LongType())
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py() or b"", width) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return code(text.cast("binary"))


def flips(places: range, left: int, only: int | None = None) -> list[int]:
    """Masks of up to ``left`` of the places; two at once have the same parity, ``only`` if given."""
    own = [p for p in places if only is None or p % 2 == only]
    pairs = [1 << p | 1 << q for p, q in combinations(own, 2) if p % 2 == q % 2]
    return [0] + [1 << p for p in own] * (left > 0) + pairs * (left > 1)


def variants(prints: np.ndarray, heads: np.ndarray, rest: int) -> tuple[np.ndarray, np.ndarray]:
    """All variants with the given leading bits, and the number of the fingerprint each belongs to."""
    if not rest:
        return heads, np.arange(len(prints))
    low = np.uint64(rest)
    changed = (prints >> low) ^ heads
    base = heads << low | prints & np.uint64((1 << rest) - 1)
    used = np.bitwise_count(changed)
    odd = (changed & np.uint64(EVEN)) == 0  # ``rest`` is even, so places keep their parity
    found, owners = [], []
    for chosen, masks in (
        (used == 0, flips(range(rest), 2)),
        ((used == 1) & ~odd, flips(range(rest), 1, 0)),
        ((used == 1) & odd, flips(range(rest), 1, 1)),
        (used == 2, [0]),
    ):
        at = np.flatnonzero(chosen)
        found.append((base[at, None] ^ np.array(masks, np.uint64)).ravel())
        owners.append(np.repeat(at, len(masks)))
    return np.concatenate(found), np.concatenate(owners)


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node that links (a, b) lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _meet(rest: int):
    """Links between fingerprints that share a variant, a tree for each group that hangs together."""

    def links(rows: pa.Table) -> pa.Table:
        prints = np.ascontiguousarray(rows["print"].to_numpy()).view(np.uint64)
        heads = np.ascontiguousarray(rows["head"].to_numpy()).view(np.uint64)
        found, owner = variants(prints, heads, rest)
        order = np.argsort(found)
        found, owner = found[order], prints[owner[order]]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        sizes = np.diff(first, append=len(found))
        # A member one bit away is within three bits of all others; those two bits away may not be.
        near = np.where(np.bitwise_count(found ^ owner) <= 1, np.arange(len(found)), len(found))
        near = np.minimum.reduceat(near, first)
        usable = (sizes > 1) & (near < len(found))
        centre = owner[np.repeat(np.where(usable, near, 0), sizes)]
        linked = np.repeat(usable, sizes) & (centre != owner)
        linked &= np.bitwise_count(centre ^ owner) <= 3
        nodes, places = np.unique(np.r_[centre[linked], owner[linked]], return_inverse=True)
        half = len(places) // 2
        root = nodes[smallest_reachable(places[:half], places[half:], len(nodes))]
        keep = root != nodes
        return pa.table({"a": root[keep].view(np.int64), "b": nodes[keep].view(np.int64)})

    return links


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``print``, distinct) within three bits.

    Groups hang together just as if every close pair were linked.
    """
    rows, links = prints.select("print", F.lit(0).cast("long").alias("head")), None
    masks = F.array(*(F.lit(m).cast("long") for m in flips(range(STEP), 2)))
    for rest in range(BITS - STEP, -1, -STEP):
        own = F.shiftrightunsigned("print", rest)
        head = F.shiftleft("head", STEP).bitwiseOR(own.bitwiseAND(F.lit((1 << STEP) - 1)).bitwiseXOR(F.col("mask")))
        changed = own.bitwiseXOR(F.col("head"))
        even = F.bit_count(changed.bitwiseAND(F.lit(EVEN)))
        used = F.bit_count(changed)
        rows = rows.select("print", "head", F.explode(masks).alias("mask")).select("print", head.alias("head"))
        rows = rows.where((used <= 1) | ((used == 2) & (even != 1)))
        made = F.when(used == 0, len(flips(range(rest), 2))).when(used == 1, rest // 2 + 1).otherwise(1)
        groups = rows.groupBy("head").agg(F.sum(made).alias("made"), F.count("*").alias("members")).where("members > 1")
        groups = stored(groups.select("head", "made"), "variant-groups")
        large = F.col("made") > MOST_VARIANTS if rest else F.lit(False)
        total = groups.where(~large).agg(F.sum("made")).first()[0] or 0
        bins = total // MOST_VARIANTS + 1
        ready = rows.join(groups.where(~large), "head", "left_semi")
        batch = F.pmod(F.xxhash64("head"), F.lit(bins)).alias("batch")
        found = stored(ready.groupBy(batch).applyInArrow(_meet(rest), "a long, b long").distinct(), "close-prints")
        links = found if links is None else links.unionByName(found)
        if groups.where(large).isEmpty():
            return links
        rows = stored(rows.join(groups.where(large), "head", "left_semi"), "variants-of-large-groups")
    return links


def similar_fingerprints(docs: DataFrame, *, width: int = 3) -> DataFrame:
    """Components of documents whose fingerprints differ in three bits or fewer.

    Returns (doc_id, fingerprint, component_id) for every row: the fingerprint as a signed
    number, and the smallest doc_id reachable by links.  NULL, empty and blank texts have
    fingerprint 0 and are linked like any other.  Repeated rows are each returned; rows
    without a doc_id take part, but name no component while another row in it has an id.
    """
    printed = stored(docs.select("doc_id", simhash(F.col("text"), width).alias("print")), "fingerprints")
    prints = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = components(close_links(prints)).withColumnRenamed("node", "print")
    named = prints.join(labels, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = stored(named, "named-fingerprints")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    where = named.join(smallest, "component").select("print", "component_id")
    return printed.join(where, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
