"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from prefixes of the shingle sets, rare shingles first.  A text
similar to another can lack only a small share of its shingles (a tenth at 90 %), so one
more than that many rare shingles are enough to meet.  Where a text has too few rare ones, its
prefix goes on into shingles that are frequent in the corpus.  Those are spread over
classes and indexed as pairs within a class, which few unrelated texts share; each
class costs one more shingle of prefix.  Every candidate is verified on whole sets.

Copies of one set are a single node of the search.  In a group of texts that share a
signature, each is first compared with the group's most ordinary member; after that,
only texts still in different components are compared, behind an exact bound on
their difference from 512-bit parity maps, and in one of the groups that they share
rather than in all.  Groups too large for one task are compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from aridity.llm.components import components
from aridity.llm.hashing import distinct, mix, word_hashes
from aridity.llm.tables import stored

MAP_WORDS = 8  # 64-bit words of a parity map
MAPS = [f"map_{i}" for i in range(MAP_WORDS)]
WIDE_BITS = 1 << 12  # of the second map, kept for sets that fill the first one
WIDE_FROM = 1000
CLASS_SIZE = 32  # set sizes per class of frequent shingles, at the lower end of a level
BLOCK_ROWS = 2000
FREQUENT = 8  # documents that share a frequent shingle, at least
FILTER_BITS = 1 << 27  # of the map of frequent shingles: 16 MB at any size of corpus
EARLIER = 8  # signatures of a set that are remembered to tell repeated pairs
CHUNK = 2_000_000


def shingles(text: str | None, width: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; ASCII letters in lower case.

    A text with fewer words than ``width`` has its whole sequence as one shingle.
    """
    words = word_hashes(text.encode().lower() if text else b"")
    if 0 < len(words) < width:
        width = len(words)
    found = words[: max(0, len(words) - width + 1)]
    for i in range(1, width):
        found = mix(found) + words[i : i + len(found)]
    return distinct(mix(found))


def _texts(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(batch.column(c).slice(start, 256).to_pylist() for c in columns))


def _batch(columns: dict[str, np.ndarray | list], schema: StructType) -> pa.RecordBatch:
    kinds = {LongType: pa.int64(), BinaryType: pa.binary()}
    arrays = [pa.array(columns[f.name], kinds[type(f.dataType)]) for f in schema.fields]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def _longs(*names: str) -> StructType:
    return StructType([StructField(n, LongType()) for n in names])


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur more than once, and how often."""
    values = np.sort(values)
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    counts = np.diff(starts, append=len(values))
    return values[starts[counts > 1]], counts[counts > 1]


SURVEY = _longs("doc_id", "node", "n", *MAPS, "shingle", "seen").add("wide", BinaryType())


def parity_map(found: np.ndarray, bits: int) -> np.ndarray:
    """Bits that are set where an odd number of shingles falls.

    Two sets' maps differ in no more bits than the sets do in shingles.
    """
    counts = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool))


def survey(width: int) -> Callable:
    """A row for each document (its set's hash, size and parity map), and rows of
    shingles that several documents of a chunk share, with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, held, size = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            maps = np.array([d[3] for d in docs], np.int64).reshape(len(docs), MAP_WORDS)
            columns = dict(zip(["doc_id", "node", "n"], zip(*(d[:3] for d in docs))))
            columns |= {m: maps[:, i] for i, m in enumerate(MAPS)}
            none = [None] * len(docs)
            yield _batch(columns | {"shingle": none, "seen": none, "wide": [d[4] for d in docs]}, SURVEY)
            shared, counts = _repeated(np.concatenate(held))
            none = [None] * len(shared)
            columns = dict.fromkeys(["doc_id", "node", "n", *MAPS, "wide"], none)
            yield _batch(columns | {"shingle": shared.view(np.int64), "seen": counts}, SURVEY)

        for doc_id, text in _texts(batches, ["doc_id", "text"]):
            found = shingles(text, width)
            node = np.int64(np.uint64(xxh3_64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None
            wide = parity_map(found, WIDE_BITS).tobytes() if len(found) >= WIDE_FROM else None
            docs.append((doc_id, node, len(found), parity_map(found, 64 * MAP_WORDS).view(np.int64), wide))
            held.append(found)
            size += len(found)
            if size >= CHUNK or len(docs) >= 20_000:
                yield from flush()
                docs, held, size = [], [], 0
        if docs:
            yield from flush()

    return run


def frequent_shingles(surveyed: DataFrame) -> np.ndarray:
    """A map of the shingles that FREQUENT documents or more share, as far as the survey saw them.

    It has a bit for each place that a shingle's hash picks, so a rare shingle may be taken for a
    frequent one.  That only orders the prefixes, and any order gives the same links.
    """
    counts = surveyed.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    at = F.shiftright(F.col("shingle").bitwiseAND(F.lit(FILTER_BITS - 1)), 6).alias("at")
    bit = F.expr("shiftleft(1L, cast(shingle & 63 AS int))")
    rows = counts.where(F.col("seen") >= FREQUENT).groupBy(at).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS >> 6, np.uint64)
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return found


def is_frequent(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    at = found & np.uint64(FILTER_BITS - 1)
    return (frequent[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def signatures(found: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Signatures of a set, and its number of rare shingles.

    Two sets that are similar enough share one signature at least.
    """
    n = len(found)
    least = -(-percent * n // 100)
    needed = n - least + 1
    common = is_frequent(found, frequent)
    n_rare = n - int(common.sum())
    rare = found[~common][:needed]
    if len(rare) == needed:
        return rare, n_rare
    signed, rest = [rare], found[common]
    for level in range(least.bit_length() - 1, n.bit_length()):
        classes = max(1, 2**level // CLASS_SIZE)
        own = (mix(rest) >> np.uint64(17)) % np.uint64(classes)
        firsts = np.zeros(len(rest), bool)
        firsts[np.unique(own, return_index=True)[1]] = True
        end = int(np.searchsorted(np.cumsum(~firsts), needed - len(rare))) + 1
        order = np.argsort(own[:end], kind="stable")
        tokens, own = rest[:end][order], own[:end][order]
        for gap in range(1, end):
            same = own[gap:] == own[:-gap]
            if not same.any():
                break
            signed.append(mix(mix(tokens[:-gap][same]) + tokens[gap:][same] + np.uint64(level)))
    return np.concatenate(signed), n_rare


def only_equal(n: int, percent: int) -> bool:
    """Whether a set of ``n`` shingles is too small to be similar to one with a shingle more."""
    return 100 * n < percent * (n + 1)


SIGNED = _longs("signature", "node", "rare")


def _sign(width: int, percent: int, frequent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, rows, size, seen = frequent.value, [], 0, set()

        def flush() -> pa.RecordBatch:
            sizes = [len(r[0]) for r in rows]
            columns = {"signature": np.concatenate([r[0] for r in rows]).view(np.int64)}
            for i, name in enumerate(["node", "rare"], 1):
                columns[name] = np.repeat(np.array([r[i] for r in rows], np.int64), sizes)
            return _batch(columns, SIGNED)

        for (text,) in _texts(batches, ["text"]):
            found = shingles(text, width)
            if not len(found) or only_equal(len(found), percent):
                continue
            node = np.uint64(xxh3_64_intdigest(found.tobytes())).view(np.int64)
            if node in seen:
                continue
            if len(seen) == 500_000:
                seen.clear()
            seen.add(node)
            signed, rare = signatures(found, common, percent)
            rows.append((signed, node, rare))
            size += len(signed)
            if size >= 100_000:
                yield flush()
                rows, size = [], 0
        if rows:
            yield flush()

    return run


def shared_signatures(signed: DataFrame) -> DataFrame:
    """(signature, node, members, pivot) of signatures that several nodes have.

    Of signatures with the same members, one is enough.  All signatures are shuffled
    once; only shared ones go on.
    """
    group = Window.partitionBy("signature")
    # Copies in other tasks were signed again.
    rows = signed.repartition("signature").groupBy("signature", "node").agg(F.min("rare").alias("rare"))
    rows = rows.select(
        "signature",
        "node",
        F.count("*").over(group).alias("members"),
        F.bit_xor(F.xxhash64("node")).over(group).alias("who"),
        F.min(F.struct("rare", "node")).over(group)["node"].alias("pivot"),
    )
    rows = stored(rows.where("members > 1"), "shared-signatures")
    kept = rows.groupBy("members", "who").agg(F.min("signature").alias("signature")).select("signature")
    return stored(rows.drop("who").join(kept, "signature"), "distinct-groups")


def _similar(width: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        pairs = []
        for a, b, text_a, text_b in _texts(batches, ["a", "b", "text_a", "text_b"]):
            if a != last:
                last, left = a, shingles(text_a, width)
            right = shingles(text_b, width)
            both = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * both >= percent * (len(left) + len(right) - both):
                pairs.append((a, b))
        yield _batch({"a": [p[0] for p in pairs], "b": [p[1] for p in pairs]}, _longs("a", "b"))

    return run


def _may_be_similar(percent: int) -> Callable:
    """Drops pairs whose wide maps differ too much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = []
        for a, b, n, wide_a, wide_b in _texts(batches, ["a", "b", "both", "wide_a", "wide_b"]):
            if wide_a and wide_b:
                apart = np.bitwise_count(np.frombuffer(wide_a, np.uint64) ^ np.frombuffer(wide_b, np.uint64))
                if (100 + percent) * int(apart.sum()) > (100 - percent) * n:
                    continue
            pairs.append((a, b))
        yield _batch({"a": [p[0] for p in pairs], "b": [p[1] for p in pairs]}, _longs("a", "b"))

    return run


def near_duplicates(docs: DataFrame, *, percent: int = 90, width: int = 3) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns (doc_id, n_shingles, component_id) for every row; the component is the
    smallest doc_id reachable by links.  NULL, empty and blank texts have no shingle and
    form components of their own.  Repeated rows are each returned.  Sets are told apart
    by 64-bit hashes.
    """
    texts = docs.select("doc_id", "text")
    surveyed = stored(texts.mapInArrow(survey(width), SURVEY), "shingle-survey")
    counted = surveyed.where("shingle is null").select("doc_id", "node", "n", *MAPS)
    nodes = (
        counted.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), *(F.first(m).alias(m) for m in MAPS))
    )
    nodes = stored(nodes, "nodes")
    wide = surveyed.where("node is not null").select("node", "n", "wide").dropDuplicates(["node"])
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(surveyed))
    shared = shared_signatures(texts.select("text").mapInArrow(_sign(width, percent, frequent), SIGNED))

    def apart(a: str, b: str):
        return sum((F.bit_count(F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))) for m in MAPS), F.lit(0))

    def may_link(a: str, b: str):
        """Sizes and parity maps allow the similarity; a map differs in no more bits than its sets in shingles."""
        x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
        return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & (
            (100 + percent) * apart(a, b) <= (100 - percent) * (x + y)
        )

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar, from their whole texts."""
        pairs = stored(pairs.select("a", "b").distinct(), "candidates")
        for side in "ab":
            known = wide.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("wide").alias(f"wide_{side}"))
            pairs = pairs.join(known, side)
        pairs = pairs.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("both"), "wide_a", "wide_b")
        pairs = stored(pairs.mapInArrow(_may_be_similar(percent), _longs("a", "b")), "close-candidates")
        involved = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
        ids = stored(nodes.join(involved, "node").select("node", F.col("first_id").alias("doc_id")), "candidate-ids")
        bodies = stored(texts.join(ids, "doc_id").dropDuplicates(["node"]).select("node", "text"), "candidate-texts")
        left = bodies.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
        right = bodies.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
        joined = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
        return stored(joined.mapInArrow(_similar(width, percent), _longs("a", "b")), "verified-links")

    to_pivot = shared.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    sized = nodes.select("node", "n", *MAPS)
    close = (
        to_pivot.join(sized.alias("x"), F.col("a") == F.col("x.node"))
        .join(sized.alias("y"), F.col("b") == F.col("y.node"))
        .where(may_link("x", "y"))
    )
    links = verified(close)
    first = components(links)

    rest = shared.select("signature", "members", "node").join(first, "node", "left")
    rest = rest.withColumn("component", F.coalesce("component", "node"))
    split = (
        rest.groupBy("signature")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("signature")
    )
    before = Window.partitionBy("node").orderBy("signature").rowsBetween(-EARLIER, -1)
    rest = rest.join(split, "signature").withColumn("earlier", F.collect_list("signature").over(before))
    rest = stored(rest.join(nodes.select("node", "n", *MAPS), "node"), "split-groups")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    own, every = F.pmod(F.xxhash64("node"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    a = rest.select("*", own.alias("i"), every.alias("j")).alias("a")
    b = rest.select("*", own.alias("j"), every.alias("i")).alias("b")
    crossing = a.join(
        b,
        (F.col("a.signature") == F.col("b.signature"))
        & (F.col("a.i") == F.col("b.i"))
        & (F.col("a.j") == F.col("b.j"))
        & (F.col("a.component") < F.col("b.component"))
        & may_link("a", "b")
        # A pair that shares an earlier signature is compared there.
        & ~F.arrays_overlap("a.earlier", "b.earlier"),
    )
    more = verified(crossing.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    final = components(links.unionByName(more))

    named = nodes.select("node", "first_id").join(final, "node", "left")
    named = named.select("node", "first_id", F.coalesce("component", "node").alias("component"))
    named = stored(named, "named-nodes")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    where = named.select("node", "component").join(smallest, "component").select("node", "component_id")
    return counted.join(where, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each component: the rows of its smallest doc_id, one if repeated.

    Rows without a doc_id can't be told apart and stay.
    """
    gone = near_duplicates(docs, **options).where("doc_id != component_id").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))
