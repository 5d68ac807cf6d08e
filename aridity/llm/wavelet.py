"""Token ids in a wavelet matrix: one bit-plane per bit of an id, with rank counts.

The top bit of every id is stored in order; ids are then stably split by that bit,
zeros first, and the next bit is stored in the new order, and so on.  A count of
ones before every block of each plane lets one compressed file answer which token
is at a position, how often a token occurs in a range, and where.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from aridity.llm.tables import stored

BLOCK_BITS = 4096
SLICE = 2000  # texts encoded at once


class WaveletMatrix:
    """Succinct sequence of ids below ``2 ** levels``."""

    def __init__(self, length: int, planes: list[bytes]):
        self.length, self.planes = length, planes
        self.bits = [np.frombuffer(p, np.uint8) for p in planes]
        self.blocks = []
        for bits in self.bits:
            starts = np.arange(0, len(bits), BLOCK_BITS // 8)
            ones = np.add.reduceat(np.bitwise_count(bits), starts, dtype=np.int64) if len(bits) else starts
            self.blocks.append(np.r_[0, np.cumsum(ones)])
        self.zeros = [length - int(b[-1]) for b in self.blocks]

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        """The matrix of ``ids`` (unsigned, each below ``2 ** levels``)."""
        planes = []
        for level in reversed(range(levels)):
            ones = (ids >> level & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def _bit(self, level: int, at: int) -> int:
        return int(self.bits[level][at >> 3]) >> (at & 7) & 1

    def _rank(self, level: int, end: int) -> int:
        """Ones of a plane before position ``end``."""
        block = end // BLOCK_BITS
        first, last = block * BLOCK_BITS // 8, end >> 3
        ones = int(self.blocks[level][block]) + int(np.bitwise_count(self.bits[level][first:last]).sum(dtype=np.int64))
        rest = int(self.bits[level][last]) & (1 << (end & 7)) - 1 if end & 7 else 0
        return ones + rest.bit_count()

    def _select(self, level: int, bit: int, count: int) -> int:
        """Position of the ``count``-th (from 0) occurrence of ``bit`` in a plane."""
        low, high = 0, self.length
        while low < high:
            mid = (low + high) // 2
            ones = self._rank(level, mid + 1)
            if (ones if bit else mid + 1 - ones) > count:
                high = mid
            else:
                low = mid + 1
        return low

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            bit = self._bit(level, at)
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end``."""
        if token >> len(self.planes):
            return 0
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def find(self, token: int, nth: int = 0) -> int:
        """Position of the token's ``nth`` occurrence (from 0), or -1."""
        if not 0 <= nth < self.count(token):
            return -1
        at = self._range(token, self.length)[0] + nth
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def to_array(self) -> np.ndarray:
        """All ids in order, undoing the splits from the last plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.length, kind)
        for level, bits in reversed(list(enumerate(self.bits))):
            ones = np.unpackbits(bits, count=self.length, bitorder="little").astype(bool)
            merged = np.empty_like(values)
            merged[~ones] = values[: self.zeros[level]]
            merged[ones] = values[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
            values = merged
        return values.astype(np.uint32)


SHARD_SCHEMA = StructType(
    [
        StructField("part", IntegerType()),
        StructField("shard", IntegerType()),
        StructField("n_ids", LongType()),
        StructField("doc_ids", ArrayType(LongType())),
        StructField("doc_sizes", ArrayType(LongType())),
        StructField("planes", BinaryType()),
    ]
)


def write_shards(
    encoded: DataFrame, path: str, encode, *, end_id: int, levels: int = 16, shard_ids: int = 2_000_000
) -> None:
    """Write documents' token ids to ``path``, a Parquet file for each shard.

    ``encoded`` has doc_id and text; ``encode`` is called once in each task and
    returns a function from an array of texts to their ids.  Documents lie in
    ascending doc_id order (NULL first, equal ids by text), each followed by ``end_id``; NULL
    and empty texts have just that.  A shard ends with the document that brings it
    to ``shard_ids``, so memory is bounded by that and the longest document.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), encode()
        end = np.array([end_id], np.uint32)
        number, docs, rows, held = 0, [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(rows)
            if len(ids) and int(ids.max()) >> levels:
                raise ValueError(f"ids need more than {levels} bits")
            matrix = WaveletMatrix.build(ids.astype(np.uint16 if levels <= 16 else np.uint32), levels)
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            sizes = [len(r) + 1 for r in rows[::2]]
            values = [part, number, len(ids), docs, sizes, b"".join(matrix.planes)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds)], names=SHARD_SCHEMA.names
            )

        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for start in range(0, len(doc_ids), SLICE):
                part_ids = doc_ids[start : start + SLICE]
                for doc, ids in zip(part_ids, encoder(texts.slice(start, SLICE))):
                    docs.append(doc)
                    rows += [ids, end]
                    held += len(ids) + 1
                    if held >= shard_ids:
                        yield flush()
                        number, docs, rows, held = number + 1, [], [], 0
        if rows:
            yield flush()

    ordered = encoded.select("doc_id", "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option(
        "compression", "zstd"
    ).parquet(path)


def open_shard(n_ids: int, planes: bytes, levels: int = 16) -> WaveletMatrix:
    """A shard's wavelet matrix from the columns of its file."""
    size = (n_ids + 7) // 8
    return WaveletMatrix(n_ids, [planes[i * size : (i + 1) * size] for i in range(levels)])


def shard_starts(shards: DataFrame) -> DataFrame:
    """(part, shard, before): the number of ids in all shards before each one.

    Totals are summed by part first, so that the running sum over the whole corpus
    has one row for each part.
    """
    sizes = shards.select("part", "shard", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inside = sizes.select("part", "shard", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("own"))
    return inside.join(parts, "part").select("part", "shard", (F.col("base") + F.col("own")).alias("before"))


def map_shards(shards: DataFrame, digest, schema: StructType, *, levels: int = 16) -> DataFrame:
    """Rows made from every document of a shard table, read back from its bit-planes.

    ``digest`` takes (doc_id, start, ids) and returns a tuple of ``schema``; ``start``
    is the number of ids of all documents before this one.
    """
    placed = shards.join(stored(shard_starts(shards), "shard-starts"), ["part", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                ids = open_shard(one["n_ids"], one["planes"], levels).to_array()
                ends = np.cumsum(one["doc_sizes"])
                starts = [0, *ends[:-1].tolist()]
                rows = [
                    digest(d, one["before"] + a, ids[a:b]) for d, a, b in zip(one["doc_ids"], starts, ends.tolist())
                ]
                columns = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(zip(*rows), schema.fields)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return placed.select("before", "n_ids", "doc_ids", "doc_sizes", "planes").mapInArrow(read, schema)


class LibraryEncoder:
    """Token ids of whole texts by the ``tokenizers`` library, each distinct word once.

    For tokenizers that drop white space, lower-case letters and end a word where an ASCII letter
    meets another ASCII character: there, a text's ids are those of its parts.  Parts go to the library
    together, with a control character of one token between them; those that contain it go
    alone.  Texts that contain a special token are encoded whole.  The ids of words are kept while
    they are in use: a full cache becomes the older one, which words in use leave again.
    """

    END = "\x01"
    WORD_END = r"([a-z])([!-@\[-`{-~])"

    def __init__(self, tokenizer_json: str, max_cached: int = 500_000):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = "|".join(re.escape(t.lower()) for t in special)
        (self.end_id,) = self._ids([self.END])[0]
        self.max_cached, self.cache, self.older = max_cached, {}, {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if self.END in w]
        self.cache.update(zip(alone, (ids.tobytes() for ids in self._ids(alone))))
        words = [w for w in words if self.END not in w] if alone else words
        groups = [words[i : i + 200] for i in range(0, len(words), 200)]
        for group, ids in zip(groups, self._ids([f" {self.END} ".join(g) for g in groups])):
            data, cuts = ids.tobytes(), (4 * np.flatnonzero(ids == self.end_id)).tolist()
            self.cache.update(zip(group, (data[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(data)]))))

    def __call__(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        marked = np.flatnonzero(pc.match_substring_regex(lower, self.special).to_numpy(zero_copy_only=False))
        if len(marked):
            lower = pc.if_else(pc.match_substring_regex(lower, self.special), "", lower)
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, self.WORD_END, r"\1 \2"))
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.cache) > self.max_cached:
            self.cache, self.older = {}, self.cache
        new = [w for w in words if w not in self.cache]
        self.cache.update((w, self.older[w]) for w in new if w in self.older)
        self._learn([w for w in new if w not in self.older])
        found = [self.cache[w] for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        index = coded.indices.to_numpy()
        ends = np.r_[0, np.cumsum(sizes[index])]
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[index] - ends[:-1], sizes[index])
        ids = np.frombuffer(b"".join(found), "<u4")[at]
        bounds = ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        result = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, own in zip(marked, self._ids([texts[int(i)].as_py() for i in marked])):
            result[i] = own
        return result


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> LibraryEncoder:
    """The encoder of a Python worker, which keeps its words from one task to the next."""
    return LibraryEncoder(tokenizer_json)
