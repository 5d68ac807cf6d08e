"""Byte-pair encoding in batched numpy merge rounds, and decoding.

The symbols of many words lie in one flat array.  Each round finds the lowest-rank
pair of every unfinished word and merges it wherever it occurs in that word; ranks
are found by binary search over the sorted keys of all pairs.  The results are those
of the ``tokenizers`` library for a tokenizer file of this kind: NFC, white space
and letter case normalised, words split by a pattern, byte-level symbols with a
word-end suffix, and special tokens kept whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

LAST_LATIN = "\u024f"
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class BpeCoder:
    """Encodes and decodes with the content of a tokenizer file (JSON)."""

    def __init__(self, tokenizer_json: str, max_cached: int = 400_000):
        spec = json.loads(tokenizer_json)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.library = Tokenizer.from_str(tokenizer_json)
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self.byte_of = {s: b for b, s in enumerate(symbols)}
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.max_cached = max_cached
        self.cache: dict[bytes, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids (uint32, little-endian) of each non-empty word, given as its UTF-8 bytes."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(symbols), NO_RANK)
        same = np.flatnonzero(owner[:-1] == owner[1:])
        rank[same] = self._rank(symbols[same], symbols[same + 1])
        done_symbols, done_owner = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(rank, starts)
            if (lowest == NO_RANK).any():
                finished = np.repeat(lowest == NO_RANK, lengths)
                done_symbols.append(symbols[finished])
                done_owner.append(owner[finished])
                open_ = ~finished
                symbols, owner, rank = symbols[open_], owner[open_], rank[open_]
                keep = lowest != NO_RANK
                lowest, lengths = lowest[keep], lengths[keep]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a run of one repeated symbol, pairs overlap: take every other, from the left.
            first = np.r_[True, np.diff(hits) != 1]
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            gone = np.zeros(len(symbols), bool)
            gone[hits + 1] = True
            stays = ~gone
            at = hits - np.arange(len(hits))  # where the merged symbols are after removal
            symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
            rank[at] = NO_RANK
            before = at[at > 0] - 1
            rank[before] = NO_RANK
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[before] = True
            changed = np.flatnonzero(changed[:-1])
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        flat, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        ids = flat[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owner, minlength=len(words)))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _words(self, part: str) -> list[bytes]:
        """The normalised words of a text without special tokens.

        Beyond Latin letters, Unicode's classes and compositions change between
        versions, so there the library's own normaliser and splitter decide.
        """
        if max(part) <= LAST_LATIN:
            return [w.encode() for w in self.pattern.findall(part.lower())]
        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
        return [bytes(map(self.byte_of.__getitem__, w)) for w, _ in split]

    def _pieces(self, chunk: bytes) -> list[bytes | int]:
        """The words of a chunk of text, and ids in place of special tokens."""
        text = chunk.decode()
        if not self.special or not self.special_pattern.search(text):
            return self._words(text)
        found: list[bytes | int] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found += self._words(part)
        return found

    def learn_chunks(self, chunks: Iterable[bytes]) -> None:
        """Encode chunks of text without white space that aren't cached yet."""
        new = [c for c in chunks if c not in self.cache]
        pieces = [self._pieces(c) for c in new]
        words = list({p for ps in pieces for p in ps if isinstance(p, bytes)})
        ids = dict(zip(words, self.merge_words(words)))
        for chunk, ps in zip(new, pieces):
            self.cache[chunk] = b"".join(
                ids[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in ps
            )

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids (uint32) of each whole text; NULL counts as empty."""
        # White space in ASCII separates words in any case; bytes.split() cuts at just that.
        chunks = [t.encode().split() if t else [] for t in texts]
        distinct = set().union(*chunks) if chunks else set()
        if len(self.cache) + len(distinct) > self.max_cached:
            self.cache = {}
        self.learn_chunks(distinct)
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, c)), "<u4") for c in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, one space apart, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_and_decode(text: Column, tokenizer_json: str) -> Column:
    """A struct for each whole text: its token ``ids`` and the text ``decoded`` from them.

    NULL and empty texts have no ids and decode to an empty text.
    """
    schema = StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    @F.arrow_udf(schema)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = BpeCoder(tokenizer_json)
        for texts in batches:
            ids = [i for at in range(0, len(texts), 500) for i in coder.encode(texts.slice(at, 500).to_pylist())]
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            flat = pa.array(np.concatenate(ids).astype(np.int32) if ids else [], pa.int32())
            decoded = pa.array(map(coder.decode, ids), pa.string())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, flat), decoded], ["ids", "decoded"])

    return code(text)
