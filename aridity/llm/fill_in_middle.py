"""Fill-in-the-middle training texts: cut a text in three and let a model write the middle last.

A text is laid out once, in its own order, with a sentinel before each of its three
parts.  Exchanging two neighbouring blocks then gives the order to train on: reversing each
block and after that both together swaps them in place.  The same exchange with the block
lengths taken from the sentinels restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType(
    [
        StructField("text", StringType()),
        StructField("form", StringType()),
        StructField("n_units", LongType()),
        StructField("prefix_chars", LongType()),
        StructField("middle_chars", LongType()),
    ]
)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class MiddleFormat:
    """How texts are cut and marked.

    ``changed`` and ``suffix_first`` are percentages: of texts that are rearranged at all,
    and of those among them whose suffix comes before the prefix (form spm, otherwise psm).
    ``seed`` gives other cuts for another pass over the same documents.
    """

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"
    changed: int = 90
    suffix_first: int = 20
    seed: int = 1

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        if len(set(marks)) < 3 or any(m[:1] in other[1:] or not m for m in marks for other in marks):
            # Otherwise a mark could be read across the border of another one and the text.
            raise ValueError("sentinels must differ, and none may hold the first character of another further on")

    def marked(self, text: bytes) -> bool:
        return self.prefix in text or self.suffix in text or self.middle in text


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Swap the neighbouring blocks [start, border) and [border, end) by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, border), (border, end), (start, end)):
        half = (b - a) // 2
        left = view[a : a + half].copy()
        view[a : a + half] = view[b - half : b][::-1]
        view[b - half : b] = left[::-1]


def unit_starts(text: bytes) -> np.ndarray:
    """Where cuts may fall in UTF-8 text: before each run of ASCII letters and any other character."""
    data = np.frombuffer(text, np.uint8)
    letter = _LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def characters(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearrange(text: bytes, doc_id: int | None, fmt: MiddleFormat) -> tuple[bytes, str, int, int | None, int | None]:
    """The training text, its form, the number of units, and the characters of prefix and middle."""
    starts = unit_starts(text)
    n = len(starts)
    digest = hashlib.sha256(f"{fmt.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chance % 100 >= fmt.changed or fmt.marked(text):
        return text, "plain", n, None, None
    low, high = (int(starts[c]) if c < n else len(text) for c in sorted((first % (n + 1), second % (n + 1))))
    sizes = [characters(text[:low]), characters(text[low:high])]
    buffer = bytearray(text)
    # Later places first: prefix, middle and suffix in their own order, each behind its sentinel.
    buffer[high:high], buffer[low:low], buffer[:0] = fmt.suffix, fmt.middle, fmt.prefix
    middle = len(fmt.prefix) + low
    suffix = middle + len(fmt.middle) + high - low
    suffix_first = order % 100 < fmt.suffix_first
    exchange(buffer, 0 if suffix_first else middle, suffix, len(buffer))
    return bytes(buffer), "spm" if suffix_first else "psm", n, *sizes


def restore(output: bytes, form: str, fmt: MiddleFormat) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        exchange(buffer, 0, buffer.index(fmt.prefix), len(buffer))
    else:
        exchange(buffer, buffer.index(fmt.suffix), buffer.index(fmt.middle), len(buffer))
    for mark in (fmt.prefix, fmt.middle, fmt.suffix):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def fill_in_middle(doc_id: Column, text: Column, fmt: MiddleFormat = MiddleFormat()) -> Column:
    """A struct for each whole text: the training ``text``, its ``form`` (plain, psm or spm),
    ``n_units``, and the code points of prefix and middle (NULL if plain).

    The cuts depend on ``doc_id`` and the seed alone, so repeated rows give the same result;
    a NULL id has cuts of its own.  NULL and empty texts, and those that hold a sentinel, stay plain.
    """

    @F.arrow_udf(SCHEMA)
    def code(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            rows = [rearrange(t.as_py() or b"", d.as_py(), fmt) for d, t in zip(ids, texts)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.StructArray.from_arrays([arrays[0].cast(pa.string()), *arrays[1:]], SCHEMA.names)

    return code(doc_id.cast("long"), text.cast("binary"))


def original_text(output: Column, form: Column, fmt: MiddleFormat = MiddleFormat()) -> Column:
    """The text from which ``fill_in_middle`` made ``output``; an empty one for NULL."""

    @F.arrow_udf(StringType())
    def code(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            texts = [restore(o.as_py() or b"", f.as_py() or "plain", fmt) for o, f in zip(outputs, forms)]
            yield pa.array(texts, pa.binary()).cast(pa.string())

    return code(output.cast("binary"), form)
