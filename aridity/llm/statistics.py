"""Statistics of whole texts: words, symbols, letter case and repetition.

Words are maximal runs of characters other than the space and the five ASCII
control characters tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_upper",
    "n_lower",
    "n_digits",
    "n_marks",
    "n_lines",
]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words lying in a window of ``window`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total, covered = 0, 0
    for at, w in enumerate(windows):
        if found[w] > 1:
            total += at + window - max(at, covered)
            covered = at + window
    return total


def _without(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; NULL counts as an empty text."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    return (
        len(words),
        len(text) - _without(data, SPACES),
        _without(data, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        _without(data, UPPER),
        _without(data, LOWER),
        _without(data, DIGITS),
        _without(data, b"!?"),
        len(lines),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")


# A filter on a count must not make Spark run the function a second time.
_counts_once = _counts.asNondeterministic()


def text_counts(text: Column) -> Column:
    """A struct with the fields of COUNTS for each whole text."""
    return _counts_once(text)
