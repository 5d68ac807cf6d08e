"""Spelling variants: words one edit apart, and the frequent form that each rare one stands for.

The vocabulary is searched as a sorted list.  Neighbours in the list share their first
letters, so the rows of the edit matrix for these letters hold for all of them: they are
computed once for each range of words with a common start, letter by letter, and only
within the band of one edit.  A range is skipped as soon as its common start is more than one
edit away from the word sought.

One edit leaves the first or the last half of a word as it was.  The list is
therefore cut by first letters, and once more, with all words reversed, by last letters;
each part is searched by itself, from the end of the common half on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aridity.llm.tables import stored

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
KEY = 3  # letters by which the sorted list is cut
PART_WORDS = 20_000
MOST_COUNTED = 1_000_000
SOUGHT_AT_ONCE = 4_000


def vocabulary(docs: DataFrame, *, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the runs of Latin letters in all whole texts and how often each occurs.

    Only A-Z are lower-cased.  Words below ``least_length`` code points or ``least_count``
    occurrences are left out.  NULL and empty texts have no words; repeated rows count again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            kept = {w: n for w, n in seen.items() if len(w) >= least_length}
            return pa.record_batch({"word": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                seen.update(RUNS.findall((text.as_py() or b"").lower().decode()))
                if len(seen) > MOST_COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def common_start(length: int | np.ndarray) -> int | np.ndarray:
    """Letters that a word shares with any word one edit away, at its start or at its end."""
    return (length - 1) // 2


class SortedWords:
    """A sorted list of words as ranges with a common start, for every length of that start."""

    def __init__(self, words: list[str]):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        # Two characters that no word has end each word, so places just past its end can be read.
        self.letters = np.frombuffer("".join(w + "\0\0" for w in words).encode("utf-32-le"), np.uint32)
        self.starts = np.r_[0, np.cumsum(self.sizes + 2)[:-1]]
        shared = np.zeros(len(words), np.int64)  # letters in common with the word before
        alike, depth = np.arange(1, len(words)), 0
        while len(alike):
            same = self.letters[self.starts[alike] + depth] == self.letters[self.starts[alike - 1] + depth]
            alike = alike[same & (self.sizes[alike] > depth)]
            shared[alike] += 1
            depth += 1
        # first[d]: the first word of each range whose words have the same first d letters.
        # inner[d]: where the ranges of d + 1 letters within each of these begin and end.
        self.first, self.inner = [np.zeros(min(1, len(words)), np.int64)], []
        long_enough = np.arange(len(words))
        ends = np.full(len(self.first[0]), len(words))
        while len(self.first[-1]):
            depth = len(self.first)
            long_enough = long_enough[self.sizes[long_enough] >= depth]
            first = long_enough[shared[long_enough] < depth]
            self.inner.append((np.searchsorted(first, self.first[-1]), np.searchsorted(first, ends)))
            self.first.append(first)
            # A range ends with the last word that is long enough before the next range.
            last = np.searchsorted(long_enough, np.r_[first[1:], len(words)][: len(first)]) - 1
            ends = long_enough[last] + 1

    def one_edit_away(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word sought, word found) by their places in the list, exactly one edit apart.

        Only words that share the first ``common_start`` letters are found.
        """
        begin = common_start(self.sizes[sought])
        word, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Cells of the edit matrix: the common start against one letter less, as many, and one more.
        less, equal, more = (np.zeros(0, np.uint8) for _ in range(3))
        found = []
        for depth in range(int(begin.min()) if len(sought) else 0, len(self.first) - 1):
            new = sought[begin == depth]
            if len(new):
                word = np.r_[word, new]
                node = np.r_[node, np.searchsorted(self.first[depth], new, "right") - 1]
                one = np.ones(len(new), np.uint8)
                less, equal, more = np.r_[less, one], np.r_[equal, one - 1], np.r_[more, one]
            elif not len(word) and not (begin > depth).any():
                break
            low, high = self.inner[depth]
            fan = (high - low)[node]
            at = np.repeat(np.arange(len(word)), fan)
            node = np.arange(len(at)) - np.repeat(np.cumsum(fan) - fan, fan) + low[node][at]
            letter = self.letters[self.starts[self.first[depth + 1][node]] + depth]
            word, less, equal, more = word[at], less[at], equal[at], more[at]
            place = self.starts[word] + depth
            less = np.minimum(less + (letter != self.letters[place - 1]), equal + 1)
            equal = np.minimum(np.minimum(equal + (letter != self.letters[place]), more + 1), less + 1)
            more = np.minimum(more + (letter != self.letters[place + 1]), equal + 1)
            near = np.minimum(np.minimum(less, equal), more) <= 1
            word, node, less, equal, more = word[near], node[near], less[near], equal[near], more[near]
            whole = self.first[depth + 1][node]
            left = self.sizes[word] - self.sizes[whole]
            edits = np.where(left == 0, equal, np.where(left == 1, more, less))
            hit = (self.sizes[whole] == depth + 1) & (np.abs(left) <= 1) & (edits == 1)
            found.append((word[hit], whole[hit]))
            # Ranges that go on beyond one letter more than the word has are too far away.
            near = self.sizes[word] > depth
            word, node, less, equal, more = word[near], node[near], less[near], equal[near], more[near]
        return tuple(np.concatenate(p) for p in zip(*found)) if found else (word, node)


def _search(rows: pa.Table) -> pa.Table:
    """For each word of a part that has near words in it: their number and the most frequent one."""
    rows = rows.sort_by("word")
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    asks, listed, turned = rows["asks"].to_numpy(), rows["listed"].to_numpy(), rows["turned"][0].as_py()
    ordered, sought = SortedWords(words), np.flatnonzero(asks)
    columns: list[tuple] = []
    for at in range(0, len(sought), SOUGHT_AT_ONCE):
        word, other = ordered.one_edit_away(sought[at : at + SOUGHT_AT_ONCE])
        word, other = word[listed[other]], other[listed[other]]
        if turned and len(word):
            # Words that also share their first letters are found in the list that isn't reversed.
            heads = common_start(ordered.sizes[word]).tolist()
            new = np.array([words[a][-h:] != words[b][-h:] for a, b, h in zip(word.tolist(), other.tolist(), heads)])
            word, other = word[new], other[new]
        best: dict[int, tuple[int, str]] = {}
        for a, n, b in zip(word.tolist(), counts[other].tolist(), other.tolist()):
            rank = (-n, words[b][::-1] if turned else words[b])
            if a not in best or rank < best[a]:
                best[a] = rank
        number = np.bincount(word, minlength=len(words)) if len(word) else []
        columns += [(words[a][::-1] if turned else words[a], int(number[a]), *best[a]) for a in best]
    word, near, rank, form = zip(*columns) if columns else ([],) * 4
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, k) for c, k in zip((word, near, rank, form), kinds)], ["word", "n_near", "rank", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for the words of a vocabulary (word, n) with others one edit away.

    ``best`` holds the most frequent of these as (rank, form), the rank being its n below
    zero; of equally frequent ones, the first in code-point order.
    """
    turned = F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")
    both = words.select("word", "n", turned)
    both = both.select(F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")).alias("word"), "n", "turned")
    both = both.withColumn("key", F.substring("word", 1, KEY))
    large = both.groupBy("turned", "key").agg(F.ceil(F.count("*") / PART_WORDS).cast("int").alias("cuts")).where("cuts > 1")
    cut = both.join(large, ["turned", "key"], "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    # A start that very many words share is cut into pieces, and each piece is searched for the words of every other.
    cut = cut.withColumn("own", F.pmod(F.xxhash64("word"), "cuts").cast("int"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
    sides = F.when(
        F.col("own") == F.col("other"), F.array(F.struct("own", "other", F.lit(True).alias("asks"), F.lit(True).alias("listed")))
    ).otherwise(
        F.array(
            F.struct("own", "other", F.lit(True).alias("asks"), F.lit(False).alias("listed")),
            F.struct(F.col("other").alias("own"), F.col("own").alias("other"), F.lit(False).alias("asks"), F.lit(True).alias("listed")),
        )
    )
    parts = cut.select("word", "n", "turned", "key", F.explode(sides).alias("side")).select("word", "n", "turned", "key", "side.*")
    bins = words.count() // PART_WORDS + 1
    batch = F.pmod(F.xxhash64("key"), F.lit(bins)).alias("batch")
    found = parts.groupBy("turned", batch, "own", "other").applyInArrow(
        _search, "word string, n_near long, rank long, form string"
    )
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) lead to in the end; they must have no cycle."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = stored(roots.join(ahead, "root", "left"), "spelling-roots")
        roots = moved.select("word", F.coalesce("beyond", "root").alias("root"))
        if moved.where("beyond is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, *, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of all texts, each with the frequent spelling it seems to stand for.

    Returns (word, n, n_near, form, form_n, root): how often the word occurs, how many words are one
    edit away, the most frequent of these if it is at least ``ratio`` times as frequent (else NULL,
    as is its count), and the word that forms lead to in the end, the word itself without a form.
    Words are those of ``vocabulary``; without any, there are no rows.
    """
    if least_length < 2 * KEY + 1 or ratio < 2:
        raise ValueError(f"words need {2 * KEY + 1} letters, and forms twice the occurrences, at least")
    words = stored(vocabulary(docs, least_length=least_length, least_count=least_count), "vocabulary")
    near = near_words(words)
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
