"""Small corpora built by the tests themselves."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, alphabet: str = "abcdefghij") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(alphabet, k=r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """A function from (doc_id, text) or (doc_id, text, lang) rows to a documents table."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", None, len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS)

    return make


ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "été \U0001f600 café", "x" * 200_000, "a b " * 30_000]
