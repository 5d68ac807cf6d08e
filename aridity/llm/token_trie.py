"""Token counts of texts under a unigram language model of subword pieces.

A text's words are its pre-tokens.  Each new word is inserted in a trie, whose
nodes keep the best score of segmenting the path from the root to them and the
number of pieces that takes, so a prefix that many words share is scored once.
The count at a word's last node is the word's number of tokens.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

WORD_START = "▁"


def ranked_pieces(model_file: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary's pieces.

    Pieces are in order of frequency, so the piece of rank r gets Zipf's weight 1/r.
    Control, unknown and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_file=model_file)
    kept = [
        p.id_to_piece(i)
        for i in range(p.get_piece_size())
        if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))
    ]
    total = math.log(sum(1 / r for r in range(1, len(kept) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(kept, 1)}


class TokenTrie:
    """Best segmentations of words, shared by prefix.

    A character that no piece covers is written as its UTF-8 bytes, each a token
    less likely than any piece.  Equal scores go to the segmentation with fewer
    tokens.  Past ``max_nodes`` nodes the trie starts anew, which bounds memory
    and changes no count.
    """

    def __init__(self, pieces: dict[str, float], max_nodes: int = 1_200_000):
        self.max_nodes = max_nodes
        # Every ending of a piece, with the score of those endings that are pieces.
        self.endings: dict[str, float | None] = {p[i:]: None for p in pieces for i in range(len(p))}
        self.endings.update(pieces)
        self.byte_score = min(pieces.values(), default=0.0) - 5.0
        self._clear()

    def _clear(self) -> None:
        self.children: dict[int, int] = {}
        self.scores, self.counts = array("d", [0.0]), array("l", [0])
        self.terminals: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Number of tokens of a word."""
        known = self.terminals.get(word)
        if known is None:
            if len(self.scores) > self.max_nodes:
                self._clear()
            known = self.terminals[word] = self._insert(WORD_START + word)
        return known

    def _insert(self, marked: str) -> int:
        children, scores, counts, endings = self.children, self.scores, self.counts, self.endings
        node, path_scores, path_counts = 0, [0.0], [0]
        for end, char in enumerate(marked, 1):
            key = node << 21 | ord(char)
            node = children.get(key, 0)
            if not node:
                size = len(char.encode("utf-8", "replace"))
                best, fewest = path_scores[-1] + size * self.byte_score, path_counts[-1] + size
                start = end - 1
                while start >= 0 and (score := endings.get(marked[start:end], 1.0)) != 1.0:
                    if score is not None:
                        total = path_scores[start] + score
                        if total > best or total == best and path_counts[start] < fewest:
                            best, fewest = total, path_counts[start] + 1
                    start -= 1  # until no longer piece ends here either
                node = children[key] = len(scores)
                scores.append(best)
                counts.append(fewest)
            path_scores.append(scores[node])
            path_counts.append(counts[node])
        return path_counts[-1]


def token_counts(text: Column, pieces: dict[str, float]) -> Column:
    """Number of tokens of each whole text; 0 for NULL, empty and blank texts."""

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = TokenTrie(pieces)
        for texts in batches:
            yield pd.Series([sum(map(trie.count, t.split())) if t else 0 for t in texts], dtype="int64")

    return count(text)
