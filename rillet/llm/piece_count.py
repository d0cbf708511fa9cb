"""Token counts under a word-piece vocabulary, without building the pieces.

Word-piece splitting takes the longest vocabulary entry at the start of a word,
then the longest continuation entry after it, and so on.  Restarting the search
after each piece reads some characters many times.  The automaton here reads
each character once: a trie of the vocabulary in which every node also knows
where to go on when the next character does not fit (its failure link) and how
many pieces are complete by then (its popped count).
"""

from __future__ import annotations

import re
from collections import deque
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rillet.llm.byte_bpe import parse_ranks

# A word is a run of word characters or one other visible character.
WORD = re.compile(r"\w+|[^\w\s]")

REMEMBERED_WORDS = 250_000
REMEMBERED_LENGTH = 60
_NONE = -1


class PieceCounter:
    """Counts the greedy longest-match pieces of words.

    ``pieces`` holds word starts as they are and continuations behind the
    ``continuation`` mark, as in word-piece vocabularies.  A word that cannot be
    split counts as one unknown token.
    """

    def __init__(self, pieces, continuation: str = "##"):
        self._next: list[dict[str, int]] = [{}]
        complete = {self._add(p) for p in pieces if p}
        self._inner = self._add(continuation)
        self._complete = complete
        self._fail = [_NONE] * len(self._next)
        self._popped = [0] * len(self._next)
        self._link()
        # The mark alone leads to the continuation root without completing a piece.
        self._mark = continuation
        self._mark_count = self._count_by_search(continuation, set(pieces)) if continuation else 0

    def _add(self, piece: str) -> int:
        node = 0
        for c in piece:
            if c not in self._next[node]:
                self._next[node][c] = len(self._next)
                self._next.append({})
            node = self._next[node][c]
        return node

    def _link(self) -> None:
        """Failure links and popped counts, in order of depth below the two roots."""
        waiting = deque(dict.fromkeys([0, self._inner]))
        while waiting:
            parent = waiting.popleft()
            for c, node in self._next[parent].items():
                if node == self._inner:
                    continue
                waiting.append(node)
                if node in self._complete:
                    self._fail[node], self._popped[node] = self._inner, 1
                    continue
                to, popped = self._fail[parent], self._popped[parent]
                while to != _NONE and c not in self._next[to]:
                    popped += self._popped[to]
                    to = self._fail[to]
                if to != _NONE:
                    self._fail[node], self._popped[node] = self._next[to][c], popped

    def _count_by_search(self, word: str, pieces: set[str]) -> int:
        """The same count by searching from every start; for the continuation mark alone."""
        at = count = 0
        while at < len(word):
            mark = self._mark if at else ""
            end = next((e for e in range(len(word), at, -1) if mark + word[at:e] in pieces), None)
            if end is None:
                return _NONE
            at, count = end, count + 1
        return count

    def count(self, word: str) -> int:
        """Number of pieces of a word, or -1 when it cannot be split."""
        if word == self._mark and word:
            return self._mark_count
        following, fail, popped = self._next, self._fail, self._popped
        node = count = 0
        for c in word:
            while c not in following[node]:
                if fail[node] == _NONE:
                    return _NONE
                count += popped[node]
                node = fail[node]
            node = following[node][c]
        while node != self._inner and word:
            if fail[node] == _NONE:
                return _NONE
            count += popped[node]
            node = fail[node]
        return count


class _WordCounts(dict):
    """Piece counts of the words seen so far."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self._counter = counter

    def __missing__(self, word: str) -> int:
        count = self._counter.count((" " + word).encode("utf-8").decode("latin-1"))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=2)
def _word_counts(content: bytes) -> _WordCounts:
    """Counts under a byte-level rank file: entries with a leading space start words, others continue them."""
    texts = [t.decode("latin-1") for t in parse_ranks(content)]
    return _WordCounts(PieceCounter([t if t[0] == " " else "##" + t for t in texts if t]))


def piece_counts(spark: SparkSession, rank_file: str, text: Column) -> Column:
    """struct<n_words, n_tokens, n_unknown> of a whole text under a byte-level vocabulary.

    Every word is looked up behind one space.  A word that the vocabulary cannot
    spell counts as one token and as unknown.  A null or blank text has no words.
    """
    with open(rank_file, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long")
    def count_pieces(texts: pd.Series) -> pd.DataFrame:
        counts = _word_counts(content.value)
        rows = []
        for t in texts:
            found = list(map(counts.__getitem__, WORD.findall(t or "")))
            unknown = found.count(_NONE)
            rows.append((len(found), sum(found) + 2 * unknown, unknown))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"])

    return count_pieces(text)
