"""Byte-level BPE: encode text to token ids and decode ids to bytes.

Usual BPE merges neighbouring parts of a piece again and again, which takes
quadratic time on a long run without spaces.  Here the encoding is found from
the other end.  A token sequence is the result of the merges exactly when every
pair of neighbours is stable, that is, when merging the bytes of the two tokens
on their own gives the same two tokens back.  So the encoder walks over a piece,
takes the longest vocabulary entry that starts at the current byte and is stable
next to the previous token, and steps back when nothing fits.  Positions found
to be dead ends are never entered again, and the answer for a pair of tokens is
remembered, so the time is linear in the length of the piece.

The longest entries come from an Aho-Corasick pass over the piece.  Bytes are
written as Latin-1 characters for it, one character per byte.  Often the longest
entries taken one after the other are stable already, which is tried first.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pieces that are encoded on their own: words, contractions, numbers, other signs, white space.
# Words come first because most pieces are words; no contraction starts like one.
SPLIT_PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces whose ids a worker remembers, the longest piece worth remembering, and the token pairs
# whose answer is remembered.  At about 200 bytes each, these take up to 50 MB of a worker.
REMEMBERED_PIECES = 125_000
REMEMBERED_LENGTH = 60
REMEMBERED_PAIRS = 125_000


def parse_ranks(content: bytes) -> list[bytes]:
    """Tokens of a rank file (lines of base64 token and rank), in order of rank."""
    pairs = [line.split() for line in content.splitlines() if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class _PieceIds(dict):
    """Ids of each piece seen so far, as packed 32-bit integers; a new piece is encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._encode(piece.encode("utf-8").decode("latin-1"))).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class _StablePairs(dict):
    """Whether merging leaves two neighbouring tokens as they are (left -1: at the start of a piece)."""

    def __init__(self, merge, texts: list[str]):
        super().__init__()
        self._merge, self._texts = merge, texts

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        tokens = [t for t in pair if t >= 0]
        stable = self[pair] = self._merge("".join(self._texts[t] for t in tokens)) == tokens
        return stable


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings, given in order of rank."""

    def __init__(self, tokens: list[bytes], split_pattern: str = SPLIT_PATTERN):
        self._bytes = tokens
        texts = [t.decode("latin-1") for t in tokens]
        self._rank = {t: i for i, t in enumerate(texts)}
        self._size = [len(t) for t in tokens]
        self._matcher = ahocorasick.Automaton()
        for text, rank in self._rank.items():
            self._matcher.add_word(text, rank)
        self._matcher.make_automaton()
        # For each token the longest entry that starts it and is shorter, or -1.
        self._shorter = [
            next((self._rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self._rank), -1) for t in texts
        ]
        self._stable = _StablePairs(self._merge, texts)
        self._split = regex.compile(split_pattern)
        self._pieces = _PieceIds(self._encode_piece)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; control strings in it are ordinary text."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._split.findall(text))), np.int32)

    def decode(self, ids) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))

    def _merge(self, text: str) -> list[int]:
        """Plain merging, lowest rank first and leftmost among equals; used on one or two tokens."""
        parts, none = list(text), len(self._rank)
        while len(parts) > 1:
            ranked = [self._rank.get(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == none:
                break
            at = ranked.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self._rank[p] for p in parts]

    def _encode_piece(self, piece: str) -> list[int]:
        whole = self._rank.get(piece)
        if whole is not None:
            return [whole]
        stable, sizes, shorter = self._stable, self._size, self._shorter
        chosen = [token for _, token in self._matcher.iter_long(piece)]
        if all(map(stable.__getitem__, zip([-1, *chosen], chosen))):
            return chosen
        end = len(piece)
        longest = [-1] * (end + 1)
        for last, token in self._matcher.iter(piece):  # ends only grow, so the longest entry is kept last
            longest[last + 1 - sizes[token]] = token
        dead = bytearray(end + 1)
        chosen = []
        at, before, token = 0, -1, longest[0]
        while at < end:
            while token >= 0 and (dead[at + sizes[token]] or not stable[before, token]):
                token = shorter[token]
            if token >= 0:
                chosen.append(token)
                at += sizes[token]
                before, token = token, longest[at]
            elif chosen:
                dead[at] = 1
                last = chosen.pop()
                at -= sizes[last]
                before, token = chosen[-1] if chosen else -1, shorter[last]
            else:
                raise ValueError("the vocabulary lacks single bytes that occur in the text")
        return chosen


@lru_cache(maxsize=2)
def _codec(content: bytes) -> ByteBpe:
    """One codec per worker process and vocabulary, with the pieces it remembers."""
    return ByteBpe(parse_ranks(content))


class BpeColumns:
    """Column functions for one rank file, whose content travels to the workers once."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            self._content = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """array<int>: token ids of a text; a null text counts as empty and gives no ids."""
        content = self._content

        @F.pandas_udf("array<int>")
        def encode_text(texts: pd.Series) -> pd.Series:
            codec = _codec(content.value)
            return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

        return encode_text(text)

    def decode(self, ids: Column) -> Column:
        """binary: the bytes of a list of token ids; null ids give null."""
        content = self._content

        @F.pandas_udf("binary")
        def decode_ids(lists: pd.Series) -> pd.Series:
            codec = _codec(content.value)
            return pd.Series([None if i is None else codec.decode(i.tolist()) for i in lists], dtype=object)

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """struct<ids, decoded>: token ids of a text and the bytes that these stand for; a null text counts as empty."""
        content = self._content

        @F.pandas_udf("ids array<int>, decoded binary")
        def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
            codec = _codec(content.value)
            ids = [codec.encode(t or "") for t in texts]
            return pd.DataFrame({"ids": ids, "decoded": [codec.decode(i.tolist()) for i in ids]}, dtype=object)

        return encode_and_decode(text)
