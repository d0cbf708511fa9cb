"""Token ids and token counts against a public tokenizer library and against plain searches."""

import os
import random

import tiktoken
from pyspark.sql import functions as F

from rillet.llm.byte_bpe import SPLIT_PATTERN, BpeColumns, ByteBpe, parse_ranks
from rillet.llm.piece_count import PieceCounter, piece_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _texts():
    random.seed(3)
    parts = ["a", "aa", "the", " ", "\n", "é", "日本", "1", "'s", "!!", "\t", "ing", "🙂", "\x1c", "A", "<|endoftext|>"]
    made = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(300)]
    return [*made, "", "a" * 30_000, "ab" * 10_000, " " * 500]


def test_ids_equal_those_of_the_public_library():
    with open(RANKS, "rb") as f:
        tokens = parse_ranks(f.read())
    ours = ByteBpe(tokens)
    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for text in _texts():
        ids = ours.encode(text).tolist()
        assert ids == theirs.encode_ordinary(text)
        assert ours.decode(ids).decode() == text


def test_columns_take_nulls(spark):
    bpe = BpeColumns(spark, RANKS)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "thé end")], "doc_id long, text string")
    encoded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    got = {r.doc_id: (len(r.ids), bytes(r.back)) for r in encoded.select("*", bpe.decode(F.col("ids")).alias("back")).collect()}
    assert got[1] == got[2] == (0, b"") and got[3][1] == "thé end".encode()
    both = {r.doc_id: r.r for r in docs.select("doc_id", bpe.round_trip(F.col("text")).alias("r")).collect()}
    assert {i: (len(r.ids), bytes(r.decoded)) for i, r in both.items()} == got
    counts = {r.doc_id: tuple(r.c) for r in docs.select("doc_id", piece_counts(spark, RANKS, F.col("text")).alias("c")).collect()}
    assert counts[1] == counts[2] == (0, 0, 0) and counts[3][0] == 2 and counts[3][2] == 0


def test_piece_counts_equal_greedy_search():
    pieces = {"a", "b", "ab", "abc", "abcd", "##b", "##c", "##bc", "##d", "##cd", "##bcd", "##dabc", "#", "##a", "###"}
    counter = PieceCounter(sorted(pieces))

    def greedy(word):
        at = count = 0
        while at < len(word):
            mark = "##" if at else ""
            end = next((e for e in range(len(word), at, -1) if mark + word[at:e] in pieces), None)
            if end is None:
                return -1
            at, count = end, count + 1
        return count

    random.seed(5)
    for _ in range(5_000):
        word = "".join(random.choices("abcd#e", weights=[9, 9, 9, 9, 3, 1], k=random.randint(1, 12)))
        assert counter.count(word) == greedy(word), word
