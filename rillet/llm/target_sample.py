"""A sample of documents that resembles a target text, by importance resampling.

Every run of consecutive words of a text is hashed into one of a fixed number of
buckets.  A bucket's gain is the log ratio of its smoothed share in the target to its
share in all documents, and a document's weight is the sum of the gains of its
features, looked up in one array.  Gumbel noise on the weights turns the top k
into a sample without replacement.

The cutoff of the top k is found without sorting all documents.  In each round every
partition names the median of its remaining keys; the median of these, weighted by
how many keys each partition has left, has at least a quarter of all remaining
keys on either side, so at least that share is ruled out.  Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.plain_words import LETTERS_AND_DIGITS, plain_words
from rillet.operators.index import add_row_index

BUCKETS = 10_000

# Lengths of the runs of words that count as features.
SHORTEST_RUN, LONGEST_RUN = 1, 1

# Shorter documents are weighed, but not drawn.
LEAST_WORDS = 20

# Share of the long enough documents that is drawn, in percent.
DRAWN_PERCENT = 10

SEED = 2024

# With at most this many keys left, the cutoff is read off on the driver.
FEW_KEYS = 10_000

_LAST_ID = (1 << 63) - 1


def feature_buckets(words: list[bytes], shortest: int = SHORTEST_RUN, longest: int = LONGEST_RUN) -> np.ndarray:
    """Bucket of every run of ``shortest`` to ``longest`` words, repeats included."""
    runs = (words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(shortest, longest + 1))
    return np.fromiter(map(crc32, chain.from_iterable(runs)), np.int64) % BUCKETS


def count_features(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Number of features in each bucket over all rows; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found += np.bincount(feature_buckets(plain_words(value.as_py(), LETTERS_AND_DIGITS)), minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": found[used]})

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted:
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the raw text, rounded down."""
    all_raw, all_target = int(raw.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_raw / ((s + 1) * all_target) for s, t in zip(raw.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel_noise(doc_id: str | None, seed: int = SEED) -> int:
    """Thousandths of standard Gumbel noise, a fixed function of the id and the seed."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weigh(gains: np.ndarray, doc_id: Column, text: Column, seed: int = SEED) -> Column:
    """struct<n_words, n_features, weight, score> of a whole text."""

    @F.pandas_udf("n_words long, n_features long, weight long, score long")
    def weigh_texts(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for i, t in zip(ids, texts):
            words = plain_words(t, LETTERS_AND_DIGITS)
            buckets = feature_buckets(words)
            weight = int(gains[buckets].sum())
            rows.append((len(words), len(buckets), weight, weight + gumbel_noise(i, seed)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"], dtype="int64")

    return weigh_texts(doc_id.cast("string"), text.cast("binary"))


def _median_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of keys of one partition and their lower median."""
    first, second = (np.concatenate(c) for c in zip((np.empty(0, np.int64),) * 2, *([c.to_numpy() for c in b.columns] for b in batches)))
    if len(first):
        at = np.lexsort((second, first))[(len(first) - 1) // 2]
        yield pa.RecordBatch.from_pydict({"n": [len(first)], "first": [first[at]], "second": [second[at]]})


def kth_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th smallest pair of the two long columns of ``keys``, for k from 1 to the number of rows.

    ``keys`` is read twice a round and should be a stored table.
    """
    a, b = keys.columns
    key, left = F.struct(a, b), keys

    def pair(values) -> Column:
        return F.struct(F.lit(int(values[0])).cast("long").alias(a), F.lit(int(values[1])).cast("long").alias(b))

    low = high = None
    while True:
        left = keys
        if low is not None:
            left = left.where(key > pair(low))
        if high is not None:
            left = left.where(key < pair(high))
        medians = sorted(((m["first"], m["second"]), m["n"]) for m in left.mapInArrow(_median_key, "n long, first long, second long").collect())
        total = sum(n for _, n in medians)
        if total <= FEW_KEYS:
            return sorted(map(tuple, left.collect()))[k - 1]
        passed = 0
        for middle, n in medians:
            passed += n
            if 2 * passed >= total:
                break
        below, equal = left.agg(F.count_if(key < pair(middle)), F.count_if(key == pair(middle))).first()
        if k <= below:
            high = middle
        elif k <= below + equal:
            return middle
        else:
            low, k = middle, k - below - equal


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
    text: str = "text", doc_id: str = "doc_id", seed: int = SEED,
) -> DataFrame:
    """Every document's doc_id, n_words, n_features, weight, score and rank; the drawn ones are ranked from 1, the others null.

    ``target`` has a column ``text``.  The ``percent`` of the documents with at least
    ``least_words`` words that score highest are drawn; ties go to the smaller doc_id.
    Null and empty texts have no features and weight 0.  Rows without an id share
    their noise and come last among ties.  Repeated rows each count and can each be
    drawn.  Empty tables give no rows; an empty target favours rare features.
    """
    gains = bucket_gains(count_features(docs, text), count_features(target))
    scored = docs.select(F.col(doc_id).alias("doc_id"), weigh(gains, F.col(doc_id), F.col(text), seed).alias("w")).select("doc_id", "w.*").checkpoint()
    order = [(-F.col("score")).alias("first"), F.coalesce(F.col("doc_id"), F.lit(_LAST_ID)).alias("second")]
    can_win = F.col("n_words") >= least_words
    keys = scored.where(can_win).select(*order)
    k = percent * keys.count() // 100
    undrawn = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select("*", undrawn)
    last = kth_key(keys, k)
    wins = can_win & (F.struct(*order) <= F.struct(F.lit(last[0]).cast("long").alias("first"), F.lit(last[1]).cast("long").alias("second")))
    ranked = add_row_index(scored.where(wins), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    rank = F.col("rank") + 1
    return scored.where(~wins).select("*", undrawn).unionByName(ranked.withColumn("rank", F.when(rank <= k, rank)))
