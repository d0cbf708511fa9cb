"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are estimated: one from
texts known to be good (the target), one from the whole corpus (the raw text).
Copies of a text count once in each, so that a text is not rare in the target for
being common in the corpus.
The log importance weight of a text is how much more likely the target model
makes it.  Sampling without replacement in proportion to these weights is a
top-k of the log weights with Gumbel noise added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.session import stored
from rillet.llm.word_hashes import word_hashes
from rillet.plans.joins import bounded

# Hash buckets of each model; what is collected from the corpus never exceeds this many rows.
BUCKETS = 1 << 16

# N-grams added to what a bucket holds and to what it would hold if the target were like the raw
# text.  A bucket with fewer n-grams than this tells little, so rare words weigh little.
SMOOTHING = 1_000.0

# A text counts as target-like when its log importance weight is above this.  It leaves
# room for short texts, whose weight is near 0 and says little.
MIN_LOG_WEIGHT = -3.0

def hashed_ngrams(text: str | None) -> np.ndarray:
    """Buckets of every word and every pair of neighbours in a text, repeats included.

    Runs of other visible signs count as words; they tell markup and noise from prose.
    """
    single = word_hashes(text, with_signs=True)
    pairs = single[:-1] * np.uint64(0x9E3779B1) + single[1:] * np.uint64(0x85EBCA77) + np.uint64(1)
    return (np.concatenate([single, pairs ^ (pairs >> np.uint64(29))]) % np.uint64(BUCKETS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of one partition, over all of its texts and over its target texts, each divided by its number of copies."""
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for batch in batches:
        for text, good, copies in zip(batch.column("text"), batch.column("is_target").to_pylist(), batch.column("n_copies").to_pylist()):
            found = np.bincount(hashed_ngrams(text.as_py()), minlength=BUCKETS) / copies
            raw += found
            if good:
                target += found
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_pydict({"bucket": used, "raw": raw[used], "target": target[used]})


class ImportanceModel:
    """Bucket counts of the raw text and of the target."""

    def __init__(self, raw: np.ndarray, target: np.ndarray):
        self._raw, self._target = raw, target
        self._target_share = target.sum() / max(raw.sum(), 1)

    def log_weight(self, text: str | None) -> float | None:
        """Log of target over raw probability of a text; None without any sign in it.

        Both are smoothed by ``SMOOTHING``, so a bucket too rare to tell the two apart counts as
        equally likely in both.  The text's own share of the raw counts is left out, since most
        texts are not part of the target and a rare word would count against the text that holds it.
        """
        buckets = hashed_ngrams(text)
        if not len(buckets):
            return None
        used, own = np.unique(buckets, return_counts=True)
        expected = np.maximum(self._raw[used] - own, 0) * self._target_share
        return float(own @ np.log((self._target[used] + SMOOTHING) / (expected + SMOOTHING)))


def learn_importance(docs: DataFrame, target_ids: DataFrame, text: str = "text", doc_id: str = "doc_id") -> ImportanceModel:
    """Counts over every different text of ``docs``, the raw text, and over those that ``target_ids`` names.

    ``target_ids`` has one column ``doc_id``.  Rows without an id are raw text only.  A text
    belongs to the target when any of its copies does.
    """
    good = target_ids.select(F.col("doc_id").alias("_target_id")).dropna().distinct()
    marked = docs.select(F.col(doc_id).alias("_doc_id"), F.col(text).alias("text")).join(
        bounded(good), F.col("_doc_id") == F.col("_target_id"), "left"
    ).select("text", F.xxhash64("text").alias("text_hash"), F.col("_target_id").isNotNull().alias("is_target"))
    copied = (
        marked.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n_copies"), F.max("is_target").alias("any_target"))
        .where("n_copies > 1").checkpoint()
    )
    counts = (
        marked.join(bounded(copied), "text_hash", "left")
        .select("text", F.coalesce("any_target", "is_target").alias("is_target"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))
        .mapInArrow(_count_buckets, "bucket long, raw double, target double")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    # The shares of a text's copies add up to whole numbers but for rounding.
    raw[counts["bucket"]], target[counts["bucket"]] = np.rint(counts["raw"]), np.rint(counts["target"])
    return ImportanceModel(raw, target)


def log_importance(model: ImportanceModel, text: Column) -> Column:
    """double: log importance weight of a whole text; null for a text without any sign in it."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([model.log_weight(t) for t in texts], dtype="float64")

    return weigh(text)


def gumbel_key(log_weight: Column, *identity: Column, seed: int = 0) -> Column:
    """Log weight plus standard Gumbel noise, which is a fixed function of the row's identity and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    return log_weight - F.log(-F.log((bits + 0.5) / F.lit(float(1 << 53))))


def kth_largest(keys: DataFrame, key: str, k: int, bins: int = 4096, sort_at_most: int = 50_000) -> float:
    """The k-th largest value of a column, found by counting.

    Each pass counts the values in equal bins of the range that holds the k-th
    one, so only bin counts leave the cluster.  ``keys`` is read several times
    and should be a stored table.  With fewer than k values it is minus infinity;
    with k below 1 plus infinity.
    """
    if k < 1:
        return float("inf")
    values = keys.select(F.col(key).alias("v")).where(F.col("v").isNotNull())
    total, low, high = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if total < k:
        return float("-inf")
    within, rank = total, k
    while within > sort_at_most and high > low:
        width = (high - low) / bins
        at = F.least(F.floor((F.col("v") - low) / width), F.lit(bins - 1)).alias("bin")
        counts = dict(values.where(F.col("v").between(low, high)).groupBy(at).count().collect())
        for number in sorted(counts, reverse=True):
            if rank <= counts[number]:
                break
            rank -= counts[number]
        found = values.where(F.col("v").between(low, high)).where(at == number).agg(F.min("v"), F.max("v")).first()
        within, (low, high) = counts[number], found
    return values.where(F.col("v").between(low, high)).orderBy(F.desc("v")).offset(rank - 1).first()["v"]


def _weights(docs: DataFrame, model: ImportanceModel, text: str, doc_id: str, seed: int) -> DataFrame:
    """doc_id, text_hash, log_weight and sampling_key of every document, as a stored table."""
    weights = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), log_importance(model, F.col(text)).alias("log_weight"))
    key = gumbel_key(F.col("log_weight"), F.col("doc_id"), F.col("text_hash"), seed=seed)
    return stored(weights.withColumn("sampling_key", key), "importance-weights")


def _threshold(weights: DataFrame, k: int | None) -> float:
    return kth_largest(weights, "sampling_key", weights.where(F.col("log_weight") >= MIN_LOG_WEIGHT).count() if k is None else k)


def resample(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, text: str = "text", doc_id: str = "doc_id", seed: int = 0
) -> tuple[DataFrame, float]:
    """``(weights, threshold)`` of a Gumbel top-k sample of ``docs``.

    ``weights`` has one row per document: doc_id, log_weight and sampling_key.  The
    sample is every row whose key reaches ``threshold``.  Without ``k`` it is as
    large as the number of target-like documents (``MIN_LOG_WEIGHT``).  A document
    without any sign in its text has a null weight and is never drawn.
    """
    weights = _weights(docs, model, text, doc_id, seed)
    return weights.drop("text_hash"), _threshold(weights, k)


def drawn_documents(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, text: str = "text", doc_id: str = "doc_id", seed: int = 0
) -> DataFrame:
    """The documents that ``resample`` draws, with all their columns; each text is weighed once.

    Rows with the same id and text have the same key, so they stay or go together.
    """
    weights = _weights(docs, model, text, doc_id, seed)
    drawn = F.coalesce(F.col("sampling_key") >= _threshold(weights, k), F.lit(False))
    out = weights.where(~drawn).select(F.col("doc_id").alias("out_id"), F.col("text_hash").alias("out_hash")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc")[doc_id].eqNullSafe(F.col("out_id")) & (F.xxhash64(F.col("doc")[text]) == F.col("out_hash"))
    return rows.join(bounded(out), same, "left_anti").select("doc.*")
