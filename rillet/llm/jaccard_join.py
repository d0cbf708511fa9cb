"""Similarity join of texts on the Jaccard similarity of their word shingles.

Texts that collide in a band of MinHash values are candidates.  A candidate pair
is compared some MinHash values at a time: after each step the posterior
probability that its similarity reaches the threshold follows from the matches so
far, and the pair is dropped once that probability is below a tolerance.  What is
left is verified on the exact shingle sets.

Copies are joined once: texts with the same set of shingles form one text, and
links are counted between different texts.  Candidates meet in clusters, and a large
cluster is compared block by block, each pair of blocks in a task of its own that
returns counts and one link per text instead of the pairs.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components, with_group_min
from rillet.llm.word_hashes import word_hashes
from rillet.plans.joins import bounded
from rillet.session import scratch_path

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# 32 bands of 6 values: a pair at the threshold misses all bands with probability 6e-5.
BANDS, BAND_ROWS = 32, 6
HASHES = BANDS * BAND_ROWS

# MinHash values read per step, and the posterior probability below which a pair is dropped.
STEP = 32
TOLERANCE = 1e-6

# A block of a cluster holds about this many texts and shingles.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(20240229)
_FLIP = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_FACTOR = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of five lower-case words; a shorter text is one shingle."""
    hashed = word_hashes(text)
    if not len(hashed):
        return hashed
    width = min(SHINGLE_WORDS, len(hashed))
    runs = np.zeros(len(hashed) - width + 1, np.uint64)
    for k in range(width):
        runs = (runs ^ hashed[k : k + len(runs)]) * _PRIME
        runs ^= runs >> np.uint64(31)
    runs.sort()
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def minhashes(found: np.ndarray) -> np.ndarray:
    """Smallest value of a shingle set under each of the hash functions."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        part = (short[at : at + 512, None] ^ _FLIP) * _FACTOR
        np.minimum(low, part.min(axis=0), out=low)
    return low


def _sketch(text: str | None):
    found = shingles(text)
    if not len(found):
        return None, None, 0, None, None
    low = minhashes(found)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, BAND_ROWS).T:
        bands = (bands ^ column) * _PRIME
        bands ^= bands >> np.uint64(32)
    digest = xxhash.xxh3_128_digest(found.tobytes())
    set_a, set_b = np.frombuffer(digest, np.int64).tolist()
    return set_a, set_b, len(found), bands.view(np.int64), low.astype(np.uint16).tobytes()


def _sketch_columns(text: Column) -> Column:
    """Identity and size of a text's shingle set, its band hashes and its MinHash values."""

    @F.pandas_udf("set_a long, set_b long, n_shingles int, bands array<long>, low binary")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        names = ["set_a", "set_b", "n_shingles", "bands", "low"]
        frame = pd.DataFrame([_sketch(t) for t in texts], columns=names, dtype=object)
        return frame.astype({"set_a": "Int64", "set_b": "Int64", "n_shingles": "int32"})

    return sketches(text)


@cache
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Matches that a pair needs after each step to stay in.

    With a uniform prior, m matches among n values leave a Beta(m + 1, n - m + 1)
    posterior, whose mass above the threshold is a binomial sum.
    """
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        above, m = (1 - threshold) ** (n + 1), 0
        while above < tolerance:
            m += 1
            above += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def _likely_pairs(low: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float):
    """Index pairs, one from each side, that no comparison of MinHash values rules out."""
    i, j = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
    if left is right:
        i, j = i[i < j], j[i < j]
    matches = np.zeros(len(i), np.int32)
    for step, least in enumerate(least_matches(threshold, TOLERANCE)):
        columns = np.ascontiguousarray(low[:, step * STEP : (step + 1) * STEP])
        for at in range(0, len(i), 65_536):
            part = slice(at, at + 65_536)
            matches[part] += (columns[i[part]] == columns[j[part]]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        i, j, matches = i[stay], j[stay], matches[stay]
    return i, j


def _exact_links(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, threshold: float):
    """The index pairs whose sets reach the threshold; pairs come sorted by ``i``."""
    used = np.unique(np.concatenate([i, j]))
    numbers, flat = {}, np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True)[1]
    at = 0
    for k in used.tolist():
        numbers[k] = flat[at : at + len(sets[k])]
        at += len(sets[k])
    present = np.zeros(flat.max() + 1, bool)
    sizes = np.array([len(s) for s in sets])
    keep = np.zeros(len(i), bool)
    starts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
    for begin, end in zip(starts, np.r_[starts[1:], len(i)]):
        one, partners = int(i[begin]), j[begin:end]
        present[numbers[one]] = True
        shared = np.array([np.count_nonzero(present[numbers[k]]) for k in partners.tolist()])
        present[numbers[one]] = False
        keep[begin:end] = shared >= threshold * (sizes[one] + sizes[partners] - shared) - 1e-9
    return i[keep], j[keep]


def compare_block(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the texts of one pair of blocks: per text their number and the smallest text they lead to."""
    parts = np.unique(block["part"])
    low = np.stack([np.frombuffer(b, np.uint16) for b in block["low"]])
    sides = [np.flatnonzero(block["part"] == p) for p in parts]
    alone = block["first"].iloc[0] == block["second"].iloc[0]
    if len(sides) == 1 and not alone:
        return pd.DataFrame({"node": [], "links": [], "leader": []}).astype("int64")
    i, j = _likely_pairs(low, sides[0], sides[0] if alone else sides[1], threshold)
    nodes = block["node"].to_numpy()
    if len(i):
        needed = set(i.tolist()) | set(j.tolist())
        sets = [shingles(t) if k in needed else np.empty(0, np.uint64) for k, t in enumerate(block["text"])]
        i, j = _exact_links(sets, i, j, threshold)
    links = np.bincount(i, minlength=len(nodes)) + np.bincount(j, minlength=len(nodes))
    leader = nodes.copy()
    while len(i):
        smaller = np.minimum(leader[i], leader[j])
        before = leader.copy()
        np.minimum.at(leader, i, smaller)
        np.minimum.at(leader, j, smaller)
        if (before == leader).all():
            break
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "leader": leader[linked]})


def _clusters_in_blocks(clusters: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of candidate clusters with their texts, once for every pair of blocks they take part in."""
    narrow = sketches.select("node", "n_shingles").join(bounded(clusters), "node")
    sizes = narrow.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("s"))
    parts = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("s") / BLOCK_SHINGLES)).cast("int")
    several = sizes.select("root", parts.alias("parts")).where("parts > 1")
    placed = clusters.join(bounded(several), "root", "left").select(
        "node", "root", F.coalesce("parts", F.lit(1)).alias("parts"),
        F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"),
    ).checkpoint()
    with_text = sketches.select("node", "low", "text").join(bounded(placed), "node")
    return with_text.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("_other")
    ).select(
        "node", "root", "part", "low", "text",
        F.least("part", "_other").alias("first"), F.greatest("part", "_other").alias("second"),
    )


def similar_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_copies and n_links.

    * ``class_id``: smallest id among the documents that this one leads to over
      any number of links; a document alone is its own class.
    * ``n_copies``: documents with the same set of shingles, this one included.
    * ``n_links``: other texts (copies counted once) at least ``threshold`` similar.

    A null text or one without a word has no shingles: it is alone, with one copy.
    Repeated rows are copies of each other.  Rows with a null id take part like any
    other; their class is null only if the whole class has no id.
    """
    stored = scratch_path(docs.sparkSession, "text-sketches")
    keyed = docs.select(
        F.monotonically_increasing_id().alias("node"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        _sketch_columns(F.col(text)).alias("s"),
    )
    keyed.select("node", "doc_id", "text", "s.*").write.parquet(stored)
    sketches = docs.sparkSession.read.parquet(stored)

    texts = (
        sketches.where("set_a is not null").groupBy("set_a", "set_b")
        .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n_copies"), F.min("doc_id").alias("first_id"))
        .checkpoint()
    )
    banded = sketches.select("node", "bands").join(texts.select("node"), "node", "left_semi")
    collisions = banded.select("node", F.explode("bands").alias("band")).checkpoint()
    candidates = with_group_min(collisions, "band", "node", "met", F.col("n") > 1).select("node", "met")
    clusters = connected_components(candidates, "node", "met")

    found = (
        _clusters_in_blocks(clusters, sketches)
        .groupBy("root", "first", "second")
        .applyInPandas(lambda block: compare_block(block, threshold), "node long, links long, leader long")
        .checkpoint()
    )
    classes = connected_components(found, "node", "leader")
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked = classes.join(links, "node").join(texts.select("node", "first_id"), "node")
    named = with_group_min(linked, "root", "first_id", "class_id")
    per_text = texts.join(named.select("node", "class_id", "n_links"), "node", "left").select(
        "set_a", "set_b", "n_copies", F.coalesce("class_id", "first_id").alias("class_id"), "n_links"
    )
    return sketches.select("doc_id", "set_a", "set_b").join(per_text, ["set_a", "set_b"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
