"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half has its own small codebook.  A
pair of codewords, one per half, is a cell, so few codewords give many cells.  A
query visits the cells in order of how close their two codewords are to its
halves together, found with a heap over the two sorted codebooks, until the visited
cells hold enough vectors.  Those vectors are scored exactly.

How many vectors must be visited is measured on the sample that the codebooks are fitted
on: there, the true neighbours of some queries are known, and so is how far each query
has to go to reach them.

Vectors and queries meet in blocks: the vectors of one first codeword, dealt into
blocks of bounded size, against blocks of the queries that visit it.  Each meeting
returns the best few per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Codewords per half.  More codewords make finer cells and suit more vectors.
CODEWORDS = 32

# The codebooks are fitted on at most about this many vectors; every vector is indexed.
SAMPLE_VECTORS = 20_000

# Share of the true neighbours that visited cells must hold in the sample, and the queries it is measured with.
RECALL = 0.96
MEASURED_QUERIES = 256

# A vector is copied once per block of queries, so these blocks are large; they are scored a slice at a time.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 16_384
SLICE_QUERIES = 512


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the vectors that take part, one row per id.

    Null, empty and zero vectors, and those with null or non-finite components,
    do not take part, nor do rows without an id.  Of different vectors under one
    id the one that sorts first counts.
    """
    v = F.col(embedding).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    kept = vectors.where(F.col(vec_id).isNotNull() & sound).select(F.col(vec_id).alias("vec_id"), v.alias("vector"))
    return kept.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _codebook(points: np.ndarray, codewords: int) -> np.ndarray:
    """Centroids of a k-means run with a fixed start."""
    random = np.random.default_rng(7)
    centroids = points[random.choice(len(points), min(codewords, len(points)), replace=False)].copy()
    for _ in range(12):
        nearest = _nearest(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        for c in np.flatnonzero(sizes):
            centroids[c] = points[nearest == c].mean(axis=0)
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


class MultiIndex:
    """Two codebooks and the number of vectors in each cell."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.first, self.second = first, second
        self.sizes = np.zeros((len(first), len(second)), np.int64)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codewords of both halves of each vector."""
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first), _nearest(vectors[:, half:], self.second)

    def visit(self, query: np.ndarray, enough: int) -> Iterator[tuple[int, int]]:
        """Cells to visit, nearest first, until they hold ``enough`` vectors."""
        half = self.first.shape[1]
        near = self.first @ query[:half], self.second @ query[half:]
        order = [np.argsort(-n, kind="stable") for n in near]
        a, b = (n[o].tolist() for n, o in zip(near, order))
        first, second = (o.tolist() for o in order)
        held, waiting, reached = 0, [(-a[0] - b[0], 0, 0)], [0] * len(a)
        while waiting and held < enough:
            _, i, j = heapq.heappop(waiting)
            yield first[i], second[j]
            held += int(self.sizes[first[i], second[j]])
            reached[i] = j + 1
            if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
                heapq.heappush(waiting, (-a[i] - b[j + 1], i, j + 1))
            if i + 1 < len(a) and reached[i + 1] == j:
                heapq.heappush(waiting, (-a[i + 1] - b[j], i + 1, j))


def share_to_visit(index: MultiIndex, sample: np.ndarray, k: int, recall: float) -> float:
    """Share of all vectors that queries must visit to meet ``recall`` of their k nearest, measured within the sample."""
    queries = np.random.default_rng(11).choice(len(sample), min(MEASURED_QUERIES, len(sample)), replace=False)
    first, second = index.cells(sample)
    sizes = np.zeros_like(index.sizes)
    np.add.at(sizes, (first, second), 1)
    whole, needed = MultiIndex(index.first, index.second), []
    whole.sizes = sizes
    for at in queries:
        near = sample @ sample[at]
        near[at] = -np.inf
        nearest = np.argpartition(-near, min(k, len(near)) - 1)[:k]
        passed, reached = 0, np.ones(sizes.shape)
        for i, others in whole.visit(sample[at], len(sample)):
            passed += sizes[i, others]
            reached[i, others] = passed / len(sample)
        needed.append(reached[first[nearest], second[nearest]])
    return float(np.quantile(np.concatenate(needed), recall))


def _best_in_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best k vectors of one block for each query of another, from the cells that the query visits.

    Products of whole blocks only preselect; kept scores are summed component by
    component, so equal vectors have equal scores.
    """
    ids, queried, nearest, scores = [], [], [], []
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("vec_id")
        points, numbers, second = np.stack(vectors["vector"]), vectors["vec_id"].to_numpy(), vectors["second"].to_numpy()
        asked = np.stack(queries["vector"])
        visited = np.zeros(int(second.max()) + 1, bool)
        for row, (query_id, cells) in enumerate(zip(queries["vec_id"], queries["cells"])):
            if row % SLICE_QUERIES == 0:
                rough = asked[row : row + SLICE_QUERIES] @ points.T
            visited[:] = False
            visited[cells[cells < len(visited)]] = True
            at = np.flatnonzero(visited[second] & (numbers != query_id))
            if len(at) > k:
                close = rough[row % SLICE_QUERIES, at]
                least = np.partition(close, len(at) - k)[len(at) - k]
                at = at[close >= least - 1e-9 * max(1.0, abs(least))]
            exact = np.add.accumulate(points[at] * asked[row], axis=1)[:, -1]
            best = np.argsort(-exact, kind="stable")[:k]
            queried.append(np.full(len(best), query_id))
            nearest.append(numbers[at[best]])
            scores.append(exact[best])
        ids, nearest, scores = map(np.concatenate, (queried, nearest, scores))
    return pd.DataFrame({"query_id": ids, "vec_id": nearest, "score": scores}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, codewords: int = CODEWORDS, recall: float = RECALL
) -> DataFrame:
    """The k nearest vectors by inner product of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has the columns vec_id and embedding; ``is_query`` picks the queries by
    vec_id.  A query is no neighbour of itself.  Ties go to the smaller vec_id.
    With fewer than k other vectors all of them are returned.  Vectors that
    ``usable_vectors`` leaves out, or whose length is not the most frequent one, take no part.
    """
    shape = "query_id long, rank int, vec_id long, score double"
    usable = usable_vectors(vectors).checkpoint()
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], shape)
    length, total = lengths
    usable = usable.where(F.size("vector") == length)
    share = min(1.0, SAMPLE_VECTORS / total)
    picked = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("vector")
    picked = picked.limit(2 * SAMPLE_VECTORS).collect() or usable.select("vector").limit(1).collect()
    sample = np.stack([np.array(r["vector"]) for r in picked])
    half = (sample.shape[1] + 1) // 2
    index = MultiIndex(_codebook(sample[:, :half], codewords), _codebook(sample[:, half:], codewords))

    @F.pandas_udf("first int, second int")
    def cell(column: pd.Series) -> pd.DataFrame:
        first, second = index.cells(np.stack(column)) if len(column) else ([], [])
        return pd.DataFrame({"first": first, "second": second}).astype("int32")

    placed = usable.select("vec_id", "vector", cell("vector").alias("cell")).select("vec_id", "vector", "cell.*").checkpoint()
    for row in placed.groupBy("first", "second").count().collect():  # at most the square of the number of codewords
        index.sizes[row["first"], row["second"]] = row["count"]
    share = share_to_visit(index, sample, k, recall) if recall < 1 else 1.0
    enough = max(k + 1, int(np.ceil(share * total)))

    @F.pandas_udf("array<struct<first:int,cells:array<int>>>")
    def visits(column: pd.Series) -> pd.Series:
        routes = []
        for query in column:
            cells: dict[int, list[int]] = {}
            for first, second in index.visit(np.asarray(query), enough):
                cells.setdefault(first, []).append(second)
            routes.append([{"first": f, "cells": c} for f, c in cells.items()])
        return pd.Series(routes, dtype=object)

    queries = placed.where(is_query)
    blocks = -(-index.sizes.sum(axis=1) // BLOCK_VECTORS)
    vector_blocks = F.element_at(F.array(*(F.lit(max(1, int(b))) for b in blocks)), F.col("first") + 1)
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    routed = (
        queries.select("vec_id", "vector", F.explode(visits("vector")).alias("v")).select("vec_id", "vector", "v.*")
        .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
        .withColumn("vector_block", F.explode(F.sequence(F.lit(0), vector_blocks - 1)))
    )
    stored = (
        placed.withColumn("vector_block", F.pmod(F.xxhash64("vec_id"), vector_blocks).cast("int"))
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    )
    meeting = ["first", "vector_block", "query_block"]
    found = stored.groupBy(*meeting).cogroup(routed.groupBy(*meeting)).applyInPandas(
        lambda v, q: _best_in_block(v, q, k), "query_id long, vec_id long, score double"
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
