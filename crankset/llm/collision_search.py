"""Approximate nearest neighbours by inner product with collision-counting hashing.

An inner product is turned into a distance by one more coordinate, which gives all vectors
the norm of the longest. Every vector is then projected on random lines, and each line's
projections are kept as one sorted array. A query opens a window around its own projection
on every line and widens all windows step by step, which is the same as hashing again with
wider buckets. A vector that lies in the windows of enough lines has collided often enough
to be compared with the query itself.

A vector at distance ``d`` lies in a window of half-width ``REACH * d`` with a fixed
probability, so it collides often enough with probability ``SURE``. Widening therefore ends
when the windows are that wide for the k-th best distance found, or hold everything. There
is no limit on how many vectors are compared.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.storage import read, stored
from crankset.llm.vectors import ranked, search_shards, usable_vectors

TOP_K = 20
QUERY_EVERY = 20
LINES = 32
COLLISIONS = 19
SURE = 0.97
# Windows grow by this factor; the first is this share of the vectors' norm.
GROWTH = 1.5
FIRST_WIDTH = 0.25
SHARD_ROWS = 1 << 15


def window_reach(lines: int, collisions: int, sure: float) -> float:
    """Half-width of a window, in distances, in which a vector collides on ``collisions`` of ``lines`` lines with probability ``sure``."""
    reach = 0.0
    while True:
        reach += 0.01
        inside = erf(reach / sqrt(2))
        if sum(comb(lines, c) * inside**c * (1 - inside) ** (lines - c) for c in range(collisions, lines + 1)) >= sure:
            return reach


REACH = window_reach(LINES, COLLISIONS, SURE)


class CollisionIndex:
    """The sorted projections of one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.top = float(squares.max())
        lifted = np.column_stack([vectors, np.sqrt(self.top - squares)])
        self.directions = np.random.default_rng(0).standard_normal((lifted.shape[1], LINES))
        projected = (lifted @ self.directions).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        # All lines stand behind each other in one ascending array, so one search serves all.
        projected = np.take_along_axis(projected, self.order, axis=1)
        self.low, self.high = projected.min(), projected.max()
        self.offsets = np.arange(LINES) * (self.high - self.low + 1.0)
        self.sorted = (projected - self.low + self.offsets[:, None]).ravel()
        self.order = self.order.ravel()

    def _places(self, at: np.ndarray, side: str) -> np.ndarray:
        return np.searchsorted(self.sorted, np.clip(at, self.low - 0.5, self.high + 0.5) - self.low + self.offsets, side)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors found, without ``query_id``."""
        at, base = query @ self.directions[:-1], float(query @ query) + self.top
        counts, compared = np.zeros(len(self.ids), dtype=np.int64), self.ids == query_id
        rows, scores = np.empty(0, dtype=np.int64), np.empty(0)
        left = right = self._places(at, "left")
        width = FIRST_WIDTH * sqrt(self.top)
        while True:
            further_left, further_right = self._places(at - width, "left"), self._places(at + width, "right")
            added = [self.order[a:b] for a, b in zip(further_left, left, strict=True)] + [self.order[a:b] for a, b in zip(right, further_right, strict=True)]
            left, right = further_left, further_right
            counts += np.bincount(np.concatenate(added), minlength=len(counts))
            found = np.flatnonzero((counts >= COLLISIONS) & ~compared)
            compared[found] = True
            rows, scores = self._best(np.concatenate([rows, found]), query, k)
            if (right - left).sum() == len(self.order):
                return self.ids[rows], scores
            needed = REACH * sqrt(max(0.0, base - 2 * scores[-1])) if len(rows) == k else np.inf
            if width >= needed:
                return self.ids[rows], scores
            width = min(GROWTH * width, needed)

    def _best(self, rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``rows`` by product, ties to smaller ids."""
        if len(rows) > k:
            rough = self.vectors[rows] @ query
            slack = 1e-9 * (self.top + float(query @ query))
            rows = rows[rough >= np.partition(rough, -k)[-k] - slack]
        # Summing every row alike gives equal vectors equal products.
        scores = (self.vectors[rows] * query).sum(axis=1)
        best = np.lexsort([self.ids[rows], -scores])[:k]
        return rows[best], scores[best]


def nearest(candidates: DataFrame, queries: DataFrame, k: int = TOP_K, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` candidates found with the largest inner product, ties to the smaller id.

    Both tables have ``id`` and ``vector`` (see ``usable_vectors``). The result has
    ``query_id``, ``rank`` from 1, ``id`` and ``score``. A query's own id is never among its
    candidates. Rows equal in id and vector count once; rows with a null id and vectors of
    zeros take no part. Fewer than ``k`` candidates give all of them, and an empty table an
    empty result.
    """
    known = F.col("id").isNotNull() & F.exists("vector", lambda v: v != 0)
    candidates, queries = (stored(rows.select("id", "vector").where(known).distinct(), "vectors") for rows in (candidates, queries))

    def search(index: CollisionIndex, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        found = [index.search(i, v, k) for i, v in zip(ids, vectors, strict=True)]
        columns = {"query_id": np.repeat(ids, [len(f[0]) for f in found])}
        return pd.DataFrame(columns | {"id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})

    return ranked(search_shards(candidates, queries, CollisionIndex, search, shard_rows, "query_id bigint, id bigint, score double"), k)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors in ``embeddings`` for every vector whose id is divisible by 20."""
    vectors = usable_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = nearest(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
