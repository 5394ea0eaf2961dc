"""Exact top-k search by inner product with M-trees.

An inner product is turned into a distance by one more coordinate: with ``m`` the largest
norm, every vector ``x`` gets ``sqrt(m^2 - |x|^2)`` and every query 0. Then the squared
distance is ``|q|^2 + m^2 - 2 q.x``, so the nearest vectors have the largest products.

Vectors are dealt into shards, and a shard's task builds one M-tree: pages of vectors around
a routing vector, under nodes that know for each child its routing vector, its distance to
the node's own and the radius that covers everything below. Queries stream through and are
searched best first: the node or page with the least possible distance comes next, until
that exceeds the k-th best found. The triangle inequality on the stored distances rules out
children and vectors before anything is computed for them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.storage import read, stored
from crankset.llm.vectors import ranked, search_shards, usable_vectors

TOP_K = 20
SCALE = 64
QUERY_EVERY = 20
# Vectors of a shard and of a page of its tree; a node has up to 2^FAN_BITS children.
SHARD_ROWS = 1 << 16
PAGE_ROWS = 128
FAN_BITS = 4
# Distances carry rounding errors; bounds are loosened by this share of the largest norm.
SLACK = 1e-6


@dataclass(frozen=True)
class Page:
    """Vectors of one leaf in the order of their distance to the routing vector."""

    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    to_parent: np.ndarray


@dataclass(frozen=True)
class Node:
    """Children with their routing vectors, covering radii and distances to this node's own routing vector."""

    routing: np.ndarray
    radii: np.ndarray
    to_parent: np.ndarray
    children: list[Node | Page]


def _away(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - centre) ** 2).sum(axis=1))


class MTree:
    """An M-tree over one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_rows: int = PAGE_ROWS) -> None:
        norms = (vectors**2).sum(axis=1)
        self.top = norms.max()
        self.ids, self.vectors, self.page_rows = ids, vectors, page_rows
        self.lifted = np.column_stack([vectors, np.sqrt(self.top - norms)])
        self.slack = SLACK * max(1.0, float(np.sqrt(self.top)))
        self.centre = self.lifted.mean(axis=0)
        self.root = self._built(np.arange(len(ids)), self.centre)

    def _halves(self, rows: np.ndarray) -> list[np.ndarray]:
        """Rows split towards two vectors far apart; equal halves keep the tree balanced under repeats."""
        one = self.lifted[rows[_away(self.lifted[rows], self.lifted[rows].mean(axis=0)).argmax()]]
        other = self.lifted[rows[_away(self.lifted[rows], one).argmax()]]
        order = np.argpartition(self.lifted[rows] @ (one - other), len(rows) // 2)
        return [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]

    def _built(self, rows: np.ndarray, centre: np.ndarray) -> Node | Page:
        if len(rows) <= self.page_rows:
            away = _away(self.lifted[rows], centre)
            order = np.argsort(away, kind="stable")
            return Page(rows[order], self.ids[rows[order]], self.vectors[rows[order]], away[order])
        parts = [rows]
        for _ in range(FAN_BITS):
            parts = [half for part in parts for half in (self._halves(part) if len(part) > self.page_rows else [part])]
        routing = np.array([self.lifted[part].mean(axis=0) for part in parts])
        radii = np.array([_away(self.lifted[part], middle).max() for part, middle in zip(parts, routing, strict=True)])
        return Node(routing, radii, _away(routing, centre), [self._built(*child) for child in zip(parts, routing, strict=True)])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``k`` best vectors, ties to smaller ids, without ``query_id``."""
        base, lifted = float(query @ query + self.top), np.append(query, 0.0)
        ids, scores, limit = np.empty(0, dtype=np.int64), np.empty(0), np.inf
        # Waiting nodes by their least possible distance, with the distance to their routing vector.
        waiting, number = [(0.0, 0, float(np.linalg.norm(lifted - self.centre)), self.root)], 0
        while waiting and waiting[0][0] <= limit:
            _, _, away, node = heapq.heappop(waiting)
            if isinstance(node, Node):
                near = np.flatnonzero(np.abs(away - node.to_parent) - node.radii <= limit)
                to_children = _away(node.routing[near], lifted)
                least = np.maximum(0.0, to_children - node.radii[near])
                for i in np.flatnonzero(least <= limit):
                    number += 1
                    heapq.heappush(waiting, (float(least[i]), number, float(to_children[i]), node.children[near[i]]))
                continue
            low, high = np.searchsorted(node.to_parent, [away - limit, away + limit])
            found, products = node.ids[low : high + 1], node.vectors[low : high + 1] @ query
            keep = (found != query_id) & (products >= scores[-1] if len(scores) == k else True)
            ids, scores = np.concatenate([ids, found[keep]]), np.concatenate([scores, products[keep]])
            best = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                limit = np.sqrt(max(0.0, base - 2 * scores[-1])) + self.slack
        return ids, scores


def top_k(candidates: DataFrame, queries: DataFrame, k: int = TOP_K, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` candidates of the highest inner product, ties to the smaller id.

    Both tables have ``id`` (bigint) and ``vector`` (array of whole numbers, all of one
    length). The result has ``query_id``, ``rank`` from 1, ``id`` and ``score``. A query's
    own id is never among its candidates. Rows equal in id and vector count once; rows
    with a null id or vector take no part. Fewer than ``k`` candidates give all of them,
    and an empty table gives an empty result. Products must stay below 2^53.
    """
    known = "id is not null and vector is not null"
    candidates, queries = (stored(rows.select("id", "vector").where(known).distinct(), "vectors") for rows in (candidates, queries))

    def search(tree: MTree, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        found = [tree.search(i, v, k) for i, v in zip(ids, vectors, strict=True)]
        columns = {"query_id": np.repeat(ids, [len(f[0]) for f in found])}
        return pd.DataFrame(columns | {"id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found]).astype(np.int64)})

    return ranked(search_shards(candidates, queries, MTree, search, shard_rows, "query_id bigint, id bigint, score bigint"), k)


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector``, its components times ``scale`` rounded down.

    Vectors that are null or hold a null or non-finite component are left out; where
    lengths differ, shorter ones end in zeros.
    """
    return usable_vectors(rows, id_col, vector_col).select("id", F.transform("vector", lambda v: F.floor(v * scale)).alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches in ``embeddings`` for every vector whose id is divisible by 20."""
    vectors = whole_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = top_k(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
