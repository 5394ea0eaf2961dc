"""Whitening of embeddings: their main directions, scaled to unit variance.

The directions are the right singular vectors of the centred vectors. Blocks of rows are
reduced by QR factorisation to small triangles with the same covariance, which are reduced
again until one triangle is left; the vectors are never multiplied with each other, so
small variances keep their precision. Householder reflections make the triangle
bidiagonal. The differential qd algorithm with shifts finds the squares of its singular
values, and factorisations twisted at the right place give their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.storage import read, stored
from crankset.llm.vectors import usable_vectors

COMPONENTS = 4
SCALE = 256
# Rows that a factorisation takes at a time, and tasks that join the triangles of all others.
BLOCK_ROWS = 4096
JOINING_TASKS = 32
EPS = np.finfo(float).eps


# ---------------------------------------------------------------- triangles


def _matrix(vectors: pa.Array, dtype: type = float) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(vectors), -1)


def triangle(rows: DataFrame, centre: np.ndarray, directions: np.ndarray | None = None) -> np.ndarray:
    """A matrix ``R`` of few rows with ``R'R = X'X``, where ``X`` is the column ``vector`` less
    ``centre``, turned to ``directions`` if given."""

    def reduced(centre: np.ndarray | None, turn: np.ndarray | None):
        def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = None
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    x = _matrix(batch["vector"].slice(start, BLOCK_ROWS))
                    x = x if centre is None else x - centre
                    x = x if turn is None else x @ turn
                    r = np.linalg.qr(x if r is None else np.vstack([r, x]), mode="r")
            if r is not None:
                yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["vector"])

        return reduce

    schema = "vector array<double>"
    parts = rows.select("vector").mapInArrow(reduced(centre, directions), schema)
    parts = parts.repartition(JOINING_TASKS).mapInArrow(reduced(None, None), schema)
    whole = parts.repartition(1).mapInArrow(reduced(None, None), schema).collect()
    width = len(centre) if directions is None else directions.shape[1]
    return np.array([row["vector"] for row in whole]).reshape(-1, width)


# ---------------------------------------------------------------- singular values and vectors


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """The unit vector ``v`` for which ``x - 2 v (v'x)`` is zero after its first entry."""
    if not x[1:].any():
        return None
    v = x / np.abs(x).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U'RV``, and the orthogonal matrix ``V``."""
    d = r.shape[1]
    a, right = np.vstack([r, np.zeros((max(0, d - len(r)), d))]), np.eye(d)
    for k in range(d):
        v = _reflector(a[k:, k])
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = _reflector(a[k, k + 1 :]) if k + 2 < d else None
        if v is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; the last list is positive if ``shift`` is below all eigenvalues."""
    new_q, new_e, rests = [], [], []
    d = q[0] - shift
    for i, between in enumerate(e):
        rests.append(d)
        total = d + between
        new_q.append(total)
        share = q[i + 1] / total if total else 0.0
        new_e.append(between * share)
        d = (d * share if between else q[i + 1]) - shift
    return [*new_q, d], new_e, [*rests, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by the qd algorithm.

    The diagonal of the inverse is known after a step without shift, and its trace bounds
    the smallest eigenvalue from below; that bound is the next shift.
    """
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, shifted = [], 0.0
    tiny = EPS**2 * (sum(q) + sum(e))
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (shifted + q[-1]) or e[-1] <= tiny * EPS:
            found.append(shifted + q.pop())
            e = e[: len(q) - 1] if q else []
            continue
        q, e, rests = _qd_step(q, e, 0.0)
        shift = 1 / sum(1 / r for r in rests) if min(rests) > tiny else 0.0
        while shift > EPS * shifted:
            next_q, next_e, rests = _qd_step(q, e, shift)
            if min(rests) >= 0:
                q, e, shifted = next_q, next_e, shifted + shift
                break
            shift *= 0.5
    return np.sort(np.array(found))[::-1]


def singular_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix, one column per entry of ``squares``.

    ``B'B - s`` is factorised from the top and from the bottom. Where the two meet with the
    smallest remainder, the vector's entry is set to 1 and the others follow. If vectors of
    nearly equal values come out alike, the next best meeting place is taken.
    """
    n, norm = len(diagonal), float(np.abs(diagonal).max())
    a = np.where(np.abs(diagonal) < EPS**2 * norm, EPS**2 * norm, diagonal)
    d, low = a**2, above / a[:-1]
    tiny = EPS**3 * norm**2

    def nonzero(x: float) -> float:
        return x if abs(x) > tiny else tiny

    vectors = np.zeros((n, len(squares)))
    for k, value in enumerate(squares):
        down, down_l, s = np.empty(n), np.empty(n - 1), np.empty(n)
        s[0] = -value
        for i in range(n - 1):
            down[i] = nonzero(d[i] + s[i])
            down_l[i] = d[i] * low[i] / down[i]
            s[i + 1] = down_l[i] * low[i] * s[i] - value
        up_u, p = np.empty(n - 1), np.empty(n)
        p[n - 1] = nonzero(d[n - 1] - value)
        for i in range(n - 2, -1, -1):
            share = d[i] / nonzero(d[i] * low[i] ** 2 + p[i + 1])
            up_u[i] = low[i] * share
            p[i] = nonzero(p[i + 1] * share - value)
        near = vectors[:, :k][:, np.abs(squares[:k] - value) < 1e-3 * value]
        for meet in np.argsort(np.abs(s + p + value), kind="stable"):
            z = np.zeros(n)
            z[meet] = 1.0
            for i in range(meet - 1, -1, -1):
                z[i] = -down_l[i] * z[i + 1]
            for i in range(meet, n - 1):
                z[i + 1] = -up_u[i] * z[i]
            z /= np.linalg.norm(z)
            own = z - near @ (near.T @ z)
            if np.linalg.norm(own) > 0.1:
                own -= near @ (near.T @ own)
                vectors[:, k] = own / np.linalg.norm(own)
                break
    return vectors


# ---------------------------------------------------------------- whitening


@dataclass(frozen=True)
class Whitening:
    """``count`` fitted vectors with the sums ``total`` per dimension; ``directions`` has one
    unit column per component, with its ``variances`` and their share in all variance."""

    count: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def matrix(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the column ``vector`` (arrays of whole numbers), each different vector counting once.

    Components without variance are left out, so there may be fewer. No vectors, or none
    that differ, give None.
    """
    fitted = stored(vectors.select("vector").distinct(), "whitening")
    count = fitted.count()
    sums = fitted.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total")).collect()
    if not sums:
        return None
    total = np.array([row["total"] for row in sorted(sums, key=lambda row: row["at"])], dtype=np.int64)
    diagonal, above, right = bidiagonal(triangle(fitted, total / count))
    squares = squared_singular_values(diagonal, above)
    kept = squares[:components][squares[:components] > len(total) * EPS * squares.sum()]
    if not len(kept):
        return None
    directions = right @ singular_vectors(diagonal, above, kept)
    variances = kept / count
    r = triangle(fitted, total / count, directions / np.sqrt(variances))
    error = float(np.abs(r.T @ r / count - np.eye(len(kept))).max())
    return Whitening(count, total, directions, variances, kept / squares.sum(), error)


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per row of ``vectors`` (``id``, ``vector``) and component: ``id``, ``component``
    from 1, ``whitened`` and ``deviation``.

    ``deviation`` is the exact sum of ``(count * x - total)^2``, or null if it exceeds 64 bits.
    """
    centre, turn, count, total = model.total / model.count, model.matrix, model.count, model.total

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = turn.shape[1]
        for batch in batches:
            x = _matrix(batch["vector"], np.int64)
            fits = ((count * x.astype(float) - total) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(((count * x - total) ** 2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [batch["id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), deviation.take(each), pa.array(((x - centre) @ turn).ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "deviation", "whitened"])

    return vectors.select("id", "vector").mapInArrow(turned, "id bigint, component int, deviation bigint, whitened double")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors of ``embeddings`` along the four main directions of all different ones."""
    rows = usable_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    rows = stored(rows.select("id", F.transform("vector", lambda v: F.floor(v * SCALE)).alias("vector")), "whitening")
    model = fit_whitening(rows)
    columns = "id bigint, component int, deviation bigint, whitened double"
    found = whitened(rows, model) if model else spark.createDataFrame([], columns)
    explained = F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("component")) if model else F.lit(None).cast("double")
    return found.select(
        F.col("id").alias("vec_id"), "component", F.lit(model.count if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
    )
