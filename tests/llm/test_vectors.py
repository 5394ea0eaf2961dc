"""Vector search and whitening on made-up vectors, against plain numpy."""

import numpy as np
import pytest

from crankset.llm import collision_search, whitening

ODD = [(900, None), (901, [0.5, float("nan"), 0.0]), (902, [0.0, None, 1.0]), (903, [float("inf")] * 3), (904, [0.0]), (905, [])]


def _write(spark, folder, rows):
    frame = spark.createDataFrame([(i, v, "own", "own") for i, v in rows], "vec_id bigint, embedding array<float>, id string, vector string")
    frame.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _sample(n, d, seed=3):
    rng = np.random.default_rng(seed)
    x = (rng.standard_normal((n, d)) * np.linspace(0.2, 1, d)).astype(np.float32)
    x[n // 2 : n // 2 + n // 5] = x[3]
    return x


def test_found_neighbours_are_nearly_all_of_the_nearest(spark, tmp_path):
    x = _sample(2400, 24)
    data_dir = _write(spark, tmp_path, [(i, v.tolist()) for i, v in enumerate(x)] + [(3, x[3].tolist()), *ODD])
    found = collision_search.similar_vectors(spark, data_dir).toPandas()
    assert list(found.columns) == ["query_id", "rank", "vec_id", "score"]
    x, hits = x.astype(float), 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        scores = (x * x[query]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(len(x)), -scores]) if i != query][:20]
        assert rows["rank"].tolist() == list(range(1, 21)) and query not in set(rows.vec_id)
        assert np.allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        assert rows.vec_id.tolist() == [i for _, i in sorted(zip(-rows.score, rows.vec_id, strict=True))]
        hits += len(set(best) & set(rows.vec_id))
    assert found.query_id.nunique() == 120 and hits >= 0.95 * 20 * 120


def test_few_or_no_vectors(spark, tmp_path):
    few = [(20, [1.0, 0.0]), (21, [0.5, 0.5]), (22, [0.0, 0.0]), (40, [2.0])]
    found = collision_search.similar_vectors(spark, _write(spark, tmp_path / "few", few)).collect()
    assert sorted(map(tuple, found)) == [(20, 1, 40, 2.0), (20, 2, 21, 0.5), (40, 1, 20, 2.0), (40, 2, 21, 1.0)]
    assert collision_search.similar_vectors(spark, _write(spark, tmp_path / "none", [])).count() == 0


def test_singular_values_and_vectors_equal_the_library():
    rng = np.random.default_rng(1)
    cases = [rng.standard_normal((40, 30)) * 10.0 ** -np.arange(30), np.eye(6), np.diag([3.0, 3, 3, 0, 1]), np.zeros((4, 4)), np.array([[2.0]])]
    cases += [np.kron(np.eye(2), rng.standard_normal((5, 5))), np.ones((7, 5)), rng.standard_normal((2, 9)), np.linalg.qr(rng.standard_normal((50, 8)))[0]]
    for m in cases:
        diagonal, above, right = whitening.bidiagonal(np.linalg.qr(m, mode="r"))
        squares = whitening.squared_singular_values(diagonal, above)
        known = np.linalg.svd(m, compute_uv=False)
        known = np.concatenate([known, np.zeros(m.shape[1] - len(known))])
        assert np.allclose(np.sqrt(np.maximum(squares, 0)), known, rtol=1e-9, atol=1e-13 * max(1e-300, known[0]))
        kept = squares[squares > 1e-12 * squares.sum()]
        if len(kept):
            v = right @ whitening.singular_vectors(diagonal, above, kept)
            assert np.allclose(v.T @ v, np.eye(len(kept)), atol=1e-10)
            assert np.allclose(m.T @ (m @ v), v * kept, atol=1e-12 * kept[0])


@pytest.mark.parametrize("d", [2, 12])
def test_whitening_equals_plain_eigenvectors(spark, tmp_path, d):
    x = _sample(900, d)
    data_dir = _write(spark, tmp_path, [(i, v.tolist()) for i, v in enumerate(x)] + ODD[:4])
    found = whitening.whitened_vectors(spark, data_dir).toPandas()
    assert list(found.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    whole = np.floor(256 * x.astype(float)).astype(np.int64)
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert (found.n == n).all() and len(found) == 900 * min(d, 4) and found.identity_error.between(0, 1e-9).all()
    for component, rows in found.groupby("component"):
        rows = rows.sort_values("vec_id")
        plain = (whole - total / n) @ vectors[:, -component] / np.sqrt(values[-component])
        assert np.allclose(rows.whitened * np.sign(rows.whitened.iloc[0] * plain[0]), plain, atol=1e-9)
        assert np.allclose(rows.explained, values[-component] / values.sum(), rtol=1e-9)
        assert rows.deviation.tolist() == ((n * whole - total) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_have_no_components(spark, tmp_path):
    assert whitening.whitened_vectors(spark, _write(spark, tmp_path / "same", [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whitened_vectors(spark, _write(spark, tmp_path / "none", ODD[:4])).count() == 0
    line = whitening.whitened_vectors(spark, _write(spark, tmp_path / "line", [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [3.0])])).toPandas()
    assert set(line.component) == {1, 2}
