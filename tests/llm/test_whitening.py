"""Whitened embeddings equal a plain eigenvalue decomposition of all distinct vectors."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from clickrank.llm import whitening


def expected(rows: list[tuple], weighted: bool = False) -> tuple[dict, np.ndarray, int]:
    """By id and grid vector: deviation and projections; the eigenvalues; the fit list's size."""
    usable = [(i, tuple(math.floor(256 * float(v)) for v in x)) for i, x in rows if x and all(v is not None and math.isfinite(v) for v in x)]
    fit = [x for _, x in usable] if weighted else sorted({x for _, x in usable})
    matrix, n = np.array(fit), len(fit)
    sums = [sum(int(v) for v in column) for column in matrix.T]
    values, axes = np.linalg.eigh(np.cov(matrix.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    out = {}
    for i, x in usable:
        off = sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        out.setdefault(i, []).append((off, (np.array(x) - np.array(sums) / n) @ axes / np.sqrt(np.maximum(values, 1e-30))))
    return out, values, n


def agrees(found: list, rows: list[tuple], weighted: bool = False, components: int = 4) -> None:
    want, values, n = expected(rows, weighted)
    assert len(found) == sum(map(len, want.values()))
    for row in found:
        assert row.n == n and row.identity_error < 1e-9
        assert np.allclose(row.explained, values[:components] / values.sum(), rtol=1e-9)
        assert any(row.deviation == off and np.allclose(np.abs(row.whitened), np.abs(white[:components]), atol=1e-8) for off, white in want[row.vec_id])


@pytest.fixture()
def vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in rng.normal(size=6) * [5, 4, 3, 2, 1, 0.5]]) for i in range(60)]
    copies = [(100 + i, rows[i % 3][1]) for i in range(50)]
    odd = [(200, None), (201, []), (202, [None] * 6), (203, [1.0, math.nan, 0.0, 0.0, 0.0, 0.0]), (204, [math.inf] * 6), (None, rows[5][1]), (3, rows[6][1])]
    return rows + copies + odd


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS weight", "1 AS copies")


@pytest.mark.parametrize("weighted", [False, True])
def test_equals_plain_decomposition(spark, vectors, weighted):
    agrees(whitening.whiten(frame(spark, vectors), count_copies=weighted).collect(), vectors, weighted)


def test_hot_vectors_join_apart(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "HOT_COPIES", 5)
    agrees(whitening.whiten(frame(spark, vectors)).collect(), vectors)


def test_few_or_equal_vectors(spark):
    assert whitening.whiten(frame(spark, [(1, None)])).count() == 0
    equal = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.vec_id, r.whitened, r.deviation, r.n) for r in sorted(equal)] == [(1, [], 0, 1), (2, [], 0, 1)]
    line = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [2.0, 4.0])])).collect()
    assert [np.allclose(np.abs(r.whitened), [1.0]) for r in line] == [True, True]
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten(frame(spark, [(1, [1.0]), (2, [2.0, 4.0])]))


def test_large_entries_keep_exact_deviations_or_none(spark):
    rows = [(1, [3e6, 1.0]), (2, [-3e6, 0.5]), (3, [1e15, 0.0])]
    found = {r.vec_id: r.deviation for r in whitening.whiten(frame(spark, rows)).collect()}
    assert found == {1: None, 2: None, 3: None}
    agrees(whitening.whiten(frame(spark, rows[:2]), components=1).collect(), rows[:2], components=1)


def test_every_embedding_has_four_components(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "embeddings.parquet")).select("vec_id", "embedding").collect()
    want, values, n = expected([tuple(r) for r in rows])
    found = whitening.whitened_embeddings(spark, small_dir).collect()
    assert len(found) == 4 * len(rows)
    for r in found:
        assert any(r.deviation == off and abs(abs(r.whitened) - abs(white[r.component - 1])) < 1e-8 for off, white in want[r.vec_id])
        assert r.n == n and abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
