"""Nearest vectors against a comparison with all of them."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlens.llm import nearest_vectors


def search(spark, rows, step=10, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, part int")
    found = {}
    for row in nearest_vectors.nearest_vectors(vectors, vectors.where(f"vec_id % {step} = 0"), **options).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    return {key: [(v, s) for _, v, s in sorted(own)] for key, own in found.items()}


@pytest.mark.parametrize("part", [10_000, 1_500])
def test_recall(spark, monkeypatch, part):
    monkeypatch.setattr(nearest_vectors, "PART_ROWS", part)
    monkeypatch.setattr(nearest_vectors, "QUERY_ROWS", 25)
    points = np.random.default_rng(3).normal(size=(4_000, 64)).astype(np.float32)
    found, hits = search(spark, [(k, p.tolist(), 0) for k, p in enumerate(points)], 80), 0
    exact = points.astype(np.float64)
    assert len(found) == 50
    for query, own in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len({v for v, _ in own} & set(np.argsort(distance)[:10].tolist()))
        assert all(s == pytest.approx(distance[v], rel=1e-12) for v, s in own)
    assert hits >= 0.9 * 500


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [nan, 1.0], 1), (5, [inf, 1.0], 1), (6, [None, 1.0], 1),
            (7, [1.0, 0.0, 0.0], 1), (10, [1.0, 1.0], 1), *((k, [1.0, 0.0], 1) for k in range(11, 19)), (19, [3.0, 0.0], 1), (20, None, 1)]
    found = search(spark, rows)
    assert found.keys() == {0, 10}
    assert found[0] == [*((k, 0.0) for k in range(11, 19)), (10, 1.0), (19, 2.0)]
    assert [v for v, _ in found[10]] == [0, *range(11, 19), 19]
    assert search(spark, rows[1:3]) == {}


def test_very_many_equal_vectors(spark):
    found = search(spark, [(k, [2.0, 1.0], 0) for k in range(3_000)], 1_000)
    assert {q: [v for v, _ in own] for q, own in found.items()} == {
        0: list(range(1, 11)), 1_000: list(range(10)), 2_000: list(range(10))}
