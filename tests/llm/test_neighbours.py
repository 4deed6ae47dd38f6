"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.neighbours import chi_square_quantile, nearest

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_distances(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(40, 24))[draw.integers(0, 40, 3000)] + 0.4 * draw.normal(size=(3000, 24))).astype(np.float32)
    vectors[500:900] = vectors[500]  # one common vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24), (None, rows[1][1]), rows[3]]
    got: dict = {}
    for r in nearest(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == {*range(0, 3000, 50)}
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        distance[query] = np.inf
        expected = np.lexsort((np.arange(3000), distance))[:10]
        assert sorted(found) == [*range(1, 11)] and all(abs(distance[v] - s) < 1e-12 for v, s in found.values())
        hits += len({v for v, _ in found.values()} & {*expected.tolist()})
        if distance[expected[-1]] == 0:
            assert [found[k][0] for k in range(1, 11)] == expected.tolist()
    assert hits >= 0.95 * 10 * len(got)


def test_few_or_no_vectors(spark):
    few = nearest(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0])], SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in few) == [(1, 1, 1.0), (2, 2, 1.0)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_quantile():
    assert abs(chi_square_quantile(0.95) - 15.507) < 1e-3
