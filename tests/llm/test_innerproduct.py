"""Largest inner products against brute force over whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import innerproduct
from reviewlens.llm.innerproduct import best_products, largest_products

SCHEMA = "vec_id long, embedding array<double>, rank string"


def brute(vectors, queries, k=10):
    whole = {v: [math.floor(1024 * x) for x in row] for v, row in vectors.items()}
    out = {}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[v], strict=True)), v) for v in whole if v != q)[:k]
        out[q] = [(v, -s) for s, v in scores]
    return out


def collected(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


@pytest.mark.parametrize("blocks", [(1 << 21, 1 << 18), (4000, 300)])
def test_products_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(innerproduct, "CANDIDATES", blocks[0])
    monkeypatch.setattr(innerproduct, "QUERIES", blocks[1])
    draw = np.random.default_rng(5)
    table = draw.normal(size=(900, 40)) * 0.9 ** np.arange(40)
    table[300:420] = table[300]  # one common vector, so that ties decide
    table[700] = 0
    vectors = {k: row.tolist() for k, row in enumerate(table)}
    rows = [(k, v, "x") for k, v in vectors.items()]
    odd = [(5000, None, None), (5010, [float("nan")] * 40, None), (5020, [None] * 40, None), (5030, [float("inf")] * 40, None), (None, vectors[1], None), rows[10]]
    got = collected(largest_products(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0))
    assert got == brute(vectors, range(0, 900, 10))


def test_products_too_large_for_floats():
    draw = np.random.default_rng(6)
    vectors = draw.integers(-2 ** 29, 2 ** 29, (300, 20))
    vectors[7] = vectors[8] + (np.arange(20) == 3)
    names = np.arange(300)
    asking, found, products = best_products(vectors[:30], names[:30], vectors, names, 5)
    for q in range(30):
        exact = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q], vectors[v], strict=True)), v) for v in range(300) if v != q)[:5]
        assert [(-int(s), int(v)) for s, v in zip(products[asking == q], found[asking == q], strict=True)] == exact


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [0.5, 1.0], None), (2, [-1.0, 0.0], None)], SCHEMA)
    assert collected(largest_products(few, F.col("vec_id") == 0)) == {0: [(1, 1024 * 512), (2, -1024 * 1024)]}
    assert largest_products(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert largest_products(few.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
