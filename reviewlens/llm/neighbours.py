"""Nearest vectors by stable projections, a kd-tree over them, and a chi-square stopping test.

A few random Gaussian projections keep distances up to a chi-square factor. The
top of a kd-tree over the projected vectors, fitted to a bounded sample, deals
all vectors out to cells; tasks build the rest of the tree for their cells. A
query takes projected neighbours in order of distance and verifies them on the
original vectors. It stops when the next projected distance is so large that a
vector nearer than those found would hardly be projected so far.

Every query first searches its own cell. With the distances found there, the test
tells which other cells it must still see.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.components import pinned

#: Projections; even, for the closed form of the distribution.
DIMENSIONS = 8
#: A neighbour is missed by the stopping test with at most this probability.
MISS = 0.02
#: Vectors that the top of the tree is fitted to, and vectors in a cell and in a leaf.
SAMPLE, CELL, LEAF = 20_000, 8_192, 64


def chi_square_quantile(p: float, dimensions: int = DIMENSIONS) -> float:
    """Where the chi-square distribution of an even number of degrees reaches ``p``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dimensions // 2))
    low, high = 0.0, 1e3
    for _ in range(100):
        low, high = (low, (low + high) / 2) if below((low + high) / 2) >= p else ((low + high) / 2, high)
    return high


def projection(width: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(11)).normal(size=(width, DIMENSIONS))


def split(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and threshold of each inner node of a balanced kd-tree, in heap order."""
    axes, cuts = np.zeros(1 << levels, np.int64), np.zeros(1 << levels)
    groups = {1: np.arange(len(points))}
    for node in range(1, 1 << levels):
        own = groups.pop(node)
        if len(own):
            axes[node] = np.argmax(points[own].max(0) - points[own].min(0))
            cuts[node] = np.median(points[own, axes[node]])
        right = points[own, axes[node]] > cuts[node]
        groups[2 * node], groups[2 * node + 1] = own[~right], own[right]
    return axes, cuts


def cells_of(points: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    node = np.ones(len(points), np.int64)
    while len(node) and node[0] < len(axes):
        node = 2 * node + (points[np.arange(len(points)), axes[node]] > cuts[node])
    return node - len(axes)


def boxes(axes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of all cells."""
    low, high = np.full((2 * len(axes), DIMENSIONS), -np.inf), np.full((2 * len(axes), DIMENSIONS), np.inf)
    for node in range(1, len(axes)):
        for child in (2 * node, 2 * node + 1):
            low[child], high[child] = low[node], high[node]
        high[2 * node, axes[node]] = low[2 * node + 1, axes[node]] = cuts[node]
    return low[len(axes):], high[len(axes):]


def gaps(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)


def _search(vectors: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int, reach: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Up to ``k`` nearest rows for each query and their distances, none beyond its bound."""
    matrix = projection(vectors.shape[1])
    points, aims = vectors @ matrix, queries @ matrix
    levels = max(0, math.ceil(math.log2(max(1, len(vectors) / LEAF))))
    leaf = cells_of(points, *split(points, levels))
    order = np.argsort(leaf, kind="stable")
    used, starts = np.unique(leaf[order], return_index=True)
    low, high = np.minimum.reduceat(points[order], starts), np.maximum.reduceat(points[order], starts)
    ends = np.append(starts[1:], len(order))
    out = []
    for query, aim, bound in zip(queries, aims, bounds, strict=True):
        rows, found = np.zeros(0, np.int64), np.zeros(0)
        away = gaps(aim, low, high)
        for place in np.argsort(away, kind="stable"):
            if away[place] > reach * bound ** 2:
                break
            own = order[starts[place]:ends[place]]
            rows, found = np.append(rows, own), np.append(found, np.sqrt(((vectors[own] - query) ** 2).sum(1)))
            if len(found) > k:
                best = np.argpartition(found, k - 1)
                best = best[found[best] <= found[best[k - 1]]]
                rows, found = rows[best], found[best]
            if len(found) >= k:
                bound = min(bound, found.max())
        out.append((rows, found))
    return out


def valid(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", miss: float = MISS) -> DataFrame:
    """The ``k`` nearest other rows of each query row, by Euclidean distance; ties go to smaller ids.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    distance. Vectors that are null, zero, or hold null or non-finite components
    take no part, as do rows without an id. Repeated rows count once. All vectors
    must have the same length.
    """
    spark, reach = vectors.sparkSession, chi_square_quantile(1 - miss)
    rows = vectors.where(valid(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).alias("id"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("vector"), is_query.alias("is_query"))
    # Equal vectors are one point with its smallest ids: no query needs more of them.
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("n", F.dense_rank().over(first)).where(F.col("n") <= k + 1)
    points = pinned(few.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "neighbours")
    asked = pinned(rows.where("is_query").select("id", "vector").distinct(), "neighbours")

    n = points.count()
    sample = points.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].to_pylist()
    sample = np.array(sample).reshape(len(sample), -1 if sample else 0)
    levels = max(6, math.ceil(math.log2(max(1, n / CELL))))
    axes, cuts = split(sample @ projection(sample.shape[1]), levels) if len(sample) else (np.zeros(1 << levels, np.int64), np.zeros(1 << levels))
    low, high = boxes(axes, cuts)
    square = lambda column: np.array(column.to_pylist(), float).reshape(len(column), -1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = square(batch["vector"])
                yield batch.append_column("cell", pa.array(cells_of(own @ projection(own.shape[1]), axes, cuts)))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = square(batch["vector"])
                bounds, home = batch["bound"].to_numpy(), batch["cell"].to_numpy()
                seen = [np.setdiff1d(np.flatnonzero(gaps(p, low, high) <= reach * b ** 2), h) for p, b, h in zip(own @ projection(own.shape[1]), bounds, home, strict=True)]
                at = np.repeat(np.arange(len(seen)), [len(x) for x in seen])
                yield pa.RecordBatch.from_pydict({"vector": batch["vector"].take(pa.array(at)), "bound": pa.array(bounds[at]), "cell": pa.array(np.concatenate(seen).astype(np.int64))})

    def search(cell: pa.Table, queries: pa.Table) -> pa.Table:
        at, found, distance = [], [], []
        if cell.num_rows and queries.num_rows:
            for row, (near, far) in enumerate(_search(square(cell["vector"]), square(queries["vector"]), queries["bound"].to_numpy(), k + 1, reach)):
                at += [row] * len(near)
                found += near.tolist()
                distance += far.tolist()
        return pa.table({"vector": queries["vector"].take(pa.array(at, pa.int64())), "ids": cell["ids"].take(pa.array(found, pa.int64())),
                         "cell": queries["cell"].take(pa.array(at, pa.int64())), "score": pa.array(distance, pa.float64())})

    kind = f"vector array<double>, ids array<{rows.schema['id'].dataType.simpleString()}>, cell long, score double"
    dealt = pinned(points.mapInArrow(deal, f"{kind.rsplit(',', 1)[0]}"), "neighbours")
    visit = lambda queries: dealt.groupBy("cell").cogroup(queries.groupBy("cell")).applyInArrow(search, kind)
    home = asked.select("vector").distinct().mapInArrow(deal, "vector array<double>, cell long").withColumn("bound", F.lit(float("inf")))
    near = pinned(visit(home), "neighbours")
    enough = F.when(F.count(F.lit(1)) > k, F.element_at(F.array_sort(F.collect_list("score")), k + 1)).otherwise(float("inf"))
    bounds = near.groupBy("vector", "cell").agg(enough.alias("bound"))
    # A query whose own cell is empty has to see all others.
    bounds = home.drop("bound").join(bounds, ["vector", "cell"], "left").withColumn("bound", F.coalesce("bound", F.lit(1e300)))
    far = visit(bounds.mapInArrow(others, "vector array<double>, bound double, cell long"))
    found = near.unionByName(far).select("vector", "score", F.explode("ids").alias("vec_id"))
    best = pinned(found.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("score", "vec_id"))).where(F.col("n") <= k + 1), "neighbours")
    answers = asked.join(best, "vector").where("id != vec_id")
    return (answers.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("score", "vec_id"))).where(F.col("rank") <= k)
            .select(F.col("id").alias("query_id"), "rank", "vec_id", "score"))
