"""Exact search for the largest inner products, by branch and bound over blocks of dimensions.

Vectors are held column by column, the dimensions that carry most first. A query
adds up its products over one block of dimensions at a time. What the dimensions
still missing can add is bounded by the mass that both vectors have left there, so
candidates that can no longer reach the best are dropped, and the columns of the
others are compacted before the next block.

Queries and candidates meet in pairs of blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.components import pinned

#: Components in a block of candidates and in one of queries, and dimensions added up at a time.
CANDIDATES, QUERIES, DIMENSIONS = 1 << 21, 1 << 18, 16
#: Queries whose first products are formed together.
TOGETHER = 64


def best_products(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best rows of ``vectors`` not named like it: query rows, vector rows and products.

    All numbers are integers. Ties go to smaller names.
    """
    order = np.argsort(-(vectors.astype(float) ** 2).sum(0), kind="stable")
    length = lambda m: np.sqrt((m.astype(float) ** 2).sum(1))
    small = (length(queries).max(initial=0) + 1) * (length(vectors).max(initial=0) + 1) < 2 ** 53
    kind = float if small else object  # floats hold these integers exactly, or Python's integers do
    queries, columns = queries[:, order].astype(kind), np.ascontiguousarray(vectors[:, order].T).astype(kind)
    blocks = [slice(low, low + DIMENSIONS) for low in range(0, len(columns), DIMENSIONS)]

    def left(m: np.ndarray) -> np.ndarray:
        """Mass of each vector in the dimensions after each block, rounded up."""
        mass = np.stack([(m[block].astype(float) ** 2).sum(0) for block in blocks])
        return np.sqrt(np.append(np.cumsum(mass[::-1], 0)[::-1][1:], np.zeros((1, m.shape[1])), 0)) * (1 + 1e-9)

    own_left, their_left = left(queries.T), left(columns)
    rows, found, products = [], [], []
    for low in range(0, len(queries), TOGETHER):
        first = queries[low:low + TOGETHER, blocks[0]] @ columns[blocks[0]]
        for row, partial in enumerate(first, low):
            alive = np.flatnonzero(names != ids[row])
            partial, query = partial[alive], queries[row]
            for number, block in enumerate(blocks):
                if number:
                    partial = partial + query[block] @ columns[block][:, alive]
                bound = partial.astype(float) + own_left[number, row] * their_left[number, alive]
                if len(alive) > 4 * k:
                    # Whole products of the most promising give a bar that the best must reach.
                    hopeful = alive[np.argpartition(-bound, 4 * k)[:4 * k]] if number < len(blocks) - 1 else None
                    whole = query @ columns[:, hopeful] if hopeful is not None else partial
                    bar = float(np.sort(whole)[-k])
                    keep = bound + abs(bar) * 1e-9 >= bar
                    alive, partial = alive[keep], partial[keep]
            best = np.lexsort((names[alive], -partial))[:k] if small else np.array(
                sorted(range(len(alive)), key=lambda at: (-partial[at], names[alive[at]]))[:k], np.int64)
            rows.append(np.full(len(best), row))
            found.append(alive[best])
            products.append(np.clip(partial[best], -2 ** 63, 2 ** 63 - 1).astype(object if not small else np.int64))
    joined = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return joined(rows, np.int64), joined(found, np.int64), joined(products, np.int64)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner products with each query row; ties go to smaller ids.

    Products are those of the components times ``scale``, rounded down to integers.
    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Vectors that are
    null or hold null or non-finite components take no part, as do rows without an id.
    Repeated rows count once. Ids name one vector each, and all vectors have the same
    length. Products beyond 64 bits are cut to the largest or smallest such number.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.coalesce(F.forall(vector, finite), F.lit(False)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).distinct()
    rows = pinned(rows, "products")
    n, asked, width = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("vector"))).first()
    width = max(width or 1, 1)
    parts = max(math.ceil(n * width / CANDIDATES), min(spark.sparkContext.defaultParallelism, math.ceil(n / 1024)), 1)
    asks = max(math.ceil(asked * width / QUERIES), 1)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    candidates = rows.select("id", "vector", own(parts).alias("part"), every(asks).alias("ask"))
    queries = rows.where("is_query").select("id", "vector", own(asks).alias("ask"), every(parts).alias("part"))
    matrix = lambda table: table["vector"].combine_chunks().values.to_numpy().reshape(table.num_rows, -1)

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not block.num_rows or not queries.num_rows or not len(matrix(block)[0]):
            return pa.table({"query_id": queries["id"][:0], "vec_id": block["id"][:0], "score": pa.array([], pa.int64())})
        asking, found, products = best_products(matrix(queries), queries["id"].to_numpy(), matrix(block), block["id"].to_numpy(), k)
        return pa.table({"query_id": queries["id"].take(pa.array(asking)), "vec_id": block["id"].take(pa.array(found)), "score": pa.array(products)})

    kind = rows.schema["id"].dataType.simpleString()
    best = candidates.groupBy("part", "ask").cogroup(queries.groupBy("part", "ask")).applyInArrow(search, f"query_id {kind}, vec_id {kind}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
