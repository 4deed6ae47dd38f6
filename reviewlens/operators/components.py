"""Connected components of a graph held in a DataFrame, and tables pinned between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import new_work_dir


def pinned(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    Later steps neither repeat its work nor depend on the executors that did it,
    and joins see a plain scan, whose large keys Spark can split.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and its ``component`` (the smallest node in it) for every node of ``edges``.

    Alternates between hanging larger and smaller neighbours on the smallest node
    around (large-star and small-star), which takes a number of rounds logarithmic
    in the longest path and never more edges than there were. Edges with a null end
    are ignored; a node linked only to itself is its own component.
    """
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    alone = edges.where("u = v").select(F.col("u").alias("node")).distinct()
    now = pinned(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    state = None
    while state != (state := now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = pinned(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "components")
        large = pinned(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct(), "components")
        least = pinned(large.groupBy("u").agg(F.min("v").alias("m")), "components")
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        now = pinned(small.where("u != v").distinct(), "components")
    found = now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
    return found.unionByName(alone.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))
