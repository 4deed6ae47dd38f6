"""Jobs about products: which listings are one product, and which products take off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.batching import DAY_SECONDS, day_batch
from reviewlens.functions.brands import SALTS, brand_of
from reviewlens.functions.text import title_key
from reviewlens.operators.components import connected_components, pinned
from reviewlens.operators.ranking import count_by, rank_spread
from reviewlens.sources.collection import comment_docs


def trending_of(docs: DataFrame) -> DataFrame:
    """Each day's titles by how far their comments rose above their own week before."""
    timed = docs.where(F.col("reference_name").isNotNull() & F.col("time_stamp").isNotNull())
    counts = count_by(timed.select(day_batch("time_stamp").alias("batch_id"), "reference_name"), ["batch_id", "reference_name"])
    week = Window.partitionBy("reference_name").orderBy("batch_id").rangeBetween(-7 * DAY_SECONDS, -DAY_SECONDS)
    rises = (counts.withColumn("prev_week", F.coalesce(F.sum("cnt").over(week), F.lit(0)))
             .withColumn("rise", 7 * F.col("cnt") - F.col("prev_week")))
    return rank_spread(rises, "batch_id", [F.col("rise").desc(), F.col("reference_name")])


def daily_trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of each UTC day ranked by their rise above the daily average of the week before."""
    return trending_of(comment_docs(spark, tables_dir))


def products_of(docs: DataFrame) -> DataFrame:
    """One row per product: documents linked by a SKU or by a title that differs only in spelling, also in chains.

    Links are found between distinct (SKU, title) pairs, and counts are summed up
    per pair first, so a title that a third of the documents share costs no more
    than any other.
    """
    pair = ["reference_id", "reference_name"]
    sums = pinned(docs.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("docs"), F.min("_id").alias("first_id"), F.sum("score").alias("points"), F.count("score").alias("scored"),
        F.min("time_stamp").alias("first_time"), F.max("time_stamp").alias("last_time")).withColumn("_key", title_key("reference_name")), "products")
    sku = F.concat(F.lit("sku "), F.col("reference_id").cast("string"))
    key = F.when(F.col("_key") != "", F.concat(F.lit("title "), F.col("_key")))
    nodes = sums.withColumn("a", F.coalesce(sku, key)).withColumn("b", F.coalesce(key, sku)).where("a IS NOT NULL")
    roots = connected_components(nodes.select("a", "b"))
    listed = pinned(nodes.join(roots, F.col("a") == F.col("node")).drop("a", "b", "node", "_key"), "products")

    totals = listed.groupBy("component").agg(
        F.min("first_id").alias("product_id"), F.countDistinct("reference_id").alias("skus"), F.sum("docs").alias("docs"),
        (F.sum("points") / F.sum("scored")).alias("avg_score"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    names = (listed.where(F.col("reference_name").isNotNull()).groupBy("component", "reference_name").agg(F.sum("docs").alias("n"))
             .groupBy("component").agg(F.count(F.lit(1)).alias("titles"), F.min(F.struct((-F.col("n")).alias("n"), "reference_name")).alias("top")))
    # Comments of one pair are spread over several join keys.
    salted = listed.select("component", *[F.col(c).alias(f"_{c}") for c in pair], F.explode(F.array(*[F.lit(k) for k in range(SALTS)])).alias("_salt"))
    ids = docs.where(F.col("comment_id").isNotNull()).select(*pair, "comment_id", F.pmod(F.xxhash64("comment_id"), F.lit(SALTS)).cast("int").alias("_own")).distinct()
    same = [F.col("_own") == F.col("_salt"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pair]]
    comments = ids.join(salted, same).groupBy("component").agg(F.countDistinct("comment_id").alias("comments"))
    return (totals.join(names, "component", "left").join(comments, "component", "left")
            .select("product_id", F.col("top.reference_name").alias("title"), brand_of(F.col("top.reference_name")).alias("brand"),
                    "skus", F.coalesce("titles", F.lit(0)).cast("long").alias("titles"), "docs",
                    F.coalesce("comments", F.lit(0)).cast("long").alias("comments"), "avg_score", "first_time", "last_time"))


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product master: listings of one product under several titles or SKUs brought together."""
    return products_of(comment_docs(spark, tables_dir))
