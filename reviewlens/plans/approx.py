"""Approximate jobs: distinct counts (HyperLogLog++), quantiles, heavy hitters.

Each states its error bound and keeps memory per task bounded whatever the
data size: sketches are built per task and merged, never by collecting a
group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.batching import arrival_second, day_batch
from reviewlens.functions.brands import brand_of
from reviewlens.plans.feed import decode_feed, good_records
from reviewlens.sources.collection import comment_docs
from reviewlens.sources.feed import comment_feed

# Relative standard deviation of the HyperLogLog++ sketches: errors beyond
# 5% are five standard deviations out.
DISTINCT_RSD = 0.01


def approx_distinct_comment_ids_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct comment ids per UTC day of the collection."""
    docs = comment_docs(spark, tables_dir).withColumn("batch_id", day_batch("time_stamp"))
    return docs.groupBy("batch_id").agg(
        F.approx_count_distinct("comment_id", DISTINCT_RSD).cast("long").alias("est_ids"))


def approx_distinct_titles_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct exact titles of each brand."""
    docs = comment_docs(spark, tables_dir).where(F.col("reference_name").isNotNull())
    return docs.groupBy(brand_of("reference_name").alias("brand")).agg(
        F.approx_count_distinct("reference_name", DISTINCT_RSD).cast("long").alias("est_titles"))


# Titles tracked while counting: estimates are off by less than 0.05% of the lines.
HEAVY_TRACKED = 20_000
# Report titles whose estimate reaches this share of good lines: every title
# on 1% of lines qualifies, none on under 0.5% can. At most 133 titles reach it.
HEAVY_SHARE = 0.0075
HEAVY_MOST = 200


def approx_heavy_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles on at least about 1% of good feed lines, with estimated counts."""
    found = good_records(comment_feed(spark, tables_dir)).agg(
        F.expr(f"approx_top_k(reference_name, {HEAVY_MOST}, {HEAVY_TRACKED})").alias("top"), F.count(F.lit(1)).alias("n"))
    heavy = found.select("n", F.explode("top").alias("t")).where(F.col("t.item").isNotNull() & (F.col("t.count") >= HEAVY_SHARE * F.col("n")))
    return heavy.select(F.col("t.item").alias("reference_name"), F.col("t.count").alias("est_cnt"))


QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_batch_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of lines received per arrival second (seconds with at least one line)."""
    per_second = (decode_feed(comment_feed(spark, tables_dir))
                  .groupBy(arrival_second("received_at").alias("batch_id"))
                  .agg(F.count(F.lit(1)).alias("lines")))
    qs = per_second.agg(F.percentile_approx("lines", list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    return qs.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                                            F.col("v").alias("lines"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.lines").cast("long").alias("lines"))
