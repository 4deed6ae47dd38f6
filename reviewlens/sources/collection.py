"""The stored comment collection.

One row per stored document. The schema is declared, not inferred, so every
reader sees the same types whatever the files hold, and Parquet scans prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENT_DOCS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("reference_id", T.LongType()),
    T.StructField("reference_name", T.StringType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("product_attrs", T.StructType([
        T.StructField("color", T.StringType()),
        T.StructField("spec", T.StringType()),
    ])),
])

TITLE_LABELS_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("reference_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("labeler", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

FEED_COLLECTION_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
])

BRAND_ALIASES_SCHEMA = T.StructType([
    T.StructField("label_rank", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("alias_rank", T.IntegerType()),
    T.StructField("alias", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Scan every stored document with the declared schema; no filter or sort.

    ``fmt`` and ``options`` pass straight to ``spark.read``, so any source
    with a Spark connector (Parquet, ORC, JSON lines, a document store)
    plugs in unchanged.
    """
    return spark.read.format(fmt).options(**(options or {})).schema(COMMENT_DOCS_SCHEMA).load(path)


def comment_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_collection(spark, table_path(tables_dir, "comment_docs"))


def title_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TITLE_LABELS_SCHEMA).parquet(table_path(tables_dir, "title_labels"))


def brand_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(BRAND_ALIASES_SCHEMA).parquet(table_path(tables_dir, "brand_aliases"))


def feed_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the store wrote for the comments of the feed."""
    return spark.read.schema(FEED_COLLECTION_SCHEMA).parquet(table_path(tables_dir, "feed_collection"))
