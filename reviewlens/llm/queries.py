"""The operators over whole tables of a folder, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (contexttree, decontaminate, innerproduct, language, neardup, neighbours, packing, pseudonyms, resample, toxicity,
                            urlfilter, wrappers)
from reviewlens.llm.language import held_out
from reviewlens.llm.urlfilter import ALLOW, BLOCK, Rule

#: Which sites' pages may be used.
URL_RULES = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
             Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/")]

#: Names the setting that holds the secret key of the pseudonyms.
PSEUDONYM_KEY = "reviewlens.pseudonym.key"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark, with a digest of the items found in it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.overlap(docs, table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "longest_match", "longest_at")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of a public byte-level vocabulary."""
    return packing.pack(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is kept from learning, to measure accuracy on."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    kept = held_out(F.col("doc_id"), 4, 2)
    tagger = language.fit(docs.where(~kept))
    return language.predict(docs.drop("lang"), tagger).select("doc_id", kept.alias("held_out"), "lang_pred", "score", "spans")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is; a fifth of the documents is kept from learning, to measure accuracy on."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = held_out(F.col("doc_id"), 5, 0)
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~kept)
    tagger = toxicity.fit(docs.join(labels, "doc_id"))
    return toxicity.score(docs, tagger).select("doc_id", kept.alias("held_out"), "score", "predicted", "spans")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and how many documents that has."""
    return neardup.classes(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "class_size")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, and the number of replacements.

    Without a secret key in the session's settings the pseudonyms still link equal
    values, but anyone can undo them.
    """
    key = spark.conf.get(PSEUDONYM_KEY, "not a secret")
    return pseudonyms.pseudonymize(table(spark, tables_dir, "documents").select("doc_id", "text"), key, count="n_replaced")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address and its equivalents."""
    return urlfilter.judge(table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return wrappers.extract(table(spark, tables_dir, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a context tree; a tenth of the documents is kept from the tree."""
    return contexttree.score(table(spark, tables_dir, "documents"), held_out(F.col("doc_id"), 10, 0))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest others of every hundredth vector."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten others with the largest inner products with every hundredth vector."""
    return innerproduct.largest_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that they use words like the benchmark does."""
    return resample.importance_sample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the strongest one, and digests of all runs and of the text without them."""
    line = lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))
    top = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"), top["period"].alias("period"),
        F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
