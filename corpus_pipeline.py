"""From raw documents to packed training sequences, one operator after the other.

Every stage takes ``(spark, docs, tables_dir)`` and gives a DataFrame, which is
written as Parquet and read again as the next stage's documents, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontaminate, language, neardup, packing, pseudonyms
from reviewlens.llm.queries import PSEUDONYM_KEY, table
from reviewlens.operators.components import pinned


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without letters, or without one language for half of their words, go."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays: that with the smallest id."""
    return neardup.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark go."""
    return decontaminate.remove_contaminated(docs, table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data becomes pseudonyms; all documents stay."""
    changed = pseudonyms.pseudonymize(docs, spark.conf.get(PSEUDONYM_KEY, "not a secret"))
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = pinned(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
