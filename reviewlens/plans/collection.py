"""Jobs over the stored comment collection.

Each job has a DataFrame-level function (``*_of``) holding the logic and a
``(spark, tables_dir)`` entry point that reads ``comment_docs.parquet`` from
the folder. Days are UTC days of comment time (``time_stamp``); a document
with no time counts in a null day of its own, so counts always sum to the
collection. Documents stored twice count twice unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.batching import DAY_SECONDS, day_batch
from reviewlens.functions.brands import brand_of, brand_of_titles, matching_labels
from reviewlens.functions.decode import comment_id_key
from reviewlens.functions.text import row_text, title_key
from reviewlens.operators.partials import with_other_units, write_unit
from reviewlens.operators.ranking import (count_by, first_keys, global_rank, newest_first, rank_order, rank_spread,
                                          rank_within, ranking, top_n)
from reviewlens.operators.snapshot import snapshot_frames
from reviewlens.session import checkpoint_root, new_work_dir
from reviewlens.sources.collection import COMMENT_DOCS_SCHEMA, brand_aliases, comment_docs

DAILY_RANKING_DDL = "batch_id BIGINT, brand STRING, cnt BIGINT, rnk BIGINT"


# ---------------------------------------------------------------- building blocks

def with_day(docs: DataFrame) -> DataFrame:
    return docs.withColumn("batch_id", day_batch("time_stamp"))


def with_brand(docs: DataFrame) -> DataFrame:
    return docs.withColumn("brand", brand_of("reference_name"))


def title_counts(docs: DataFrame) -> DataFrame:
    """Documents per exact non-null title: the pre-aggregate most title jobs start from."""
    return count_by(docs.where(F.col("reference_name").isNotNull()), "reference_name")


# ---------------------------------------------------------------- scan and export

def collection_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document, every column, declared types; no filter or sort."""
    return comment_docs(spark, tables_dir)


# Characters JSON leaves raw that line-oriented readers treat as line breaks.
_RAW_BREAKS = (("\u0085", "\\u0085"), ("\u2028", "\\u2028"), ("\u2029", "\\u2029"))


def document_line() -> Column:
    """A document as one JSON object on one line, nulls written out."""
    value = F.to_json(F.struct(*[F.col(f.name) for f in COMMENT_DOCS_SCHEMA.fields]),
                      {"ignoreNullFields": "false"})
    for raw, escaped in _RAW_BREAKS:
        value = F.replace(value, F.lit(raw), F.lit(escaped))
    return value


def export_lines_of(docs: DataFrame) -> DataFrame:
    """``(_id, value)``: each document as one JSON object, nulls written out."""
    return docs.select("_id", document_line().alias("value"))


def export_jsonl(docs: DataFrame, out_dir: str) -> None:
    """Write the documents as JSON-lines text files into ``out_dir``."""
    export_lines_of(docs).select("value").write.mode("overwrite").text(out_dir)


def collection_export_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the collection as JSON lines and return what was written, keyed by ``_id``."""
    out_dir = new_work_dir(spark, "collection_export_jsonl")
    export_jsonl(comment_docs(spark, tables_dir), out_dir)
    written = spark.read.text(out_dir)
    return written.select(F.get_json_object("value", "$._id").alias("_id"), "value")


def write_replay(docs: DataFrame, out_dir: str) -> DataFrame:
    """Write all documents in comment-time order as JSON lines, and return the position of each.

    Files are named in that order, and none holds more than a task's share. Null
    times come last; equal times go by ``_id``.
    """
    order = [F.col("time_stamp").asc_nulls_last(), F.col("_id")]
    placed = global_rank(docs.select("_id", "time_stamp", document_line().alias("value")), order, "pos")
    placed = placed.checkpoint()
    placed.select("value").write.text(out_dir)
    return placed.select("pos", "_id", "time_stamp")


def collection_sorted_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole collection in comment-time order, written as the lines a feeder replays."""
    checkpoint_root(spark)
    return write_replay(comment_docs(spark, tables_dir), f"{new_work_dir(spark, 'collection_sorted_replay')}/lines")


# ---------------------------------------------------------------- classification

def brand_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand of every stored document by the built-in dictionary."""
    return comment_docs(spark, tables_dir).select("_id", brand_of("reference_name").alias("brand"))


def with_custom_brand(docs: DataFrame, aliases: DataFrame) -> DataFrame:
    return brand_of_titles(docs, "reference_name", aliases)


def brand_classify_custom_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand of every stored document by the caller's dictionary table."""
    docs = with_custom_brand(comment_docs(spark, tables_dir), brand_aliases(spark, tables_dir))
    return docs.select("_id", "brand")


def title_brand_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct title with its brand and number of documents."""
    counts = title_counts(comment_docs(spark, tables_dir))
    return counts.select("reference_name", brand_of("reference_name").alias("brand"), "cnt")


def multi_brand_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles naming aliases of two or more brands; dictionary order picks the brand."""
    counts = title_counts(comment_docs(spark, tables_dir))
    labelled = counts.select("reference_name", "cnt", matching_labels("reference_name").alias("labels"))
    return (labelled.where(F.size("labels") >= 2)
            .select("reference_name", F.col("labels")[0].alias("brand"), "labels",
                    F.size("labels").cast("int").alias("n_labels"), "cnt"))


def unclassified_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles the built-in dictionary cannot place, most commented first."""
    counts = title_counts(comment_docs(spark, tables_dir))
    other = counts.where(brand_of("reference_name") == F.lit("其他"))
    return global_rank(other, rank_order("reference_name")).select("reference_name", "cnt", "rnk")


# ---------------------------------------------------------------- daily rankings

def daily_product_ranking_of(docs: DataFrame) -> DataFrame:
    return ranking(with_day(docs), "batch_id", "reference_name")


def daily_brand_ranking_of(docs: DataFrame) -> DataFrame:
    return ranking(with_brand(with_day(docs)), "batch_id", "brand")


def daily_product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles ranked by documents within each UTC day."""
    counts = count_by(with_day(comment_docs(spark, tables_dir)), ["batch_id", "reference_name"])
    return rank_spread(counts, "batch_id", rank_order("reference_name"))


def publish_daily_ranking(ranked: DataFrame, path: str) -> None:
    """Write a ranking partitioned by ``batch_id``, replacing only the days it holds."""
    # An explicit partition count keeps adaptive execution from folding all
    # days into one writing task; each day still lands in exactly one file.
    writers = ranked.sparkSession.sparkContext.defaultParallelism
    (ranked.repartition(writers, "batch_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_daily_ranking(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(DAILY_RANKING_DDL).parquet(path)
            .select("batch_id", "brand", "cnt", "rnk"))


def daily_brand_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by documents within each UTC day, published as a day-partitioned table."""
    path = new_work_dir(spark, "daily_brand_ranking")
    publish_daily_ranking(daily_brand_ranking_of(comment_docs(spark, tables_dir)), path)
    return read_daily_ranking(spark, path)


def daily_brand_ranking_custom_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily brand ranking with the caller's dictionary table."""
    docs = with_custom_brand(with_day(comment_docs(spark, tables_dir)), brand_aliases(spark, tables_dir))
    return ranking(docs, "batch_id", "brand")


def daily_product_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most commented titles of each day."""
    return top_n(daily_product_ranking_of(comment_docs(spark, tables_dir)), 3)


def daily_brand_top9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine leading brands of each day."""
    return top_n(daily_brand_ranking_of(comment_docs(spark, tables_dir)), 9)


def daily_comment_id_counts_of(docs: DataFrame) -> DataFrame:
    keyed = with_day(docs).select("batch_id", comment_id_key("comment_id").alias("comment_id"))
    return count_by(keyed, ["batch_id", "comment_id"])


def daily_comment_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per comment id within each day; a count above 1 is a repeat."""
    return daily_comment_id_counts_of(comment_docs(spark, tables_dir))


def daily_comment_id_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest comment-id keys of each day with their counts."""
    counts = daily_comment_id_counts(spark, tables_dir)
    return first_keys(counts, "batch_id", "comment_id", 10).select("batch_id", "rn", "comment_id", "cnt")


def ranking_rows_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily brand ranking row as the viewer's ``(brand,count)`` text."""
    ranked = daily_brand_ranking_of(comment_docs(spark, tables_dir))
    return ranked.select("batch_id", "rnk", row_text("brand", "cnt").alias("line"))


def daily_brand_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's brand ranking as one CRLF-terminated text frame."""
    ranked = daily_brand_ranking_of(comment_docs(spark, tables_dir))
    return snapshot_frames(ranked, "batch_id", "brand")


def daily_timestamps_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment time of each day, newest first, duplicates kept."""
    docs = with_day(comment_docs(spark, tables_dir)).where(F.col("time_stamp").isNotNull())
    return newest_first(docs, "batch_id", "time_stamp")


def daily_brand_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's share of the day's documents."""
    counts = count_by(with_brand(with_day(comment_docs(spark, tables_dir))), ["batch_id", "brand"])
    day_total = F.sum("cnt").over(Window.partitionBy("batch_id"))
    return counts.select("batch_id", "brand", "cnt", (F.col("cnt") / day_total).cast("double").alias("share"))


def daily_brand_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's daily rank against its rank on the previous calendar day."""
    ranked = daily_brand_ranking_of(comment_docs(spark, tables_dir)).where(F.col("batch_id").isNotNull())
    earlier = Window.partitionBy("brand").orderBy("batch_id")
    last_day, last_rank = F.lag("batch_id").over(earlier), F.lag("rnk").over(earlier)
    return (ranked.withColumn("prev_rnk", F.when(last_day == F.col("batch_id") - DAY_SECONDS, last_rank))
            .select("batch_id", "brand", "rnk", "prev_rnk", (F.col("prev_rnk") - F.col("rnk")).alias("change")))


def daily_brand_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and brand: documents, documents with a star score, and their average score."""
    docs = with_brand(with_day(comment_docs(spark, tables_dir)))
    return docs.groupBy("batch_id", "brand").agg(
        F.count(F.lit(1)).alias("docs"), F.count("score").alias("scored"),
        F.avg("score").cast("double").alias("avg_score"))


def daily_brand_distinct_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and brand: documents, and distinct comment ids among them."""
    docs = with_brand(with_day(comment_docs(spark, tables_dir)))
    return docs.groupBy("batch_id", "brand").agg(
        F.count(F.lit(1)).alias("docs"), F.countDistinct("comment_id").alias("comments"))


def daily_new_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, titles whose first stored comment falls on it, and their documents that day."""
    docs = with_day(comment_docs(spark, tables_dir)).where(
        F.col("reference_name").isNotNull() & F.col("time_stamp").isNotNull())
    per_day = count_by(docs, ["reference_name", "batch_id"], "docs")
    first = per_day.withColumn("_first", F.min("batch_id").over(Window.partitionBy("reference_name")))
    return (first.where(F.col("batch_id") == F.col("_first"))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("new_titles"), F.sum("docs").cast("long").alias("docs")))


def normalized_product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily product ranking after folding case, width and spacing out of titles."""
    docs = with_day(comment_docs(spark, tables_dir))
    # Fold each distinct (day, title) once, not each document: the fold runs in Python.
    per_title = count_by(docs, ["batch_id", "reference_name"], "_n")
    keyed = per_title.withColumn("title_key", title_key("reference_name"))
    counts = keyed.groupBy("batch_id", "title_key").agg(F.sum("_n").cast("long").alias("cnt"))
    return rank_spread(counts, "batch_id", rank_order("title_key"))


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles written in several spellings that differ only by case, width or spacing."""
    counts = title_counts(comment_docs(spark, tables_dir)).withColumn("title_key", title_key("reference_name"))
    grouped = counts.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.array_sort(F.collect_list("reference_name")).alias("spellings"),
        F.sum("cnt").cast("long").alias("cnt"))
    return grouped.where(F.col("n_spellings") >= 2)


def duplicate_comment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment ids held by two or more stored documents."""
    docs = comment_docs(spark, tables_dir).where(F.col("comment_id").isNotNull())
    grouped = docs.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.countDistinct("reference_name").alias("n_titles"),
        F.min("_id").alias("first_id"))
    return grouped.where(F.col("n_docs") >= 2)


# ---------------------------------------------------------------- whole-collection rankings

def collection_brand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by documents over the whole collection."""
    return ranking(with_brand(comment_docs(spark, tables_dir)), None, "brand")


def collection_product_top(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most commented titles of the whole collection."""
    counts = title_counts(comment_docs(spark, tables_dir))
    top = counts.orderBy(*rank_order("reference_name")).limit(n)
    return rank_within(top, None, "reference_name").select("reference_name", "cnt", "rnk")


def top_products_per_brand(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most commented titles of each brand over the whole collection."""
    counts = title_counts(comment_docs(spark, tables_dir)).withColumn("brand", brand_of("reference_name"))
    return top_n(rank_within(counts, "brand", "reference_name"), n).select("brand", "reference_name", "cnt", "rnk")


# ---------------------------------------------------------------- incremental daily ranking

def upsert_daily_brand_ranking(spark: SparkSession, load: DataFrame, state_dir: str) -> None:
    """Fold one load of documents into the daily brand ranking under ``state_dir``.

    The load's per-day brand counts are stored under a key of the load (its
    smallest ``_id``; loads are disjoint), so a repeated load replaces its own
    counts. Then only the days the load touched are recomputed from all
    stored counts and replace those days in ``state_dir/ranking``, a table
    partitioned by ``batch_id``.
    """
    first = load.agg(F.min("_id")).first()[0]
    if first is None:
        return
    unit, partials = f"u{first}", f"{state_dir}/partials"
    partial = count_by(with_brand(with_day(load)), ["batch_id", "brand"]).persist()
    try:
        write_unit(partial, partials, unit)
        parts = with_other_units(partial, partials, unit)
        totals = parts.groupBy("batch_id", "brand").agg(F.sum("cnt").cast("long").alias("cnt"))
        publish_daily_ranking(rank_within(totals, "batch_id", "brand"), f"{state_dir}/ranking")
    finally:
        partial.unpersist()


def read_upserted_ranking(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_daily_ranking(spark, f"{state_dir}/ranking")
