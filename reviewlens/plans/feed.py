"""Jobs over the received comment feed.

Every job decodes lines the same way (see ``reviewlens.functions.decode``):
bad lines count in no group and go to a quarantine output instead. The
arrival second of a line is its ``received_at`` floored to a whole second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewlens.functions.batching import arrival_second, epoch_seconds
from reviewlens.functions.decode import (DOCUMENT_FIELDS, comment_id_key, decoded_document, is_bad, is_blank,
                                         parse_line, record_fields, whole_number)
from reviewlens.operators.ranking import global_running_max
from reviewlens.session import new_work_dir
from reviewlens.sources.collection import feed_collection
from reviewlens.sources.feed import comment_feed

META = ("recv_seq", "received_at", "feed_file")
RECORD_COLUMNS = ("recv_seq", "received_at", "comment_id", "reference_name", "time_stamp")
BAD_COLUMNS = ("recv_seq", "received_at", "feed_file", "line")


def record_columns() -> tuple[Column, list[Column]]:
    """The expressions of ``decode_feed``. Streams build them once and use them for every micro-batch."""
    bad = is_bad(F.col("_p"))
    fields = [F.when(~bad, c).alias(name) for name, c in record_fields(F.col("line"), F.col("_p")).items()]
    return parse_line("line"), [bad.alias("bad"), *fields]


def decode_feed(feed: DataFrame, columns: tuple[Column, list[Column]] | None = None) -> DataFrame:
    """Feed rows with a ``bad`` flag and the decoded record fields (null on bad lines)."""
    parsed, fields = columns or record_columns()
    return feed.withColumn("_p", parsed).select(*feed.columns, *fields)


class BadLineError(ValueError):
    """Strict decoding met a line that is not one JSON object."""


def check_strict(decoded: DataFrame) -> None:
    """Raise ``BadLineError`` naming the first bad line (smallest ``recv_seq``), if any."""
    first = decoded.agg(F.min(F.when(F.col("bad"), F.col("recv_seq"))).alias("s"),
                        F.max(F.col("bad").cast("int")).alias("any")).first()
    if first["any"]:
        raise BadLineError(f"bad feed line at recv_seq {first['s']}")


def good_records(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Decoded records of the good lines, with ``feed_file`` and the arrival second."""
    decoded = decode_feed(feed)
    if strict:
        check_strict(decoded)
    return (decoded.where(~F.col("bad"))
            .withColumn("batch_id", arrival_second("received_at"))
            .drop("bad", "line"))


def write_decoded(feed: DataFrame, out_dir: str, strict: bool = False) -> tuple[str, str]:
    """Decode once and write ``records`` and ``quarantine`` tables in a single pass.

    Both outputs come from one scan: rows are tagged good or bad and written
    partitioned by that tag. Returns the two folders. In strict mode a first
    pass checks for bad lines and raises before anything is written.
    """
    decoded = decode_feed(feed)
    if strict:
        check_strict(decoded)
    tagged = decoded.select(
        *META,
        F.when(F.col("bad"), F.col("line")).alias("line"),
        "comment_id", "reference_name", "time_stamp",
        F.when(F.col("bad"), F.lit("bad")).otherwise(F.lit("good")).alias("quality"))
    tagged.write.mode("overwrite").partitionBy("quality").parquet(out_dir)
    return f"{out_dir}/quality=good", f"{out_dir}/quality=bad"


def _good_rows(like: DataFrame, out_dir: str) -> DataFrame:
    """The good part of a written feed, in the columns of ``like``; readable also if it has no rows."""
    schema = StructType([*like.schema.fields, StructField("quality", StringType())])
    return like.sparkSession.read.schema(schema).parquet(out_dir).where("quality = 'good'").select(*like.columns)


def feed_decode(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Decode the feed into records; bad lines go to the quarantine table (or fail, if strict)."""
    feed, out_dir = comment_feed(spark, tables_dir), new_work_dir(spark, "feed_decode")
    write_decoded(feed, out_dir, strict)
    return _good_rows(decode_feed(feed).select(*RECORD_COLUMNS), out_dir)


def feed_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: every line that is not one JSON object, as received, and nothing else."""
    out_dir = new_work_dir(spark, "feed_bad_lines")
    bad = decode_feed(comment_feed(spark, tables_dir)).where("bad").select(*BAD_COLUMNS)
    bad.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(bad.schema).parquet(out_dir)


def validation_report_of(feed: DataFrame, strict: bool = False) -> DataFrame:
    decoded = decode_feed(feed)
    good = ~F.col("bad")
    report = decoded.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(good, 1)).alias("good_lines"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_lines"),
        F.count(F.when(F.col("bad") & is_blank("line"), 1)).alias("blank_lines"),
        F.min(F.when(F.col("bad"), F.col("recv_seq"))).alias("first_bad_seq"),
        F.count(F.when(good & F.col("reference_name").isNull(), 1)).alias("missing_title"),
        F.count(F.when(good & F.col("time_stamp").isNull(), 1)).alias("missing_time"))
    if strict:
        failure = F.raise_error(F.concat(F.lit("feed holds bad lines; first at recv_seq "),
                                         F.col("first_bad_seq").cast("string")))
        report = report.where(F.when(F.col("bad_lines") > 0, failure.cast("boolean")).otherwise(F.lit(True)))
    return report


def feed_validation_report(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """One row of line counts: good, bad, blank, first bad line, missing fields."""
    return validation_report_of(comment_feed(spark, tables_dir), strict)


def decode_documents(feed: DataFrame) -> DataFrame:
    """Good lines as complete typed documents; the ``bad`` flag as in ``decode_feed``."""
    parsed = feed.withColumn("_p", parse_line("line", DOCUMENT_FIELDS))
    return parsed.select(*feed.columns, is_bad(F.col("_p")).alias("bad"),
                         *decoded_document(F.col("line"), F.col("_p")))


def feed_decode_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode lines into the stored collection's ten typed fields; quarantine bad lines."""
    out_dir = new_work_dir(spark, "feed_decode_full")
    docs = decode_documents(comment_feed(spark, tables_dir))
    tagged = docs.withColumn("quality", F.when(F.col("bad"), F.lit("bad")).otherwise(F.lit("good")))
    tagged = tagged.withColumn("line", F.when(F.col("bad"), F.col("line"))).drop("bad")
    tagged.write.mode("overwrite").partitionBy("quality").parquet(out_dir)
    return _good_rows(docs.select("recv_seq", *DOCUMENT_FIELDS), out_dir)


# ---------------------------------------------------------------- feed reports

def feed_resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts received more than once (blank lines left out)."""
    feed = comment_feed(spark, tables_dir).where(~is_blank("line"))
    grouped = feed.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("recv_seq").alias("first_seq"), F.max("recv_seq").alias("last_seq"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    return grouped.where(F.col("n") >= 2)


def conflicting_comment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment ids that arrive with more than one product title."""
    recs = good_records(comment_feed(spark, tables_dir)).where(
        F.col("comment_id").isNotNull() & F.col("reference_name").isNotNull())
    grouped = recs.groupBy("comment_id").agg(
        F.countDistinct("reference_name").alias("n_titles"), F.count(F.lit(1)).alias("n_lines"))
    return grouped.where(F.col("n_titles") >= 2)


def late_lines_of(recs: DataFrame) -> DataFrame:
    """Records whose comment time is below the largest among lines received before them."""
    recs = recs.where(F.col("time_stamp").isNotNull())
    scanned = global_running_max(recs.select("recv_seq", "batch_id", "time_stamp"), "recv_seq", "time_stamp",
                                 "prior_max")
    late = scanned.where(F.col("time_stamp") < F.col("prior_max"))
    return late.select("recv_seq", "batch_id", "time_stamp", "prior_max",
                       (F.col("prior_max") - F.col("time_stamp")).alias("lag"))


def out_of_order_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late lines: comment time below the largest time among lines received before them."""
    return late_lines_of(good_records(comment_feed(spark, tables_dir))).select("recv_seq", "time_stamp", "prior_max", "lag")


def stream_late_lines_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival second with late lines: how many arrived and the largest lag in seconds, to watch producer delay."""
    recs = good_records(comment_feed(spark, tables_dir))
    late = late_lines_of(recs.withColumn("time_stamp", epoch_seconds("time_stamp")))
    return late.groupBy("batch_id").agg(F.count(F.lit(1)).alias("late_lines"),
                                        F.max("lag").cast("long").alias("max_lag"))


def comment_ids_across_seconds_of(recs: DataFrame) -> DataFrame:
    keyed = recs.select(comment_id_key("comment_id").alias("comment_id"), "batch_id")
    grouped = keyed.groupBy("comment_id").agg(
        F.countDistinct("batch_id").alias("n_batches"), F.count(F.lit(1)).alias("n_lines"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
    return grouped.where(F.col("n_batches") >= 2)


def stream_comment_ids_across_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment ids seen in two or more arrival seconds, which per-second counts cannot show."""
    return comment_ids_across_seconds_of(good_records(comment_feed(spark, tables_dir)))


def feed_collection_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment ids that were received but never stored, or stored but never received."""
    ids = lambda df, side: df.select(whole_number(F.col("comment_id").cast("string")).alias("comment_id"), F.lit(side).alias("side"))
    both = ids(good_records(comment_feed(spark, tables_dir)), "feed").unionByName(ids(feed_collection(spark, tables_dir), "collection"))
    found = both.where(F.col("comment_id").isNotNull()).groupBy("comment_id").agg(
        F.min("side").alias("first"), F.max("side").alias("last"), F.count(F.lit(1)).alias("n"))
    missing = F.when(F.col("first") == "feed", F.lit("collection")).otherwise(F.lit("feed"))
    return found.where(F.col("first") == F.col("last")).select("comment_id", missing.alias("missing_from"), "n")
