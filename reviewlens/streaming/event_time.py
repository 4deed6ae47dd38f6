"""Daily brand counts by comment time on the stream, with a watermark.

Unlike the arrival-time jobs, this one groups good lines by the UTC day of
their comment time with Spark's stateful streaming aggregation. The
watermark trails the largest comment time seen by ``delay`` (times in milliseconds are
read as such, or one of them would end all days); a line whose
day window already closed behind the watermark is dropped as too late.
Spark keeps the running count of each (day, brand) in its state store and,
in update mode, emits the changed counts after every micro-batch; each
emitted count replaces the previous one for its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.batching import epoch_seconds
from reviewlens.functions.brands import brand_of
from reviewlens.plans.feed import decode_feed
from reviewlens.session import new_work_dir
from reviewlens.streaming.feed_rankings import feed_source

DAY = "1 day"

#: Parts of the kept counts. There is one count for each open day and brand, however many lines arrive, and every
#: part costs a task and several small files in every micro-batch.
STATE_PARTS = 4
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def event_time_counts(source: DataFrame, delay: str = "1 day") -> DataFrame:
    """Streaming (window start, brand, cnt) of good lines by comment day, watermarked."""
    # Bad lines have no time, and lines without one are in no window. A filter here would parse every line again.
    timed = decode_feed(source).select(F.timestamp_seconds(epoch_seconds("time_stamp")).alias("event_time"),
                        brand_of("reference_name").alias("brand"))
    return (timed.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", DAY), "brand")
            .agg(F.count(F.lit(1)).alias("cnt")))


def run_event_time_counts(spark: SparkSession, source: DataFrame, work_dir: str, delay: str = "1 day") -> str:
    """Run the watermarked aggregation until the input is exhausted; returns the updates folder."""
    updates = f"{work_dir}/updates"

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(F.unix_seconds(F.col("window.start")).alias("batch_id"), "brand", "cnt",
                            F.lit(epoch_id).cast("long").alias("epoch"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(updates))

    writer = (event_time_counts(source, delay).writeStream.outputMode("update")
              .foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
              .trigger(availableNow=True))
    # A query keeps the settings that its session has at the start.
    conf = source.sparkSession.conf
    parts = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(min(STATE_PARTS, int(parts))))
    try:
        query = writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, parts)
    query.awaitTermination()
    return updates


def latest_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The last emitted count of every (day, brand)."""
    rows = spark.read.parquet(updates)
    latest = Window.partitionBy("batch_id", "brand").orderBy(F.col("epoch").desc())
    return (rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select(F.col("batch_id").cast("long"), "brand", F.col("cnt").cast("long")))


def stream_brand_counts_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily brand counts by comment time, late lines beyond the watermark dropped."""
    work = new_work_dir(spark, "stream_brand_counts_event_time")
    updates = run_event_time_counts(spark, feed_source(spark, tables_dir), work)
    return latest_counts(spark, updates)
