"""New-product detection on the feed: the first arrival of every distinct title.

Spark's streaming aggregation keeps one row of state per title: its first line
(smallest ``recv_seq`` and that line's arrival second) and its count of good
lines. After each micro-batch the titles it changed are stored in a folder of
their own. A title is new in the micro-batch whose time is both the earliest and
the latest at which it was seen. For more titles than executors hold in memory,
set the session's state store to RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.batching import arrival_second
from reviewlens.plans.feed import decode_feed
from reviewlens.streaming.store import StoredStream


def counted_titles(source: DataFrame) -> DataFrame:
    """Streaming (title, first line, good lines so far, times of its first and latest micro-batch)."""
    good = decode_feed(source).where(~F.col("bad") & F.col("reference_name").isNotNull()).select(
        "reference_name", "recv_seq", arrival_second("received_at").alias("batch_id"), F.current_timestamp().alias("_now"))
    return good.groupBy("reference_name").agg(
        F.min(F.struct("recv_seq", "batch_id")).alias("_first"), F.count(F.lit(1)).alias("lines"),
        F.min("_now").alias("_since"), F.max("_now").alias("_until"))


class FirstSeenTitles(StoredStream):
    """Keep the titles seen across micro-batches; record each as new once."""

    def start(self, source: DataFrame, checkpoint: str, every: str | None = None) -> StreamingQuery:
        writer = (counted_titles(source).writeStream.outputMode("update").foreachBatch(self.on_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
        return writer.start()

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("reference_name", F.col("_first.recv_seq").alias("first_seq"),
                            F.col("_first.batch_id").alias("first_batch"), "lines", (F.col("_since") == F.col("_until")).alias("new"))
        self.store.write(epoch_id, "titles", rows.withColumn("epoch", F.lit(epoch_id)))

    def result(self) -> DataFrame:
        """Every title as its latest micro-batch left it."""
        rows = self.store.read("titles")
        newest = rows.groupBy("reference_name").agg(F.max_by(F.struct("first_seq", "first_batch", "lines"), "epoch").alias("_row"))
        return newest.select("reference_name", "_row.*")

    def new_titles(self) -> DataFrame:
        """Each title as recorded in the micro-batch where it first arrived."""
        return self.store.read("titles").where("new").drop("new", "epoch")
