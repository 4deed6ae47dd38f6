"""Store received comments: merge the documents of the feed into the collection.

The collection is a table in parts by a hash of ``_id``. A micro-batch rewrites the
parts that its documents fall into and leaves all others alone; readers take the newest
copy of each part. A micro-batch that is run again replaces its own copies, so a stream
that is stopped and started again neither loses nor doubles a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.decode import DOCUMENT_FIELDS, whole_number
from reviewlens.plans.feed import BAD_COLUMNS, decode_documents
from reviewlens.session import new_work_dir
from reviewlens.sources.collection import comment_docs
from reviewlens.streaming.feed_rankings import feed_source
from reviewlens.streaming.store import StoredStream

#: Parts of the collection.
PARTS = 4096


def part_of(doc_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(PARTS))


class MergedCollection(StoredStream):
    """``stored`` with every received document in place of, or next to, those it has.

    Of several documents with one ``_id`` that received last is kept. Bad lines and
    lines without an ``_id`` go to the quarantine table. ``stored`` is read only by the
    first micro-batch, which writes all parts.
    """

    def __init__(self, spark: SparkSession, out_dir: str, stored: DataFrame):
        super().__init__(spark, out_dir)
        self.stored = stored

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        docs = decode_documents(batch).persist()
        storable = ~F.col("bad") & F.col("_id").isNotNull()
        try:
            self.store.write(epoch_id, "quarantine", docs.where(~storable).select(*BAD_COLUMNS))
            received = docs.where(storable).withColumn("comment_id", whole_number("comment_id")).select("recv_seq", *DOCUMENT_FIELDS)
            if "collection" in self.store.tables:
                touched = [r[0] for r in received.select(part_of("_id")).distinct().collect()]  # no more than there are parts
                before = self.store.around("collection", 0, PARTS - 1, touched).select("recv_seq", *DOCUMENT_FIELDS) if touched else None
            else:
                before = self.stored.select(F.lit(-1).cast("long").alias("recv_seq"), *DOCUMENT_FIELDS)
            if before is None:
                return
            newest = before.unionByName(received).groupBy("_id").agg(F.max_by(F.struct("recv_seq", *DOCUMENT_FIELDS[1:]), "recv_seq").alias("_doc"))
            rows = newest.select(part_of("_id").alias("batch_id"), "_id", "_doc.*")
            # In order of their parts, so that readers of a few skip the rest of the files.
            self.store.write(epoch_id, "collection", rows.repartitionByRange("batch_id").sortWithinPartitions("batch_id"), (0, PARTS - 1))
        finally:
            docs.unpersist()

    def collection(self) -> DataFrame:
        return self.store.read("collection").select(*DOCUMENT_FIELDS)


def collection_merge_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored collection after every comment of the feed has been merged into it, written as a table."""
    work = new_work_dir(spark, "collection_merge_feed")
    job = MergedCollection(spark, f"{work}/out", comment_docs(spark, tables_dir))
    job.run(feed_source(spark, tables_dir), f"{work}/checkpoint")
    return job.collection()
