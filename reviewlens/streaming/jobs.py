"""A restartable feed stream that maintains per-batch result tables.

The feed is read as a file stream (replayable, offsets in the checkpoint).
Each micro-batch is decoded once. Each maintained table gets the result rows of the arrival batches that the micro-batch touched:
its own counts, added to those published for the same batches before. Counts
therefore reset per arrival batch (never carried between seconds), an arrival
second split across two micro-batches is still counted whole, and a micro-batch
that is run again after a failure or restart replaces its own rows instead of
adding to them.

Three small jobs do a micro-batch: one finds its bounds, one decodes, counts, ranks and
writes, one reads what the console and the viewer get. Bad lines take one more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.batching import arrival_second
from reviewlens.plans.feed import BAD_COLUMNS, decode_feed, record_columns
from reviewlens.streaming.store import StoredStream

Span = tuple[int, int]
AfterBatch = Callable[[int, Span], None]

#: Bounds of the batches of a micro-batch without lines.
NOTHING: Span = (1, 0)


@dataclass
class MaintainedTable:
    """A result table kept current from additive rows.

    ``partial`` maps a decoded micro-batch (``decode_feed`` columns) to rows with a
    ``batch_id`` column; rows with equal ``keys`` are one, with ``sums`` added up.
    ``finish`` adds columns to the summed rows of whole batches, such as their rank.
    A batch id lies up to ``before`` seconds before the arrival of its lines.
    ``derived`` tables are computed from the rows just written.
    """

    name: str
    partial: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    sums: Sequence[str] = ("cnt",)
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows
    before: int = 0
    derived: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)


class FeedStream(StoredStream):
    """Run a set of maintained tables over a stream of feed rows."""

    def __init__(self, spark: SparkSession, out_dir: str, tables: Sequence[MaintainedTable], after_batch: Sequence[AfterBatch] = ()):
        super().__init__(spark, out_dir)
        self.tables, self.after_batch, self.columns = list(tables), list(after_batch), record_columns()

    def result(self, table: str) -> DataFrame:
        """The current rows of every arrival batch."""
        return self.store.read(table)

    def quarantine(self) -> DataFrame:
        return self.store.read("quarantine")

    def _publish(self, table: MaintainedTable, decoded: DataFrame, epoch_id: int, span: Span) -> None:
        rows = table.partial(decoded).withColumn("_new", F.lit(True))
        low, high = span = (span[0] - table.before, span[1]) if span != NOTHING else NOTHING
        earlier = self.store.around(table.name, low, high)
        if earlier is not None:
            rows = rows.unionByName(earlier.select(*[c for c in rows.columns if c != "_new"], F.lit(False).alias("_new")))
        whole = rows.groupBy(*table.keys).agg(*[F.sum(c).cast("long").alias(c) for c in table.sums], F.max("_new").alias("_new"))
        if earlier is not None:
            touched = F.max("_new").over(Window.partitionBy("batch_id"))
            whole = whole.withColumn("_new", touched).where("_new")
        self.store.write(epoch_id, table.name, table.finish(whole.drop("_new")), span)
        for name, derive in table.derived.items():
            self.store.write(epoch_id, name, derive(self.store.own(epoch_id, table.name)), span)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        second = arrival_second("received_at")
        low, high = batch.agg(F.min(second), F.max(second)).first()
        span = NOTHING if low is None else (low, high)
        seen = Observation()
        decoded = decode_feed(batch, self.columns).observe(seen, F.count_if("bad").alias("bad"))
        # One table decodes while it counts; several share the decoded lines.
        decoded = decoded.persist() if len(self.tables) > 1 else decoded
        try:
            for table in self.tables:
                if span != NOTHING or table.name not in self.store.tables:
                    self._publish(table, decoded, epoch_id, span)
            if "quarantine" not in self.store.tables or (span != NOTHING and seen.get["bad"]):
                self.store.write(epoch_id, "quarantine", decode_feed(batch, self.columns).where("bad").select(*BAD_COLUMNS))
            if span != NOTHING:
                for hook in self.after_batch:
                    hook(epoch_id, span)
        finally:
            decoded.unpersist()
