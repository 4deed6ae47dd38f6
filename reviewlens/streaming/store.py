"""Tables that a stream keeps: a folder for each micro-batch, and a manifest of the folders in force.

A micro-batch writes its rows into folders of its own and then commits them all at
once by writing its manifest, a small file that lists every table's folders with the
range of batches they hold. Readers and later micro-batches follow the newest manifest,
so they open only folders with the batches they want. A micro-batch that is run again
starts from the manifest of the one before it and replaces its own folders.

Small folders are merged as they pile up, ``FAN`` at a time, so their number grows with
the logarithm of the number of micro-batches. Merged folders are removed once no
micro-batch that may run again needs them, if they were written in the same run.
"""

from __future__ import annotations

import json
import time
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

#: Column that names the folder of a row. Names sort like the micro-batches.
UNIT = "_unit"
#: So many folders of one size become one.
FAN = 16
#: A replaced folder stays for so many micro-batches, for those who still read it.
GRACE = 8


def unit_of(epoch_id: int) -> str:
    return f"u{epoch_id:012d}"


def latest(rows: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Of results published once per unit, the rows of each batch's newest unit."""
    newest = rows.groupBy(F.col(batch).alias("_of")).agg(F.max(UNIT).alias("_newest"))
    same = F.col(batch).eqNullSafe(F.col("_of")) & (F.col(UNIT) == F.col("_newest"))
    return rows.join(newest, same, "left_semi").drop(UNIT)


@dataclass(frozen=True)
class Unit:
    """A folder, how often it was merged, and bounds of the batches in it (null if the table isn't kept by batch)."""

    name: str
    merged: int = 0
    low: int | None = None
    high: int | None = None


class Files:
    """Small files and folders on any file system that the session can reach."""

    def __init__(self, spark: SparkSession):
        self._path, self._conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        at = self._path(path)
        return at.getFileSystem(self._conf), at

    def names(self, folder: str) -> list[str]:
        fs, at = self._at(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []

    def write(self, path: str, text: str) -> None:
        fs, at = self._at(path)
        out = fs.create(at, True)
        out.write(bytearray(text.encode()))
        out.close()

    def read(self, path: str) -> str:
        fs, at = self._at(path)
        source = fs.open(at)
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def remove(self, path: str) -> None:
        fs, at = self._at(path)
        fs.delete(at, True)


class Store:
    """The tables of one stream under ``out_dir``, and a little state that is committed with them."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir, self.files = spark, out_dir.rstrip("/"), Files(spark)
        self.epoch, self.tables, self.state = -1, {}, {}
        self._begun: SparkSession | None = None  # session of the micro-batch under way
        self._schemas: dict[str, StructType] = {}
        self._made: set[str] = set()
        self._stale: list[tuple[int, str]] = []
        self._load(None)

    def _load(self, before: int | None) -> None:
        """The newest whole manifest of a micro-batch earlier than ``before``."""
        self.epoch, self.tables, self.state = -1, {}, {}
        for name in reversed(self.files.names(f"{self.out_dir}/_manifest")):
            if not name.startswith("e") or (before is not None and int(name[1:]) >= before):
                continue
            try:
                found = json.loads(self.files.read(f"{self.out_dir}/_manifest/{name}"))
            except ValueError:  # its writer stopped halfway, so that micro-batch is run again
                continue
            self.epoch, self.state = int(name[1:]), found["state"]
            self.tables = {table: [Unit(*unit) for unit in units] for table, units in found["tables"].items()}
            return

    def begin(self, epoch_id: int, spark: SparkSession) -> None:
        """Start a micro-batch in its own session, maybe not for the first time."""
        if self.epoch >= epoch_id or self._begun:
            self._load(epoch_id)
        self._begun = spark
        while self._stale and self._stale[0][0] <= epoch_id - GRACE:
            self.files.remove(self._stale.pop(0)[1])

    def path(self, table: str, unit: str) -> str:
        return f"{self.out_dir}/{table}/{UNIT}={unit}"

    def write(self, epoch_id: int, table: str, rows: DataFrame, span: tuple[int, int] | None = None) -> None:
        """Write the micro-batch's rows of a table; ``span`` bounds its batches, of which it replaces earlier rows."""
        self._add(table, Unit(unit_of(epoch_id), 0, *(span or (None, None))), rows)

    def _add(self, table: str, unit: Unit, rows: DataFrame) -> None:
        path = self.path(table, unit.name)
        rows.write.mode("overwrite").parquet(path)
        self._schemas[table] = rows.schema
        self._made.add(path)
        self.tables.setdefault(table, []).append(unit)

    def commit(self, epoch_id: int) -> None:
        """Put the micro-batch's folders in force, all at once."""
        for table in self.tables:
            self._merge(epoch_id, table)
        tables = {table: [astuple(unit) for unit in units] for table, units in self.tables.items()}
        path = f"{self.out_dir}/_manifest/e{epoch_id:012d}"
        self.files.write(path, json.dumps({"tables": tables, "state": self.state}))
        self._stale.append((epoch_id, path))
        self.epoch, self._begun = epoch_id, None

    def _merge(self, epoch_id: int, table: str) -> None:
        """Make one folder of the last ones of equal size, if there are enough. This micro-batch's own may run again, so it stays."""
        units = sorted(self.tables[table], key=lambda unit: unit.name)
        own = [unit for unit in units if unit.name == unit_of(epoch_id)]
        units = units[:len(units) - len(own)]
        while len(units) >= FAN and len({unit.merged for unit in units[-FAN:]}) == 1:
            old = units[-FAN:]
            name = f"{old[-1].name.split('-')[0]}-m{old[0].merged + 1}"
            kept = old[0].low is not None
            rows = self._rows(table, old)
            # Later folders still win over this one, whose name sorts right after its last part.
            self._add(table, Unit(name, old[0].merged + 1, *((min(u.low for u in old), max(u.high for u in old)) if kept else ())),
                      (latest(rows) if kept else rows.drop(UNIT)).hint("rebalance"))
            self._stale += [(epoch_id, self.path(table, unit.name)) for unit in old if self.path(table, unit.name) in self._made]
            units = [*units[:-FAN], self.tables[table][-1]]
        self.tables[table] = units + own

    def _rows(self, table: str, units: list[Unit]) -> DataFrame:
        reader = (self._begun or self.spark).read.option("basePath", f"{self.out_dir}/{table}")
        if table in self._schemas:
            reader = reader.schema(StructType([*self._schemas[table].fields, StructField(UNIT, StringType())]))
        return reader.parquet(*[self.path(table, unit.name) for unit in units])

    def refresh(self) -> None:
        """Follow what others have committed. To read while a stream runs, use a ``Store`` of your own."""
        if not self._begun:
            self._load(None)

    def read(self, table: str) -> DataFrame:
        """All rows of a table; if it is kept by batch, each batch's newest."""
        self.refresh()
        units = self.tables[table]
        rows = self._rows(table, units)
        return latest(rows) if units[0].low is not None else rows.drop(UNIT)

    def own(self, epoch_id: int, table: str) -> DataFrame:
        """The rows that one micro-batch wrote."""
        return self._rows(table, [Unit(unit_of(epoch_id))]).drop(UNIT)

    def around(self, table: str, low: int, high: int, only: list[int] | None = None) -> DataFrame | None:
        """The newest rows of the batches from ``low`` to ``high``, or ``only`` some of them; None if no folder may hold any."""
        units = [unit for unit in self.tables.get(table, []) if unit.low <= high and unit.high >= low]
        wanted = F.col("batch_id").between(low, high) if only is None else F.col("batch_id").isin(only)
        return latest(self._rows(table, units).where(wanted)) if units else None

    def last_before(self, table: str, batch: int) -> DataFrame | None:
        """The newest rows of the last batch before ``batch``; None if there is none."""
        earlier = [unit for unit in self.tables.get(table, []) if unit.low < batch]
        if not earlier:
            return None
        # One of the folders has a batch here or later.
        rows = self.around(table, max(unit.high if unit.high < batch else unit.low for unit in earlier), batch - 1)
        return rows.join(rows.agg(F.max("batch_id").alias("_last")), F.col("batch_id") == F.col("_last"), "left_semi")


class StoredStream:
    """Base of streams that decode each micro-batch once and keep tables of results."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.store, self.completed = spark, Store(spark, out_dir), 0

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Write the micro-batch's rows to the store."""
        raise NotImplementedError

    def on_batch(self, batch: DataFrame, epoch_id: int) -> None:
        self.store.begin(epoch_id, batch.sparkSession)
        self.process(batch, epoch_id)
        self.store.commit(epoch_id)
        self.completed += 1

    def start(self, source: DataFrame, checkpoint: str, every: str | None = None) -> StreamingQuery:
        """Start the query: process what is available and stop, or take a micro-batch every ``every`` until stopped."""
        writer = source.writeStream.foreachBatch(self.on_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
        return writer.start()

    def run(self, source: DataFrame, checkpoint: str, stop_after: int | None = None, poll_seconds: float = 0.05) -> None:
        """Process everything available, then stop; or stop once ``stop_after`` micro-batches completed.

        A stopped run resumes from ``checkpoint`` when run again; a micro-batch
        interrupted by the stop is run again then and replaces its own rows.
        """
        query = self.start(source, checkpoint)
        if stop_after is None:
            query.awaitTermination()
            return
        start = self.completed
        while query.isActive and self.completed - start < stop_after:
            time.sleep(poll_seconds)
        query.stop()
        exc = query.exception()
        if exc is not None:
            raise exc
