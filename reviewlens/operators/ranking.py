"""Counting and ranking within batches.

``count_by`` is a two-phase hash aggregate (partial counts per task, then a
shuffle of the partial rows), so a key that holds a third of all rows costs
one partial row per task, not a hot reducer. Ranks are ``row_number`` over
``(cnt desc, key asc nulls last)`` within each batch: the order is total, so
the output is deterministic. Filtering ``rnk <= n`` right after the window
lets Catalyst insert a per-task group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str] | None) -> list[str]:
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def count_by(df: DataFrame, keys: str | Sequence[str], cnt: str = "cnt") -> DataFrame:
    """One row per distinct key tuple with the number of input rows; nulls form groups."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(cnt))


def rank_order(key: str, cnt: str = "cnt") -> list[Column]:
    return [F.col(cnt).desc(), F.col(key).asc_nulls_last()]


def rank_within(df: DataFrame, batch: str | Sequence[str] | None, key: str,
                cnt: str = "cnt", rnk: str = "rnk") -> DataFrame:
    """Number rows from 1 by ``cnt`` descending, then ``key`` ascending, nulls last."""
    parts = _cols(batch)
    window = (Window.partitionBy(*parts) if parts else Window.partitionBy()).orderBy(*rank_order(key, cnt))
    return df.withColumn(rnk, F.row_number().over(window).cast("long"))


def ranking(df: DataFrame, batch: str | Sequence[str] | None, key: str,
            cnt: str = "cnt", rnk: str = "rnk") -> DataFrame:
    """Count rows per (batch, key) and rank the keys of each batch."""
    counted = count_by(df, _cols(batch) + [key], cnt)
    return rank_within(counted, batch, key, cnt, rnk).select(*_cols(batch), key, cnt, rnk)


def top_n(ranked: DataFrame, n: int, rnk: str = "rnk") -> DataFrame:
    """Rows with rank at most ``n`` (exactly min(n, keys) rows per batch)."""
    return ranked.where(F.col(rnk) <= n)


def first_keys(counts: DataFrame, batch: str | Sequence[str] | None, key: str, n: int,
               rn: str = "rn") -> DataFrame:
    """The ``n`` smallest keys of each batch in code-point order, numbered from 1."""
    parts = _cols(batch)
    window = (Window.partitionBy(*parts) if parts else Window.partitionBy()).orderBy(F.col(key).asc_nulls_last())
    return counts.withColumn(rn, F.row_number().over(window).cast("long")).where(F.col(rn) <= n)


def newest_first(df: DataFrame, batch: str, ts: str = "time_stamp", rnk: str = "rnk",
                 chunk: int = 100_000) -> DataFrame:
    """Every row of each batch numbered 1..n by ``ts`` descending, nulls after all times.

    Rows with equal ``(batch, ts)`` are indistinguishable in the output, so
    the ranks are derived from counts instead of sorting each batch in one
    task: see ``newest_first_from_counts``.
    """
    return newest_first_from_counts(count_by(df.select(batch, ts), [batch, ts], "_c"), batch, ts, "_c", rnk, chunk)


def newest_first_from_counts(counts: DataFrame, batch: str, ts: str, cnt: str, rnk: str = "rnk",
                             chunk: int = 100_000) -> DataFrame:
    """Expand ``(batch, ts, cnt)`` counts into ranked rows, ``ts`` descending, nulls last.

    A window over the distinct times of each batch turns counts into rank
    offsets; each group's rank range is then emitted in chunks of at most
    ``chunk`` rows, spread over all tasks, so a time holding a third of all
    rows still becomes many small tasks.
    """
    before = (Window.partitionBy(batch).orderBy(F.col(ts).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_before", F.coalesce(F.sum(cnt).over(before), F.lit(0)))
    starts = offsets.select(
        batch, ts, F.col(cnt).alias("_c"), "_before",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(cnt) - 1, F.lit(chunk).cast("long"))).alias("_start"))
    spread = starts.repartition(F.col(batch), F.col(ts), F.col("_start"))
    ranked = spread.select(
        batch, ts,
        F.explode(F.sequence(F.col("_before") + F.col("_start") + 1,
                             F.col("_before") + F.least(F.col("_start") + chunk, F.col("_c")))).alias(rnk))
    return ranked.withColumn(rnk, F.col(rnk).cast("long"))


# Row numbers leave so many bits to the position within a partition.
_ROW_BITS = 33


def _fixed_range_partitions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, number partitions and rows, and pin them with a checkpoint.

    ``_row`` grows by one from row to row of a partition. The checkpoint
    (reliable, in the session's checkpoint folder) fixes which rows sit in which
    partition, so that per-partition summaries computed in one job stay valid in
    the next, even if an executor is lost in between.
    """
    from reviewlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_row", _ROW_BITS)))
    return tagged.checkpoint(eager=True)


def rank_spread(df: DataFrame, batch: str, order: Sequence[Column], rnk: str = "rnk") -> DataFrame:
    """Number each batch's rows from 1 in ``order``, however many rows a batch has.

    Rows are sorted over range partitions. A batch's part of a partition is numbered
    on from its parts in earlier partitions. Meant for batches such as days: one
    small row for each part goes to every task.
    """
    fixed = _fixed_range_partitions(df, [F.col(batch).asc_nulls_last(), *order])
    parts = fixed.groupBy(F.col("_pid").alias("_p"), F.col(batch).alias("_b")).agg(
        F.min("_row").alias("_start"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_b").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_p", "_b", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_start") + 1).alias("_offset"))
    # No more rows than partitions and batches together.
    joined = fixed.join(F.broadcast(offsets), (F.col("_pid") == F.col("_p")) & F.col(batch).eqNullSafe(F.col("_b")))
    return joined.withColumn(rnk, (F.col("_row") + F.col("_offset")).cast("long")).select(*df.columns, rnk)


def global_rank(df: DataFrame, order: Sequence[Column], rnk: str = "rnk") -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them through one task.

    Per-partition row counts (one small row per partition) give each range
    partition its offset, and each partition numbers its own rows from it.
    """
    return rank_spread(df.withColumn("_all", F.lit(0)), "_all", order, rnk).drop("_all")


def global_running_max(df: DataFrame, order_col: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before each row in ``order_col`` order.

    Rows with equal ``order_col`` are not before one another. Same scheme as
    ``global_rank``: each range partition combines the maximum of all earlier
    partitions (one row per partition) with its own running maximum.
    """
    fixed = _fixed_range_partitions(df, [F.col(order_col)])
    part_max = fixed.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    carried = part_max.withColumn(
        "_carry", F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    with_carry = fixed.join(F.broadcast(carried.select("_pid", "_carry")), "_pid")
    earlier = Window.partitionBy("_pid").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    local = F.max(value).over(earlier)
    return (with_carry
            .withColumn(out, F.greatest(local, F.col("_carry")))
            .drop("_pid", "_row", "_carry"))
