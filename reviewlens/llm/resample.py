"""Documents drawn so that their words are distributed like those of a target collection.

Every run of words falls into one of a fixed number of buckets. The gain of a bucket
is the logarithm of how much more often the target uses it, and a document weighs the
sum of its buckets' gains, looked up in one array. Adding noise from a Gumbel
distribution to the weights and taking the highest draws without replacement, in
proportion to the weights' exponentials.

The ranking is a distributed radix sort: one stable counting sort for each digit of the
composite key, the least significant first. Each pass counts digits within runs of the
present order, adds these counts up over all runs, and so knows every row's next place.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewlens.llm.arrowtext import flat, slices, with_columns, words
from reviewlens.operators.components import pinned

#: Buckets that runs of words fall into.
BUCKETS = 10_000
#: Bits of a digit, and of a row's place in a run of the present order.
DIGIT, RUN = 11, 16

_ONES = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def crc32s(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of each span's bytes, carried on from that of what stands ``before`` it."""
    state = np.full(len(starts), _ONES) if before is None else before ^ _ONES
    sizes = ends - starts
    for row in np.flatnonzero(sizes > 32):  # one by one, lest a few long ones take a pass for each byte
        state[row] = np.uint32(zlib.crc32(data[starts[row]:ends[row]], int(state[row] ^ _ONES))) ^ _ONES
    order = np.argsort(np.where(sizes > 32, 0, 32 - sizes).astype(np.uint8), kind="stable") if len(sizes) else np.zeros(0, np.int64)
    order = order[(sizes[order] > 0) & (sizes[order] <= 32)]
    at, left, now = starts[order], np.bincount(sizes[order], minlength=33)[::-1].cumsum()[::-1], state[order]
    for k in range(32):
        if k + 1 >= len(left) or not left[k + 1]:
            break
        live = left[k + 1]
        now[:live] = _CRC[(now[:live] ^ data[at[:live] + k]) & np.uint32(255)] ^ (now[:live] >> np.uint32(8))
    state[order] = now
    return state ^ _ONES


def features(column: pa.Array, longest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every run of 1 to ``longest`` consecutive words, joined by one space."""
    texts = flat(column)
    found = words(texts)
    owners = found.owners()
    crc = crc32s(texts.data, found.starts, found.ends)
    rows, buckets = [owners], [crc % np.uint32(BUCKETS)]
    for size in range(2, longest + 1):
        on = np.flatnonzero(owners[size - 1:] == owners[:len(owners) - size + 1]) if len(owners) >= size else np.zeros(0, np.int64)
        space = crc[on] ^ _ONES
        space = _CRC[(space ^ np.uint32(32)) & np.uint32(255)] ^ (space >> np.uint32(8)) ^ _ONES
        crc = np.zeros(len(owners), np.uint32)
        crc[on] = crc32s(texts.data, found.starts[on + size - 1], found.ends[on + size - 1], space)
        rows.append(owners[on])
        buckets.append(crc[on] % np.uint32(BUCKETS))
    return np.concatenate(rows), np.concatenate(buckets).astype(np.int64)


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                seen += np.bincount(features(part.column(part.schema.get_field_index(text)), longest)[1], minlength=BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used), "n": pa.array(seen[used])})

    counts = docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each bucket, smoothed and rounded down."""
    a, b = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * a / ((s + 1) * b))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def digits(varying: int) -> list[tuple[int, int]]:
    """Lowest bit and width of the digits that cover all ``varying`` bits, the least significant first."""
    out, at = [], 0
    while varying >> at:
        if varying >> at & 1:
            out.append((at, min(DIGIT, 64 - at)))
            at += DIGIT
        else:
            at += 1
    return out


def radix_ranked(rows: DataFrame, keys: Sequence[Column], rank: str = "rank") -> DataFrame:
    """``rows`` numbered from 1 in ascending order of whole-number ``keys``, the first being the most significant; nulls last.

    Rows with equal keys are numbered in any order. Bits that are the same in all rows
    cost no pass.
    """
    names = []
    for number, key in enumerate(keys):
        names += [f"_null{number}", f"_key{number}"]
        flipped = F.coalesce(key.cast("long"), F.lit(0)).bitwiseXOR(F.lit(-2 ** 63))  # unsigned order
        rows = rows.withColumns({names[-2]: key.isNull().cast("long"), names[-1]: flipped})
    now = pinned(rows.withColumn("_place", F.monotonically_increasing_id()), "radix")
    bits = now.agg(*[F.expr(f"bit_or({name}) ^ bit_and({name})").alias(name) for name in names]).first()
    passes = [(name, *digit) for name in reversed(names) for digit in digits((bits[name] or 0) % 2 ** 64)]
    for name, low, width in passes or [(names[0], 0, 1)]:
        digit = F.shiftrightunsigned(name, low).bitwiseAND(F.lit(2 ** width - 1))
        dealt = now.withColumns({"_digit": digit, "_run": F.shiftright("_place", RUN)})
        counts = dealt.groupBy("_digit", "_run").agg(F.count(F.lit(1)).alias("_n"))
        earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        # One row for each value of a digit goes through a single task.
        totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select(F.col("_digit").alias("_d"), earlier(Window.orderBy("_digit")).alias("_smaller"))
        offsets = (counts.withColumn("_before", earlier(Window.partitionBy("_digit").orderBy("_run")))
                   .join(F.broadcast(totals), F.col("_digit") == F.col("_d")).select("_digit", "_run", (F.col("_before") + F.col("_smaller")).alias("_offset")))
        within = F.row_number().over(Window.partitionBy("_digit", "_run").orderBy("_place"))
        placed = dealt.withColumn("_within", within).join(offsets, ["_digit", "_run"])
        now = pinned(placed.withColumn("_place", F.col("_offset") + F.col("_within") - 1).select(*now.columns), "radix")
    return now.withColumn(rank, F.col("_place") + 1).drop("_place", *names)


def importance_sample(docs: DataFrame, target: DataFrame, share: float = 0.1, seed: int = 2024, least: int = 20, longest: int = 1,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Which documents to take so that their words are distributed like those of ``target``.

    Returns for every document its id, ``n_features``, ``weight``, noisy ``score``, and
    ``rank`` among the drawn ones: a ``share`` of the documents with ``least`` words or
    more. The rank of others is null. Ties go to smaller ids, null being the largest.
    Null is the empty text. Repeated rows are drawn one by one.
    """
    gain = gains(bucket_counts(docs, text, longest), bucket_counts(target, text, longest))
    added = StructType([StructField(name, LongType()) for name in ("n_words", "n_features", "weight")])

    def weigh(batch: pa.RecordBatch) -> dict:
        column = batch.column(batch.schema.get_field_index(text))
        rows, buckets = features(column, longest)
        n = np.bincount(rows, minlength=batch.num_rows)
        weight = np.zeros(batch.num_rows, np.int64)
        order = np.argsort(rows, kind="stable") if longest > 1 else slice(None)
        sums = np.concatenate(([0], np.cumsum(gain[buckets[order]])))
        ends = np.cumsum(n)
        weight = sums[ends] - sums[ends - n]
        size = n if longest == 1 else words(flat(column)).counts()
        return {"n_words": pa.array(size.astype(np.int64)), "n_features": pa.array(n.astype(np.int64)), "weight": pa.array(weight)}

    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = (F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))).cast("long")
    scored = pinned(with_columns(docs.select(doc_id, text), text, added, weigh)
                    .select(F.col(doc_id).alias("doc_id"), "n_words", "n_features", "weight", score.alias("score")), "resample")
    fit = F.col("n_words") >= least
    n, highest = scored.where(fit).agg(F.count(F.lit(1)), F.max("score")).first()
    ranked = radix_ranked(scored.where(fit), [F.lit(highest or 0) - F.col("score"), F.col("doc_id")])
    drawn = F.when(F.col("rank") <= math.floor(round(share * 100, 9) * n / 100), F.col("rank"))
    return (ranked.withColumn("rank", drawn).unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))
