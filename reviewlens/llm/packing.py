"""Packing of tokenized documents into sequences of fixed capacity.

Only one number per possible length reaches the driver, however many documents
there are: how many pieces have that length. The plan is made from these counts,
for all pieces of a length at once, and says which rank among the pieces of a
length goes to which sequence and place. Tasks then number the pieces of each
length and look their places up.

The method matches large items first. Pieces above a third of the capacity go at
most two to a sequence, each with the largest piece that still fits; smaller
pieces, longest first, then go where they leave the least room.
"""

from __future__ import annotations

import bisect
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from reviewlens.llm.arrowtext import slices
from reviewlens.session import new_work_dir

CAPACITY = 2048
#: Id that ends each document.
END = 0
#: Pieces of one length are numbered in so many groups, so a length that many share isn't one task's work.
GROUPS = 1024

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(vocabulary: bytes):
    """A function from text to ids, for a byte-level BPE file of the ``tokenizers`` library.

    Ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``; the
    merges run in ``tiktoken``, which takes a quarter of the time.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printable}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode(text, allowed_special="all", disallowed_special=())


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id",
                     capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Documents as token ids followed by ``END``, those above ``capacity`` cut into pieces.

    Every piece but a document's first has ``capacity`` tokens. Columns: the
    document's id, ``piece``, ``start`` (tokens before it), ``length``,
    ``ids_crc32`` and, if asked for, ``ids``.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [docs.schema[doc_id], StructField("piece", IntegerType()), StructField("start", LongType()),
              StructField("length", LongType()), StructField("ids_crc32", LongType())]
    if keep_ids:
        fields.append(StructField("ids", ArrayType(IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(vocabulary.value)
        for batch in batches:
            for part in slices(batch, text):
                keys, out = part.column(part.schema.get_field_index(doc_id)), [[] for _ in range(6)]
                for row, words in enumerate(part.column(part.schema.get_field_index(text)).to_pylist()):
                    ids = np.array([*encode(words or ""), END], "<u4")
                    ends = [*range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
                        for values, v in zip(out, (row, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b] if keep_ids else None), strict=True):
                            values.append(v)
                columns = [keys.take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int32()), *(pa.array(x, pa.int64()) for x in out[2:5])]
                if keep_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in out[5]], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(doc_id, text).mapInArrow(run, StructType(fields))


@dataclass
class Slot:
    """Pieces ``first`` and on of a length: ``each`` go to every one of ``bins`` sequences, from ``offset`` on."""

    length: int
    first: int
    each: int
    bins: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Slot]:
    """Places for ``counts[length]`` pieces of every length in as few sequences as the method finds."""
    left, taken, slots = dict(counts), dict.fromkeys(counts, 0), []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences as (first, how many)
    sizes: list[int] = []  # the keys of gaps, in order
    opened = 0

    def place(length: int, each: int, bins: int, sequence: int, free: int) -> None:
        slots.append(Slot(length, taken[length], each, bins, sequence, capacity - free))
        taken[length] += each * bins
        left[length] -= each * bins

    def leave(free: int, sequence: int, bins: int) -> None:
        if free and bins:
            if free not in gaps:
                bisect.insort(sizes, free)
            gaps.setdefault(free, []).append((sequence, bins))

    large = sorted(x for x in counts if 3 * x > capacity and counts[x])
    while large:
        length = large[-1]
        k = bisect.bisect_right(large, capacity - length) - 1
        if k >= 0 and large[k] == length and left[length] == 1:
            k -= 1
        partner = large[k] if k >= 0 else None
        if partner == length:
            bins = left[length] // 2
            place(length, 2, bins, opened, capacity)
        else:
            bins = min(left[length], left[partner]) if partner else left[length]
            place(length, 1, bins, opened, capacity)
            if partner:
                place(partner, 1, bins, opened, capacity - length)
        leave(capacity - length - (partner or 0), opened, bins)
        opened += bins
        large = [x for x in large if left[x]]

    for length in sorted((x for x in counts if 3 * x <= capacity and counts[x]), reverse=True):
        while left[length]:
            k = bisect.bisect_left(sizes, length)
            if k < len(sizes):
                free = sizes[k]
                sequence, bins = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[k]
            else:
                free, sequence, bins = capacity, opened, -(-left[length] // (capacity // length))
                opened += bins
            each = min(free // length, left[length])
            full = min(bins, left[length] // each)
            place(length, each, full, sequence, free)
            leave(free - each * length, sequence, full)
            leave(free, sequence + full, bins - full)
    return slots


def pack(docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY,
         keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Null and empty texts are a lone end token. Repeated rows are packed each on
    their own. See :func:`tokenized_pieces` for the other columns, and
    :func:`token_sequences` for the sequences themselves.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing")
    tokenized_pieces(docs, tokenizer_file, text, doc_id, capacity, keep_ids).withColumn(
        "_group", F.pmod(F.xxhash64(doc_id, "piece", "ids_crc32"), F.lit(GROUPS))).write.mode("overwrite").parquet(path)
    pieces = spark.read.parquet(path)

    groups = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame([(s.length, s.first, s.first + s.each * s.bins, s.each, s.sequence, s.offset) for s in plan(counts, capacity)],
                                  "_length long, _first long, _end long, _each long, _sequence long, _offset long")
    before = groups.withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n")).drop("_n")
    numbered = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(doc_id, "piece", "ids_crc32")) - 1)
    rank = F.col("_rank") + F.col("_before")
    place = rank - F.col("_first")
    # The plan has a few rows for each length up to the capacity, whatever the number of documents.
    return (numbered.join(before, ["length", "_group"])
            .join(F.broadcast(slots), (F.col("length") == F.col("_length")) & (rank >= F.col("_first")) & (rank < F.col("_end")))
            .select(doc_id, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids,
                    (F.col("_sequence") + F.floor(place / F.col("_each"))).cast("long").alias("sequence_id"),
                    (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset")))


def token_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from :func:`pack` with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))
