"""Benchmark passages inside training documents, found with suffix arrays.

Every task builds suffix arrays over the words of its own documents and
binary-searches the suffixes of all benchmark items in them, so no document
leaves its task. The benchmark is sent to the tasks in blocks of bounded size. One
block takes a single pass without a shuffle; with more, each takes a pass of its
own, and only the passages found are brought together.

A suffix array here holds only those document suffixes whose first words begin
some benchmark window, as no other suffix can match one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from reviewlens.llm.arrowtext import Words, flat, flat_texts, mixed, slices, with_columns, words
from reviewlens.operators.components import pinned

#: Words in a window: that many consecutive words of an item are a passage of it.
WINDOW = 13
#: A document is contaminated if at least one word in so many is part of a passage.
ONE_WORD_IN = 20
#: Benchmark text in one broadcast block.
BLOCK_BYTES = 4 << 20

#: Suffixes are looked up by so many first words before they are sorted.
_HEAD = 4
_BITS = 22

OVERLAP = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())),
    StructField("longest_match", LongType()), StructField("longest_at", LongType()), StructField("contaminated", BooleanType())])

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PASSAGES = "key string, n_words long, spans array<struct<start: long, end: long>>, items array<string>, longest_match long, before long"


@dataclass
class Block:
    """Benchmark items in words: the ids, and the words' hashes with each item's bounds."""

    ids: list[str | None]
    hashes: np.ndarray
    offsets: np.ndarray


class Suffixes:
    """Benchmark suffixes of one block as search keys, cut to the window's width."""

    def __init__(self, block: Block, width: int) -> None:
        sizes = np.diff(block.offsets)
        windows = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        self.item = np.repeat(np.arange(len(sizes)), windows)
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = np.minimum(sizes, width)[self.item]
        at = block.offsets[:-1][self.item] + self.place
        self.low = _keys(block.hashes, at, at + self.length, width, 0)
        self.high = _keys(block.hashes, at, at + self.length, width, 2**64 - 1)
        self.heads = {}
        for n in np.unique(np.minimum(self.length, _HEAD)):
            seen = np.zeros(1 << _BITS, bool)
            seen[_heads(block.hashes, at[np.minimum(self.length, _HEAD) == n], int(n))] = True
            self.heads[int(n)] = seen


def _heads(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Slots for the ``n`` words from each position on."""
    out = hashes[at]
    for k in range(1, n):
        out = mixed(out) + hashes[np.minimum(at + k, len(hashes) - 1)]
    return (mixed(out) >> np.uint64(64 - _BITS)).astype(np.int64)


def _keys(hashes: np.ndarray, at: np.ndarray, ends: np.ndarray, width: int, rest: int) -> np.ndarray:
    """Up to ``width`` words from each position on, as byte strings in the order of the word hashes."""
    keys = np.full((len(at), width), rest, ">u8")
    for k in range(width):
        there = at + k < ends
        keys[there, k] = hashes[at[there] + k]
    return keys.view(f"S{8 * width}").ravel()


def _matches(found: Words, test: Suffixes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and test suffixes that match there in full."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(found) or not len(test.item):
        return none
    every = np.arange(len(found))
    may = np.zeros(len(found), bool)
    for n, seen in test.heads.items():
        may |= seen[_heads(found.hashes, every, n)]
    at = every[may]
    if not len(at):
        return none
    ends = np.repeat(found.offsets[1:], found.counts())[at]
    keys = _keys(found.hashes, at, ends, width, 0)
    array = np.argsort(keys, kind="stable")
    keys = keys[array]
    low, high = np.searchsorted(keys, test.low, "left"), np.searchsorted(keys, test.high, "right")
    n = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(n)), n)
    return at[array[np.repeat(low, n) + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)]], which


def _longest(at: np.ndarray, which: np.ndarray, test: Suffixes, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text its longest verbatim match in words, and the word where that begins.

    Neighbouring suffixes of an item that match at neighbouring words are one longer match.
    """
    length, place = np.zeros(n, np.int64), np.full(n, -1, np.int64)
    if len(at):
        order = np.lexsort((at, at - test.place[which], test.item[which]))
        at, which = at[order], which[order]
        same = (np.diff(at) == 1) & (np.diff(test.place[which]) == 1) & (np.diff(test.item[which]) == 0) & (np.diff(owners[at]) == 0)
        first = np.flatnonzero(np.concatenate(([True], ~same)))
        runs = np.diff(np.append(first, len(at))) - 1 + test.length[which[first]]
        order = np.lexsort((-at[first], runs))
        owner = owners[at[first]][order]
        length[owner], place[owner] = runs[order], at[first][order]
    return length, place


def benchmark_blocks(items: DataFrame, item_id: str, text: str, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The benchmark in blocks of at most ``limit`` bytes of text (or one item), read one partition at a time."""
    def block(rows: list) -> Block:
        found = words(flat_texts([r[1] for r in rows]))
        return Block([r[0] for r in rows], found.hashes, found.offsets)

    rows, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        if rows and size + len(row[1] or "") > limit:
            yield block(rows)
            rows, size = [], 0
        rows.append(row)
        size += len(row[1] or "")
    if rows:
        yield block(rows)


def _search(context: SparkContext, block: Block, text: str, window: int) -> tuple[Broadcast, Callable[[pa.RecordBatch], tuple]]:
    """What a batch of documents shares with one block, as a function for tasks, and the broadcast that it reads.

    It gives the words, which of them are hit, and per text the items, the longest match and where that begins.
    """
    shared = context.broadcast((block.ids, block.hashes, block.offsets))
    ready: list[Suffixes] = []

    def search(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, list[set], np.ndarray, np.ndarray]:
        if not ready:
            ready.append(Suffixes(Block(*shared.value), window))
        found, test, ids = words(flat(batch.column(batch.schema.get_field_index(text)))), ready[0], shared.value[0]
        owners, listed = found.owners(), [set() for _ in range(batch.num_rows)]
        at, which = _matches(found, test, window)
        change = np.bincount(at, minlength=len(found) + 1) - np.bincount(at + test.length[which], minlength=len(found) + 1)
        for pair in np.unique(owners[at] * len(ids) + test.item[which]):
            listed[pair // len(ids)].add(ids[pair % len(ids)])
        longest, start = _longest(at, which, test, owners, batch.num_rows)
        return found, np.cumsum(change[:-1]) > 0, [sorted(x - {None}) for x in listed], longest, np.where(start < 0, -1, start - found.offsets[:-1])

    return shared, search


def _measure(context: SparkContext, block: Block, text: str, window: int, one_word_in: int) -> Callable[[pa.RecordBatch], dict]:
    """A function that gives the overlap columns of a batch of documents with a benchmark of one block."""
    _, search = _search(context, block, text, window)

    def compute(batch: pa.RecordBatch) -> dict:
        found, inside, listed, longest, place = search(batch)
        hit = np.bincount(found.owners()[inside], minlength=batch.num_rows)
        return {"n_words": pa.array(found.counts(), pa.int64()), "n_hit": pa.array(hit, pa.int64()), "items": pa.array(listed, pa.list_(pa.string())),
                "longest_match": pa.array(longest, pa.int64()), "longest_at": pa.array(place, pa.int64(), mask=place < 0),
                "contaminated": pa.array((hit > 0) & (one_word_in * hit >= found.counts()))}

    return compute


def _text_key(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _over_blocks(docs: DataFrame, blocks: Iterable[Block], text: str, window: int, one_word_in: int) -> DataFrame:
    """The overlap columns of every distinct text that shares a passage with any block, by the text's ``key``.

    Each block takes a pass over the documents, so neither the driver nor a task ever holds two of them.
    """
    context, parts = docs.sparkSession.sparkContext, []
    texts = docs.select(F.col(text).alias("text"), _text_key(F.col(text)).alias("key"))
    for block in blocks:
        shared, search = _search(context, block, "text", window)

        def run(batches: Iterator[pa.RecordBatch], search: Callable = search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    found, inside, listed, longest, place = search(part)
                    owners = found.owners()
                    at = np.flatnonzero(inside)
                    new = np.append(True, (np.diff(at) > 1) | (np.diff(owners[at]) > 0))[:len(at)]
                    first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
                    spans: dict[int, list] = {}
                    for row, a, b in zip(owners[first], first, last, strict=True):
                        spans.setdefault(int(row), []).append({"start": a - found.offsets[row], "end": b + 1 - found.offsets[row]})
                    rows = list(spans)
                    yield pa.RecordBatch.from_pydict({
                        "key": part.column(1).take(pa.array(rows, pa.int64())), "n_words": pa.array(found.counts()[rows], pa.int64()),
                        "spans": pa.array(spans.values(), _SPANS), "items": pa.array([listed[r] for r in rows], pa.list_(pa.string())),
                        "longest_match": pa.array(longest[rows], pa.int64()), "before": pa.array(-place[rows], pa.int64())})

        parts.append(pinned(texts.mapInArrow(run, _PASSAGES).dropDuplicates(["key"]), "overlap"))
        shared.destroy()
    hit = F.expr("""aggregate(array_sort(flatten(collect_list(spans))), struct(0L AS n, 0L AS upto),
        (s, x) -> struct(s.n + greatest(0L, x.end - greatest(x.start, s.upto)) AS n, greatest(s.upto, x.end) AS upto), s -> s.n)""")
    best = F.max(F.struct("longest_match", "before"))
    return (reduce(DataFrame.unionByName, parts).groupBy("key")
            .agg(F.first("n_words").alias("n_words"), hit.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), best.alias("best"))
            .select("key", "n_hit", "items", F.col("best.longest_match").alias("longest_match"), (-F.col("best.before")).alias("longest_at"),
                    (one_word_in * F.col("n_hit") >= F.col("n_words")).alias("contaminated")))


def _one_or_more(blocks: Iterator[Block]) -> tuple[Block | None, Iterable[Block]]:
    """The only block, or None and all of them."""
    first, second = next(blocks, Block([], np.zeros(0, np.uint64), np.zeros(1, np.int64))), next(blocks, None)
    return (first, []) if second is None else (None, chain([first, second], blocks))


def overlap(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
            window: int = WINDOW, one_word_in: int = ONE_WORD_IN, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what each document shares word for word with the benchmark ``items``.

    Added columns: ``n_words``; ``n_hit``, the words inside any occurrence of an
    item's window of ``window`` words (an item of fewer words is one window);
    ``items``, the ids of the items with such windows, in string order;
    ``longest_match`` and ``longest_at``, the longest verbatim match in words and
    the word it starts at (0 and null without a match; matches shorter than a window
    don't count); ``contaminated``.
    Columns of ``docs`` with these names are replaced.

    Null and empty texts have no words and are never contaminated. Items without
    words match nothing. An item with a null id counts in ``n_hit`` but isn't
    listed. Items that share an id are listed once.
    """
    only, blocks = _one_or_more(benchmark_blocks(items, item_id, item_text, block_bytes))
    if only:
        return with_columns(docs, text, OVERLAP, _measure(docs.sparkSession.sparkContext, only, text, window, one_word_in))
    found = _over_blocks(docs, blocks, text, window, one_word_in)
    counted = with_columns(docs, text, StructType(OVERLAP.fields[:1]), lambda batch: {
        "n_words": pa.array(words(flat(batch.column(batch.schema.get_field_index(text)))).counts(), pa.int64())})
    kept = [counted[f"`{name}`"] for name in counted.columns if name.lower() not in OVERLAP.names[1:]]
    return counted.join(found, _text_key(counted[text]) == found["key"], "left").select(
        *kept, F.coalesce(found["n_hit"], F.lit(0)).alias("n_hit"), F.coalesce(found["items"], F.array().cast("array<string>")).alias("items"),
        F.coalesce(found["longest_match"], F.lit(0)).alias("longest_match"), found["longest_at"], F.coalesce(found["contaminated"], F.lit(False)).alias("contaminated"))


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = WINDOW, one_word_in: int = ONE_WORD_IN, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that aren't contaminated (see :func:`overlap`), in the columns of ``docs``."""
    only, blocks = _one_or_more(benchmark_blocks(items, item_id, item_text, block_bytes))
    if not only:
        found = _over_blocks(docs, blocks, text, window, one_word_in).where("contaminated")
        return docs.join(found, _text_key(docs[text]) == found["key"], "left_anti")
    compute = _measure(docs.sparkSession.sparkContext, only, text, window, one_word_in)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pc.invert(compute(part)["contaminated"]))

    return docs.mapInArrow(run, docs.schema)
