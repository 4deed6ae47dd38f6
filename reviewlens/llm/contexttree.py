"""Log-probability of texts under context-tree weighting.

The next byte is predicted bit by bit. Every bit has a tree of contexts, the
bytes before it, up to ``DEPTH`` of them; each node estimates the bit with the
Krichevsky-Trofimov rule, and the tree weighs the estimates of all depths by how
well they would have coded the corpus. A text ends with a byte of its own, so the
probabilities of all texts sum to one.

The tree holds every context of the corpus and lies in tables. Strings are
counted by Spark and split by the last two bytes of their contexts: each such
part of the tree is weighed by one task, and the few nodes above the parts, at
most 65,280, on the driver. That gives every string of the texts its probability.
Tasks that score texts hold those of the most frequent strings; all others are
joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from reviewlens.llm.arrowtext import PRINTED, Texts, Words, flat, release_memory, slices, words
from reviewlens.operators.components import pinned

#: Bytes of context.
DEPTH = 6
#: Byte strings and words whose values every task holds; those of others are joined.
FREQUENT_STRINGS, FREQUENT_WORDS = 1 << 21, 1 << 20
#: Strings that a task counts before it passes them on, those in one batch of them, and those it weighs at a time (or one part of the tree).
COUNTED, PASSED_ON, WEIGHED = 1 << 22, 1 << 17, 1 << 18

_U8, _LAST = np.uint64(8), np.uint64(0xFFFF)


def strings(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end the ``DEPTH`` bytes before it and itself as one number, and each text's bounds."""
    n, gap = len(texts), DEPTH + 1
    target = np.ones(len(texts.data) + gap * n, bool)
    ends = texts.offsets[1:] + np.arange(n) * gap
    for k in range(gap):
        target[ends + k] = False
    data = np.zeros(len(target) + 7, np.uint8)
    data[DEPTH:DEPTH + len(target)][target] = texts.data
    target[ends] = True
    eight = np.ndarray(len(target), ">u8", data, strides=(1,))  # the eight bytes from each place on
    return eight.astype(np.uint64)[target] >> np.uint64(8 * (7 - DEPTH)), texts.offsets + np.arange(n + 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, six steps up where it is exact to ten digits."""
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - np.log(product)


class Branch(NamedTuple):
    """The tree of one bit position, between two depths."""

    #: Sorted nodes of each depth, and each one's chance of a 1 if no deeper node fits.
    keys: list[np.ndarray]
    ones: list[np.ndarray]
    #: Log-weights of the shallowest nodes.
    weights: np.ndarray
    #: Of the deepest nodes: the chance of a 1 settled so far, and the share left to nodes below them.
    settled: np.ndarray
    left: np.ndarray

    def chances(self, node: np.ndarray, depth: int) -> np.ndarray:
        """Chance of a 1 at the deepest node that fits, if the shallowest have ``depth`` bytes of context; or NaN."""
        out, open_ = np.full(len(node), np.nan), np.arange(len(node))
        for d in range(len(self.keys) - 1, -1, -1):
            if len(self.keys[d]) and len(open_):
                here = node[open_] & np.uint64((1 << 8 * (depth + d + 1)) - 1)
                at = np.minimum(np.searchsorted(self.keys[d], here), len(self.keys[d]) - 1)
                there = self.keys[d][at] == here
                out[open_[there]] = self.ones[d][at[there]]
                open_ = open_[~there]
        return out


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` in order, and the sums of their counts."""
    if not len(keys):
        return keys, *counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], *(np.add.reduceat(n[order], first) for n in counts)


def _node(found: np.ndarray, bit: int) -> np.ndarray:
    """The context and the first bits of the byte after it, under a leading 1."""
    return found >> _U8 << _U8 | (found & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit)


def _is_one(found: np.ndarray, bit: int) -> np.ndarray:
    return (found >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)


def levels_of(found: np.ndarray, n: np.ndarray, shallow: int, deep: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of strings with ``deep`` bytes of context, and of their ends with fewer, down to ``shallow``."""
    levels = [_summed(found, n)]
    for depth in range(deep - 1, shallow - 1, -1):
        found, n = levels[0]
        levels.insert(0, _summed(found & np.uint64((1 << 8 * (depth + 1)) - 1), n))
    return levels


def weigh(levels: list[tuple[np.ndarray, np.ndarray]], bit: int, shallow: int = 0, below: np.ndarray | None = None) -> Branch:
    """The nodes of one bit position for the counts in ``levels``, whose first has ``shallow`` bytes of context.

    ``below`` gives the summed log-weights under each possible deepest node, if the tree goes on.
    """
    keys, zeros, ones = [], [], []
    for found, n in levels:
        one = _is_one(found, bit) * n.astype(float)
        node, total, one = _summed(_node(found, bit), n.astype(float), one)
        keys.append(node)
        zeros.append(total - one)
        ones.append(one)
    own = [_log_gamma(a + 0.5) + _log_gamma(b + 0.5) - np.log(np.pi) - _log_gamma(a + b + 1) for a, b in zip(zeros, ones, strict=True)]
    parents = [np.searchsorted(keys[d - 1], keys[d] & np.uint64((1 << 8 * (shallow + d)) - 1)) if d else None for d in range(len(keys))]
    stop, weights = [], own[-1]
    for d in range(len(keys) - 1, -1, -1):
        if d == len(keys) - 1:
            deeper = None if below is None else below[keys[d]]
        else:
            deeper = np.bincount(parents[d + 1], weights, len(keys[d]))
        if deeper is None:
            stop.insert(0, np.ones(len(keys[d])))
        else:
            weights = np.logaddexp(own[d], deeper) - np.log(2)
            stop.insert(0, np.exp(own[d] - np.log(2) - weights))
    settled, left, chances = np.zeros(len(keys[0])), np.ones(len(keys[0])), []
    for d in range(len(keys)):
        if d:
            settled, left = settled[parents[d]], left[parents[d]]
        estimate = (ones[d] + 0.5) / (zeros[d] + ones[d] + 1)
        chances.append(settled + left * estimate)
        settled, left = settled + left * stop[d] * estimate, left * (1 - stop[d])
    return Branch(keys, chances, weights, settled, left)


def weigh_part(found: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts of the tree from two bytes of context on, for whole parts' strings; ``n`` is 0 where the corpus lacks one.

    Returns for every string and bit the chance of that bit inside its part (NaN if no
    context of it is known), and the log-weights summed for each node with one byte of context.
    """
    levels, above, chances = levels_of(found[n > 0], n[n > 0], 2, DEPTH), np.zeros(1 << 16), np.empty((len(found), 8), np.float32)
    for bit in range(8):
        branch = weigh(levels, bit, 2)
        above += np.bincount((branch.keys[0] & _LAST).astype(np.int64), branch.weights, 1 << 16)
        one = branch.chances(_node(found, bit), 2)
        chances[:, bit] = np.where(_is_one(found, bit), one, 1 - one)
    return chances, above


def weigh_top(found: np.ndarray, n: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The tree above its parts, from the counts of strings with one byte of context and the parts' log-weights.

    Three rows over all nodes: the chance of a 1 where no part goes on, and what is settled and left where one does.
    """
    top, levels = np.zeros((3, 1 << 16)), levels_of(found, n, 0, 1)
    top[0] = 0.5
    for bit in range(8):
        branch = weigh(levels, bit, 0, below)
        top[0].reshape(256, 256)[:, branch.keys[0]] = branch.ones[0]
        top[:, branch.keys[1]] = branch.ones[1], branch.settled, branch.left
    return top


def log10_of(found: np.ndarray, chances: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Log-probability of each string's last byte after those before it."""
    out = np.zeros(len(found))
    for bit in range(8):
        plain, settled, left = top[:, _node(found, bit) & _LAST]
        one, inside = _is_one(found, bit), chances[:, bit].astype(float)
        out += np.log10(np.where(np.isnan(inside), np.where(one, plain, 1 - plain), np.where(one, settled, 1 - settled - left) + left * inside))
    return out


def _counted(df: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], rows_of: Callable[[np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Counts of the keys that ``keys_of`` gives for slices of texts, as ``rows_of`` returns them. Several tasks may give the same key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in chain((part for batch in batches for part in slices(batch, "text")), (None,)):
            if part is not None:
                new, n = np.unique(keys_of(part), return_counts=True)
                keys, counts = _summed(np.concatenate([keys, new]), np.concatenate([counts, n]))
            if part is None or len(keys) > COUNTED:
                for at in range(0, len(keys), PASSED_ON):
                    yield pa.RecordBatch.from_pydict(rows_of(keys[at:at + PASSED_ON], counts[at:at + PASSED_ON]))
                keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    return df.mapInArrow(run, schema)


def _string_counts(docs: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``seen`` of byte strings: how often they stand in texts not ``held_out``, and in all."""
    def keys_of(part: pa.RecordBatch) -> np.ndarray:
        found, bounds = strings(flat(part["text"]))
        apart = part["held_out"].fill_null(True).to_numpy(zero_copy_only=False).astype(np.uint64)
        return found << np.uint64(1) | np.repeat(apart, np.diff(bounds))

    def rows_of(keys: np.ndarray, counts: np.ndarray) -> dict:
        found, learned = keys >> np.uint64(1), keys & np.uint64(1) == 0
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        return {"key": pa.array(found[first].view(np.int64)), "n": pa.array(np.add.reduceat(counts * learned, first)), "seen": pa.array(np.add.reduceat(counts, first))}

    return (_counted(docs.select("text", "held_out"), keys_of, rows_of, "key long, n long, seen long")
            .groupBy("key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))


def _word_counts(corpus: DataFrame) -> DataFrame:
    """``key`` (a hash) and ``n`` of words between white space."""
    return _counted(corpus.select("text"), lambda part: words(flat(part["text"]), PRINTED).hashes,
                    lambda keys, counts: {"key": pa.array(keys.view(np.int64)), "n": pa.array(counts)}, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int, count: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys with the highest ``count`` and their values: all from some count on, ``most`` at the most."""
    size = F.floor(F.log2(count) * 8)
    total, least = 0, None
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):  # a few hundred sizes
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    found = counts.where(size >= (least if least is not None else 1e9)).select("key", F.col(value).alias("value")).toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["value"].to_numpy()[order]


def string_values(docs: DataFrame) -> DataFrame:
    """``key``, ``seen`` and ``value`` for every byte string in the column ``text`` of ``docs``.

    ``value`` is the log10-probability of its last byte under the tree of the texts that are not ``held_out``.
    """
    full = pinned(_string_counts(docs), "contexttree")
    part = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, limit = [], 0, WEIGHED
        for batch in chain(batches, (None,)):
            if batch is not None:
                waiting.append(batch)
                rows += batch.num_rows
                if rows < limit:
                    continue
            if not rows:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            parts = table["part"].to_numpy()
            whole = int(np.searchsorted(parts, parts[-1])) if batch is not None else rows
            waiting, rows = table.slice(whole).to_batches(), rows - whole
            limit = max(WEIGHED, 2 * rows)
            if whole:
                ready = table.slice(0, whole)
                chances, above = weigh_part(ready["key"].to_numpy().view(np.uint64), ready["n"].to_numpy())
                node = np.flatnonzero(above)
                inside = pa.ListArray.from_arrays(pa.array(np.arange(0, 8 * whole + 1, 8, dtype=np.int32)), pa.array(chances.ravel()))
                yield pa.RecordBatch.from_pydict({"key": ready["key"].combine_chunks(), "seen": ready["seen"].combine_chunks(), "chances": inside, "weight": pa.nulls(whole, pa.float64())})
                yield pa.RecordBatch.from_pydict({"key": pa.array(node), "seen": pa.nulls(len(node), pa.int64()), "chances": pa.nulls(len(node), inside.type), "weight": pa.array(above[node])})
                release_memory()

    weighed = pinned(full.withColumn("part", part).repartition("part").sortWithinPartitions("part")
                     .mapInArrow(run, "key long, seen long, chances array<float>, weight double"), "contexttree")
    above = weighed.where("weight IS NOT NULL").groupBy("key").agg(F.sum("weight").alias("weight")).toArrow()  # 65,280 nodes at most
    below = np.zeros(1 << 16)
    below[above["key"].to_numpy()] = above["weight"].to_numpy()
    short = full.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("key")).agg(F.sum("n").alias("n")).toArrow()  # 65,536 strings at most
    top = docs.sparkSession.sparkContext.broadcast(weigh_top(short["key"].to_numpy().view(np.uint64), short["n"].to_numpy(), below))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = batch["chances"].flatten().to_numpy(zero_copy_only=False).reshape(-1, 8)
            value = log10_of(batch["key"].to_numpy().view(np.uint64), chances, top.value)
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "seen": batch["seen"], "value": pa.array(value)})

    return pinned(weighed.where("weight IS NULL").select("key", "seen", "chances").mapInArrow(finish, "key long, seen long, value double"), "contexttree")


def _looked_up(found: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted table, and its value there, else 0."""
    keys, values = table
    if not len(keys):
        return np.zeros(len(found), bool), np.zeros(len(found))
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    there = keys[at] == found
    return there, np.where(there, values[at], 0)


def sums_of(found: np.ndarray, bounds: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the sum of its strings' values in the sorted table; and the texts and keys of strings that it lacks.

    Sorted strings are found much faster. The byte that they leave free numbers up to 256 texts, so that plain numbers are sorted.
    """
    sums, owners, missing = [], [], []
    for first in range(0, len(bounds) - 1, 256):
        ends = bounds[first:first + 257]
        rows = len(ends) - 1
        both = np.sort(found[ends[0]:ends[-1]] << _U8 | np.repeat(np.arange(rows, dtype=np.uint64), np.diff(ends)))
        keys, text = both >> _U8, both.astype(np.uint8)
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        times = np.diff(np.append(new, len(keys)))
        there, value = _looked_up(keys[new], table)
        sums.append(np.bincount(text, np.repeat(value, times), rows))
        rare = np.flatnonzero(np.repeat(~there, times))
        rare = rare[np.argsort(text[rare], kind="stable")]
        owners.append(text[rare].astype(np.int64) + first)
        missing.append(keys[rare])
    return np.concatenate(sums), np.concatenate(owners), np.concatenate(missing)


def _lists(owners: np.ndarray, keys: np.ndarray, rows: int) -> pa.Array:
    """The keys of each row as a list."""
    bounds = np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=rows)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.view(np.int64)))


def score(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document's log10-probability under a tree grown from those not ``held_out``.

    Beside it stand the figures of a plain model of single words, to compare with:
    ``n_tokens`` (words between white space and one end), ``n_known`` (those that
    the corpus has), ``train_tokens`` (all of the corpus) and ``base_score``.
    ``bits_per_byte`` is the tree's code length. Null is the empty text.
    """
    spark, docs = docs.sparkSession, docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    corpus = docs.where(~F.col("held_out"))
    values = string_values(docs)
    counts = pinned(_word_counts(corpus), "contexttree")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    ends = corpus.count()
    total, distinct = sums["n"] + ends, sums["v"] + (ends > 0)
    floor = total + 0.1 * (distinct + 1)
    # Both of fixed size.
    frequent = spark.sparkContext.broadcast((_most_frequent(values, FREQUENT_STRINGS, "seen", "value"), _most_frequent(counts, FREQUENT_WORDS, "n", "n")))

    fields = StructType([docs.schema["doc_id"], StructField("held_out", BooleanType()), StructField("n_tokens", LongType()), StructField("known", LongType()),
                         StructField("base", DoubleType()), StructField("own", DoubleType()), StructField("n_bytes", LongType()),
                         StructField("rare_words", ArrayType(LongType())), StructField("rare_strings", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_strings, known_words = frequent.value
        for batch in batches:
            for part in slices(batch, "text"):
                rows, texts = part.num_rows, flat(part["text"])
                own, rare_owners, rare = sums_of(*strings(texts), known_strings)
                tokens: Words = words(texts, PRINTED)
                owners = tokens.owners()
                there, n = _looked_up(tokens.hashes, known_words)
                base = np.bincount(owners[there], np.log10((n[there] + 0.1) / floor), rows) + np.log10((ends + 0.1) / floor)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["held_out"], pa.array(tokens.counts() + 1), pa.array(np.bincount(owners[there], minlength=rows) + (ends > 0)),
                    pa.array(base), pa.array(own), pa.array(np.diff(texts.offsets)), _lists(owners[~there], tokens.hashes[~there], rows),
                    _lists(rare_owners, rare, rows)], fields.names)

    scored = pinned(docs.mapInArrow(run, fields).withColumn("row", F.monotonically_increasing_id()), "contexttree")
    rare_words = scored.select("row", F.explode("rare_words").alias("key")).join(counts, "key", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / floor)).alias("more_base"))
    rare_strings = scored.select("row", F.explode("rare_strings").alias("key")).join(values, "key").groupBy("row").agg(F.sum("value").alias("more_own"))
    whole = scored.drop("rare_words", "rare_strings").join(rare_words, "row", "left").join(rare_strings, "row", "left").withColumn(
        "score", F.col("own") + F.coalesce("more_own", F.lit(0.0)))
    return whole.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score",
        F.when(F.col("n_bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))
