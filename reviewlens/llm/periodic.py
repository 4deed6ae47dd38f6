"""Periodic runs of words in documents, such as a phrase that a broken crawler or generator repeats.

A run is a longest possible stretch of words with period q (words q apart are equal)
that holds its smallest period four times, and six words, at least. Periods under
eight are found by comparing each word with those shortly after it. Longer ones are
found at dyadic scales: at scale t, a string synchronising set picks positions by
hashes of the next 2t words alone, so equal stretches are picked alike. Two picked
positions with equal next 2t words propose their distance as a period, which is then
followed, word by word, to both ends. A stretch whose own period is far below the scale
has no picked positions; smaller scales have found it already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reviewlens.llm.arrowtext import PRINTED, Texts, Words, flat, mixed, with_columns, words

#: A run holds its period so often, and so many words, at least.
REPEATS, SHORTEST = 4, 6
#: Periods below this one are found by direct comparison. The first scale; a power of two.
FIRST_SCALE = 8

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
ADDED = StructType([StructField("runs", ArrayType(RUN)), StructField("strongest", RUN), StructField("collapsed", StringType())])

_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _short_periods(found: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
    """Runs with periods below the first scale; ``last`` is where each word's text ends."""
    out, equal = [], {}
    for period in range(1, FIRST_SCALE):
        same = np.zeros(len(found) + 2, bool)
        inner = max(0, len(found) - period)
        same[1:inner + 1] = (found[:inner] == found[period:]) & (np.arange(inner) + period < last[:inner])
        equal[period] = np.cumsum(same[1:])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        keep = length >= max(SHORTEST, REPEATS * period)
        start, length = start[keep], length[keep]
        for smaller in range(1, period):
            if period % smaller == 0:  # all of the run has the smaller period if one period of it has
                before = np.where(start > 0, equal[smaller][start - 1], 0)
                keep = equal[smaller][start + period - 1] - before < period
                start, length = start[keep], length[keep]
        out.append(np.stack([start, length, np.full(len(start), period)], 1))
    return out


def _synchronising(grams: np.ndarray, scale: int, last: np.ndarray, periodic: np.ndarray) -> np.ndarray:
    """Picked positions: the least gram of the next ``scale + 1`` starts here or ``scale`` words on."""
    n = len(grams)
    rank = mixed(grams + np.uint64(0x632BE59BD9B4E019))
    rank[periodic | (np.arange(n) + scale > last)] = _NEVER
    least, step = rank, 1
    while step < scale:
        least = np.minimum(least, np.append(least[step:], np.full(min(step, n), _NEVER)))
        step *= 2
    after = np.append(rank[scale:], np.full(min(scale, n), _NEVER))
    least = np.minimum(least, after)
    return np.flatnonzero((least != _NEVER) & ((rank == least) | (after == least)) & (np.arange(n) + 2 * scale <= last))


def _follow(found: np.ndarray, at: int, period: int, first: int, last: int) -> tuple[int, int]:
    """Bounds of the longest stretch around ``at`` in which words ``period`` apart are equal."""
    step, high = 64, at
    while high + period < last:
        part = min(step, last - period - high)
        other = np.flatnonzero(found[high:high + part] != found[high + period:high + period + part])
        if len(other):
            high += int(other[0])
            break
        high, step = high + part, 2 * step
    step, low = 64, at
    while low > first:
        part = min(step, low - first)
        other = np.flatnonzero(found[low - part:low] != found[low - part + period:low + period])
        if len(other):
            low += int(other[-1]) + 1 - part
            break
        low, step = low - part, 2 * step
    return low, high + period


def runs_of(found: Words) -> np.ndarray:
    """``start, length, period`` of all runs, by start and then period; starts count words over all texts."""
    ids, bounds = found.hashes, found.offsets
    last = np.repeat(bounds[1:], np.diff(bounds))
    runs = _short_periods(ids, last)
    # ``place`` maps the words still looked at to those of all texts.
    place, grams, scale = np.arange(len(ids)), mixed(ids), 1
    while True:
        if scale >= FIRST_SCALE:
            long = np.diff(bounds) >= REPEATS * scale
            if not long.any():
                break
            keep = np.repeat(long, np.diff(bounds))[place]
            if keep.sum() < 0.7 * len(keep):
                place, grams = place[keep], grams[keep]
        ends = last[place] - place + np.arange(len(place))
        double = mixed(grams * np.uint64(0x9E3779B97F4A7C15) + np.append(grams[scale:], np.zeros(min(scale, len(grams)), np.uint64)))
        if scale >= FIRST_SCALE:
            known = np.concatenate(runs)
            known = known[(known[:, 2] <= scale // 4) & (known[:, 1] >= scale)]
            marks = np.zeros(len(ids) + 1, np.int64)
            np.add.at(marks, known[:, 0], 1)
            np.add.at(marks, known[:, 0] + known[:, 1] - scale + 1, -1)
            picked = _synchronising(grams, scale, ends, (np.cumsum(marks) > 0)[place])
            order = np.argsort(double[picked], kind="stable")
            one, other = picked[order][:-1], picked[order][1:]
            pair = (double[one] == double[other]) & (other - one >= scale) & (other - one < 2 * scale) & (other < ends[one])
            starts, periods = place[one[pair]], (other - one)[pair]
            order, covered, new = np.argsort(starts, kind="stable"), {}, []
            for at, period in zip(starts[order].tolist(), periods[order].tolist(), strict=True):
                if at + period < covered.get(period, 0):
                    continue
                text = int(np.searchsorted(bounds, at, "right")) - 1
                low, high = _follow(ids, at, period, int(bounds[text]), int(bounds[text + 1]))
                covered[period] = high
                if high - low >= max(SHORTEST, REPEATS * period):
                    new.append((low, high - low, period))
            runs.append(np.array(new, np.int64).reshape(-1, 3))
        grams, scale = double, 2 * scale
    runs = np.concatenate(runs)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: Texts, found: Words, runs: np.ndarray) -> pa.Array:
    """The texts' words joined by one space, without those that a run repeats."""
    marks = np.zeros(len(found) + 1, np.int64)
    np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
    np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(marks)[:-1] == 0)
    data = np.where(PRINTED[texts.data], texts.data, np.uint8(32))
    # Each kept word takes the white space after it along, but for the last of its text.
    owner = found.owners()[kept]
    inner = np.append(owner[1:] == owner[:-1], False) if len(kept) else np.zeros(0, bool)
    edges = np.zeros(len(data) + 2, np.int8)
    edges[found.starts[kept]] += 1
    edges[found.ends[kept] + inner] -= 1
    chosen = np.cumsum(edges, dtype=np.int8)[:len(data)] > 0
    sizes = np.concatenate(([0], np.cumsum(chosen)))[texts.offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(sizes), pa.py_buffer(data[chosen])])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``runs`` of each text, its ``strongest`` run, and the ``collapsed`` text.

    Words are runs of characters other than ASCII white space, numbered from 0. Runs
    are sorted by start, then period. The strongest holds its period most often (ties:
    the first); null if there is none. The collapsed text keeps one period of each run,
    with single spaces between words. Null is the empty text. Columns of ``docs`` with
    these names are replaced.
    """
    def compute(batch: pa.RecordBatch) -> dict:
        texts = flat(batch.column(batch.schema.get_field_index(text)), lower=False)
        found = words(texts, PRINTED)
        runs = runs_of(found)
        counts = np.searchsorted(runs[:, 0], found.offsets).astype(np.int32)
        own = runs - np.stack([np.repeat(found.offsets[:-1], np.diff(counts)), *np.zeros((2, len(runs)), np.int64)], 1)
        best = np.full(len(texts), -1)
        for row in np.flatnonzero(np.diff(counts)):
            low, high = int(counts[row]), int(counts[row + 1])
            top = low
            for k in range(low + 1, high):  # by whole numbers, so equal shares are equal
                if own[k, 1] * own[top, 2] > own[top, 1] * own[k, 2]:
                    top = k
            best[row] = top
        structs = pa.StructArray.from_arrays([pa.array(column.copy()) for column in own.T], RUN.names)
        return {"runs": pa.ListArray.from_arrays(pa.array(counts), structs),
                "strongest": structs.take(pa.array(best, mask=best < 0)), "collapsed": _collapsed(texts, found, runs)}

    return with_columns(docs, text, ADDED, compute)
