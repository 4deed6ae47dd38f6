"""Text columns inside Arrow batches, as flat byte arrays that numpy handles whole.

A task never looks at one row at a time: it takes a slice of a batch, lays all
its texts end to end, and finds words, hashes and sums over that one array.
Slices are bounded in bytes, so memory does not depend on the length of a batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text of one slice. A single longer text makes a slice of its own.
SLICE_BYTES = 2 << 20
#: Odd multiplier of the rolling hash, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True
#: Bytes that are not white space.
PRINTED = np.ones(256, bool)
PRINTED[[9, 10, 11, 12, 13, 32]] = False
#: ASCII capitals to small letters, all else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """Texts end to end: text i is ``data[offsets[i]:offsets[i + 1]]``, ASCII lower-cased."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of several texts: byte bounds, 64-bit hashes, and the bounds of each text in words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def flat(column: pa.Array, lower: bool = True) -> Texts:
    """A string column as one byte array; null is the empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(LOWER[raw] if lower else raw, at - at[0])


def flat_texts(texts: list[str | None], lower: bool = True) -> Texts:
    return flat(pa.array(texts, pa.string()), lower)


def release_memory() -> None:
    """Give memory that is no longer used back to the system, as far as its allocator can.

    Workers live on from task to task and would otherwise keep the most they ever used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with at most ``limit`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    ends = flat(batch.column(batch.schema.get_field_index(column)), lower=False).offsets[1:]
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to
    release_memory()


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes from 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span's bytes; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + (1 << 20), "right")))
        part = data[low:ends[to - 1]]
        up, down = _powers(BASE, len(part)), _powers(BASE_INVERSE, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return mixed(out)


def words(texts: Texts, letters: np.ndarray = WORD) -> Words:
    """Runs of ``letters`` inside each text."""
    inside = letters[texts.data]
    first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[first] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[first[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, span_hashes(texts.data, starts, ends), np.searchsorted(starts, texts.offsets))


def with_columns(df: DataFrame, text: str, added: StructType, compute: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """``df`` with the ``added`` columns, which ``compute`` makes from slices of Arrow batches.

    A column of ``df`` that has the name of an added one is replaced.
    """
    names = {name.lower() for name in added.names}
    kept = [field for field in df.schema if field.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = compute(part)
                yield pa.RecordBatch.from_pydict(
                    {f.name: part.column(part.schema.get_field_index(f.name)) for f in kept} | {n: new[n] for n in added.names})

    return df.mapInArrow(run, StructType([*kept, *added.fields]))
