"""Toxic words in context, and from them how toxic each document is.

Only whole documents are labelled. Words that occur in toxic documents far more
often than chance allows label the tokens; a conditional random field
(:mod:`reviewlens.llm.crf`) then learns from spelling and neighbours to tag toxic
spans. The most toxic word of a document gives its score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from reviewlens.llm.arrowtext import Words, flat, flat_texts, mixed, with_columns, words
from reviewlens.llm.crf import Features, Tagger, train
from reviewlens.llm.language import LETTERS, sample

#: Token labels come from so many documents of either label, chosen by a hash of their ids.
SAMPLE_PER_LABEL = 2000
#: The tagger is fitted to so many of those of either label, or to more if only more hold every toxic word.
FIT_PER_LABEL = 300

SCORED = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType()), StructField("spans", ArrayType(
    StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())])))])
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def offending(found: Words, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words that stand in toxic documents too often for chance.

    ``toxic`` says it for each document. Places with the same neighbours count
    once, so copies of a document don't make its words suspect. The bound is that
    of a large deviation from the toxic share of all places, over as many words
    as there are.
    """
    if not len(found):
        return np.zeros(0, np.uint64)
    around = mixed(np.roll(found.hashes, 1)) + np.roll(found.hashes, -1)
    order = np.lexsort((around, found.hashes))
    hashes, around, marked = found.hashes[order], around[order], toxic[found.owners()[order]]
    new = np.append(True, (np.diff(hashes) != 0) | (np.diff(around) != 0))
    hashes, marked = hashes[new], marked[new]
    hashes, at, n = np.unique(hashes, return_index=True, return_counts=True)
    share, base = np.add.reduceat(marked.astype(float), at) / n, marked.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        excess = np.nan_to_num(share * np.log(share / base)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - base)))
    return hashes[(share > 0.9) & (base < 1) & (n * excess > np.log(len(hashes)))]


def _telling(found: Words, marked: np.ndarray, toxic: np.ndarray, n: int) -> list[int]:
    """``n`` documents of either label, first those toxic ones that between them hold every ``marked`` word."""
    owners = found.owners()
    at = np.flatnonzero(np.isin(found.hashes, marked) & toxic[owners])
    first = np.unique(owners[at[np.unique(found.hashes[at], return_index=True)[1]]])
    others = np.setdiff1d(np.flatnonzero(toxic), first)[:max(0, n - len(first))]
    return [*np.flatnonzero(~toxic)[:n], *first, *others]


def fit(labelled: DataFrame, label: str = "toxic", text: str = "text", doc_id: str = "doc_id",
        per_label: int = SAMPLE_PER_LABEL, fit_per_label: int = FIT_PER_LABEL) -> Tagger:
    """A tagger of toxic words, fitted to a bounded sample of whole documents whose ``label`` is 1 or 0."""
    rows = sample(labelled.where(f"{label} IN (0, 1)"), label, per_label, doc_id, text)
    found = words(flat_texts([r[1] for r in rows]), LETTERS)
    marked = offending(found, np.array([r[0] == 1 for r in rows], bool))
    few = [rows[k] for k in _telling(found, marked, np.array([r[0] == 1 for r in rows], bool), fit_per_label)]
    texts = flat_texts([r[1] for r in few])
    found = words(texts, LETTERS)
    toxic = np.array([r[0] == 1 for r in few], bool)[found.owners()] if few else np.zeros(0, bool)
    return train(texts, found, (np.isin(found.hashes, marked) & toxic).astype(np.int64), [0, 1])


def score(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on) and the toxic ``spans``.

    Spans are byte offsets of the words more likely toxic than not. Texts that
    are null or without letters score 0. Columns of these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger.parts())  # of fixed size

    def compute(batch: pa.RecordBatch) -> dict:
        texts = flat(batch.column(batch.schema.get_field_index(text)))
        found = words(texts, LETTERS)
        tagger, worst = Tagger(*model.value), np.zeros(batch.num_rows)
        spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        if len(found):
            full = found.counts() > 0
            given = tagger.marginals(tagger.scores(Features.of(texts, found)), found.offsets[:-1][full])[:, 1]
            worst[full] = np.minimum(np.maximum.reduceat(given, found.offsets[:-1][full]), 1)
            owners = found.owners()
            for k in np.flatnonzero(given >= 0.5):
                begin = texts.offsets[owners[k]]
                spans[owners[k]].append({"start": found.starts[k] - begin, "end": found.ends[k] - begin, "score": given[k]})
        return {"score": pa.array(worst), "predicted": pa.array((worst >= 0.5).astype(np.int32)), "spans": pa.array(spans, _SPANS)}

    return with_columns(docs, text, SCORED, compute)
