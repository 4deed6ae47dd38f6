"""The language of each word and of each document, also where a text switches between languages.

A conditional random field (:mod:`reviewlens.llm.crf`) labels every word; a
document's language is the one with the largest share of its words, and that
share is the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from reviewlens.llm.arrowtext import WORD, Texts, Words, flat, flat_texts, slices, with_columns, words
from reviewlens.llm.crf import Features, Tagger, train

#: The tagger learns from so many documents of each language, chosen by a hash of their ids.
SAMPLE_PER_LANGUAGE = 100
#: Label of texts without letters.
UNDETERMINED = "und"

_DRAWS = 50

LETTERS = WORD.copy()
LETTERS[48:58] = False

PREDICTED = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        StructField("spans", ArrayType(StructType([
                            StructField("lang", StringType()), StructField("start", LongType()), StructField("end", LongType())])))])

_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def sample(docs: DataFrame, label: str, per_label: int, doc_id: str = "doc_id", text: str = "text") -> list:
    """About ``per_label`` rows (label, text) for each value of ``label``, no more: the same ones in the same order in every run.

    They are the first of ``_DRAWS`` groups of ids by their hashes, so that no
    task sorts all rows of a label. Their order tells nothing of their ids either.
    """
    order = Window.partitionBy(label, "_draw").orderBy("_hash", doc_id)
    chosen = (docs.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(doc_id, label, F.xxhash64(doc_id).alias("_hash"))
              .withColumn("_draw", F.pmod("_hash", F.lit(_DRAWS)))
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= max(1, per_label // _DRAWS)))
    ids = [r[0] for r in chosen.select(doc_id).collect()]  # as many as the sample has rows
    rows = docs.where(F.col(doc_id).isin(ids)).select(doc_id, label, text).dropDuplicates([doc_id]).collect()
    return [(r[1], r[2]) for r in sorted(rows, key=lambda r: (crc32(str(r[0]).encode()), r[0])) if r[1] is not None]


def fit(docs: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id",
        per_language: int = SAMPLE_PER_LANGUAGE) -> Tagger:
    """A tagger for the languages in column ``lang``, fitted to a bounded sample of whole texts."""
    rows = sample(docs, lang, per_language, doc_id, text)
    labels = sorted({r[0] for r in rows})
    texts = flat_texts([r[1] for r in rows])
    found = words(texts, LETTERS)
    return train(texts, found, np.repeat([labels.index(r[0]) for r in rows], found.counts()).astype(np.int64), labels)


def _has_letter(texts: Texts, found: Words) -> np.ndarray:
    """Whether each text has a letter of any script."""
    plain = np.concatenate(([0], np.cumsum((texts.data >= 97) & (texts.data < 123))))
    out = np.diff(plain[texts.offsets]) > 0
    for row in np.flatnonzero(~out & (found.counts() > 0)):
        out[row] = re.search(r"[^\W\d_]", texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes().decode("utf-8", "replace")) is not None
    return out


def _spans(labels: list, best: np.ndarray, found: Words, texts: Texts, row: int) -> list[dict]:
    """Runs of words of one language, as byte offsets in the text."""
    a, b = found.offsets[row], found.offsets[row + 1]
    cut = [a, *(a + 1 + np.flatnonzero(np.diff(best[a:b]))), b] if b > a else []
    return [{"lang": labels[best[x]], "start": found.starts[x] - texts.offsets[row], "end": found.ends[y - 1] - texts.offsets[row]}
            for x, y in zip(cut, cut[1:], strict=False)]


def _tag(tagger: Tagger, docs: DataFrame, text: str) -> Callable[[pa.RecordBatch], dict]:
    """A function that gives the predicted columns of a batch of documents."""
    model = docs.sparkSession.sparkContext.broadcast(tagger.parts())  # of fixed size

    def compute(batch: pa.RecordBatch) -> dict:
        tagger = Tagger(*model.value)
        texts, labels = flat(batch.column(batch.schema.get_field_index(text))), tagger.labels
        found, n = words(texts, LETTERS), batch.num_rows
        if not labels:
            return {"lang_pred": pa.array([UNDETERMINED] * n), "score": pa.array([0.0] * n), "spans": pa.array([[]] * n, _SPANS)}
        scores = tagger.scores(Features.of(texts, found)) if len(found) else np.zeros((0, len(labels)))
        given = tagger.marginals(scores, found.offsets[:-1][found.counts() > 0])
        owners = found.owners()
        share = np.stack([np.bincount(owners, given[:, k], n) for k in range(len(labels))], 1) / np.maximum(found.counts(), 1)[:, None]
        known, best = _has_letter(texts, found), given.argmax(1)
        return {"lang_pred": pa.array([labels[k] if ok else UNDETERMINED for k, ok in zip(share.argmax(1), known, strict=True)]),
                "score": pa.array(np.where(known, np.minimum(share.max(1), 1), 0.0)),
                "spans": pa.array([_spans(labels, best, found, texts, row) if known[row] else [] for row in range(n)], _SPANS)}

    return compute


def predict(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` from 0 to 1, and ``spans`` of each language in the text.

    Texts that are null or have no letter get ``und`` and 0, as does everything
    if there was nothing to learn from. Columns of these names are replaced.
    """
    return with_columns(docs, text, PREDICTED, _tag(tagger, docs, text))


def keep_identified(docs: DataFrame, tagger: Tagger, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that are in one language for at least a share ``least`` of their words, in the columns of ``docs``.

    Documents without a letter go. If there was nothing to learn from, all stay.
    """
    if not tagger.labels:
        return docs
    compute = _tag(tagger, docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = compute(part)
                yield part.filter(pc.and_(pc.not_equal(found["lang_pred"], UNDETERMINED), pc.greater_equal(found["score"], least)))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
