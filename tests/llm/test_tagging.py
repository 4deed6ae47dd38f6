"""The conditional random field against all label sequences; language and toxicity on held-out made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np

from reviewlens.llm import language, toxicity
from reviewlens.llm.crf import Tagger

TOXIC = ["blargh", "vrokk", "zzunt"]  # stand-ins for insults, made up for this test


def test_marginals_equal_sums_over_all_label_sequences():
    draw = np.random.default_rng(0)
    begins, n = np.array([0, 1, 7, 20]), 40
    scores, tagger = draw.normal(size=(n, 3)), Tagger([0, 1, 2], np.zeros((3, 1)), draw.normal(size=(3, 3)), draw.normal(size=3))
    got = tagger.marginals(scores, begins)
    total = np.zeros((6, 3))
    for labels in itertools.product(range(3), repeat=6):
        weight = np.exp(tagger.begin[labels[0]] + scores[1:7][range(6), labels].sum() + sum(tagger.transitions[a, b] for a, b in itertools.pairwise(labels)))
        total[range(6), labels] += weight
    assert np.allclose(got[1:7], total / total.sum(1, keepdims=True))


def _texts(seed, count):
    draw = random.Random(seed)
    parts = {"en": ["th", "ing", "wh", "and", "er"], "de": ["sch", "ung", "ei", "ß", "ich"], "es": ["ción", "que", "ado", "ll", "os"]}
    word = lambda lang: "".join(draw.choices(parts[lang], k=draw.randint(1, 3)))
    return [(k, lang, [word(lang) for _ in range(draw.randint(3, 60))]) for k, lang in enumerate(draw.choices([*parts], k=count))]


def test_language_of_held_out_and_mixed_texts(spark, odd_docs, no_docs):
    schema = "doc_id long, text string, lang string"
    learn = spark.createDataFrame([(k, " ".join(w), lang) for k, lang, w in _texts(1, 150)] + [(999, "who knows", None), (998, None, "en")], schema)
    tagger = language.fit(learn)
    test = spark.createDataFrame([(k, " ".join(w), lang) for k, lang, w in _texts(2, 200)], schema)
    assert language.predict(test, tagger).where("lang = lang_pred AND score BETWEEN 0.5 AND 1").count() >= 196
    mixed = language.predict(spark.createDataFrame([(1, "thing wher ander erand schung eichsch ungeich")], "doc_id long, text string"), tagger).first()
    assert [s["lang"] for s in mixed["spans"]] == ["en", "de"] and mixed["spans"][0]["end"] == len("thing wher ander erand")
    odd = {r["doc_id"]: r for r in language.predict(odd_docs, tagger).collect()}
    assert len(odd) == 8 and all(odd[k]["lang_pred"] == "und" and odd[k]["score"] == 0 for k in (2, 3, 4))
    assert odd[7]["lang_pred"] != "und"
    assert language.predict(no_docs, tagger).count() == 0
    assert {r["lang_pred"] for r in language.predict(odd_docs, language.fit(no_docs)).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs):
    draw = random.Random(3)

    def rows(seed, count):
        for k, _, words in _texts(seed, count):
            toxic = k % 3 == 0
            for _ in range(2 * toxic):
                words.insert(draw.randint(0, len(words)), draw.choice(TOXIC))
            yield k, " ".join(words), int(toxic)

    schema = "doc_id long, text string, toxic int"
    tagger = toxicity.fit(spark.createDataFrame([*rows(4, 300), (900, None, 1), (901, "x", None)], schema))
    found = toxicity.score(spark.createDataFrame([*rows(5, 200)], schema), tagger).collect()
    assert sum(r["predicted"] == r["toxic"] for r in found) >= 196
    assert all(r["text"].encode()[s["start"]:s["end"]].decode() in TOXIC for r in found if r["toxic"] for s in r["spans"])
    assert {r["predicted"] for r in toxicity.score(odd_docs, tagger).collect()} == {0}
    assert toxicity.score(no_docs, tagger).count() == 0
    assert toxicity.score(odd_docs, toxicity.fit(spark.createDataFrame([], schema))).count() == odd_docs.count()
