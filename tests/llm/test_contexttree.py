"""The context tree against a direct recursion over all nodes, and its scores against plain counts."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import contexttree
from reviewlens.llm.arrowtext import flat_texts
from reviewlens.llm.language import held_out


def _direct(corpus, context, bits):
    """Chance of a 1 after the bits ``bits`` of the next byte, by the textbook recursion on the training texts."""
    places = [(bytes(6) + t.encode())[k:k + 6] + (t.encode() + b"\0")[k:k + 1] for t in corpus for k in range(len(t.encode()) + 1)]
    seen = lambda s: [format(p[6], "08b")[len(bits)] for p in places if p[:6].endswith(s) and format(p[6], "08b").startswith(bits)]

    def kt(s):
        a, b = seen(s).count("0"), seen(s).count("1")
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.log(math.pi) - math.lgamma(a + b + 1), (b + .5) / (a + b + 1)

    def weighted(s):
        own = kt(s)[0]
        if len(s) == 6:
            return own
        below = {p[:6][-len(s) - 1:] for p in places if p[:6].endswith(s) and format(p[6], "08b").startswith(bits)}
        return np.logaddexp(own, sum(weighted(x) for x in below)) - math.log(2)

    def chance(s):
        own, one = kt(s)
        longer = context[-len(s) - 1:]
        if len(s) == 6 or not seen(longer):
            return one
        stop = math.exp(own - math.log(2) - weighted(s))
        return stop * one + (1 - stop) * chance(longer)
    return chance(b"")


def _number(string):
    return int.from_bytes(string, "big")


def test_tree_equals_the_direct_recursion(spark, monkeypatch):
    monkeypatch.setattr(contexttree, "WEIGHED", 4)  # so that tasks weigh the tree part by part
    corpus = ["abracadabra", "abrac", "", "éa"]
    cases = ((b"\0\0abra", b"c"), (b"cadabr", b"a"), (b"zzzzbr", b"z"), (b"zzzzzr", b"a"), (b"abcxyz", b"!"), (bytes(6), b"\0"))
    # Text whose strings include the cases, none of which teaches the tree.
    others = ["abrac", "cadabra", "zzzzbrz", "zzzzzra", "abcxyz!", ""]
    table = contexttree.string_values(spark.createDataFrame([(t, texts is others) for texts in (corpus, others) for t in texts], "text string, held_out boolean"))
    values = {r["key"]: r["value"] for r in table.collect()}
    assert len(values) == len(set(contexttree.strings(flat_texts(corpus + others))[0].tolist()))
    for context, byte in cases:
        expected = 1.0
        for k, bit in enumerate(format(byte[0], "08b")):
            one = _direct(corpus, context, format(byte[0], "08b")[:k])
            expected *= one if bit == "1" else 1 - one
        assert values[_number(context + byte)] == pytest.approx(math.log10(expected), abs=1e-5)


def test_probabilities_of_all_next_bytes_sum_to_one():
    found, n = np.unique(contexttree.strings(flat_texts(["abracadabra", "abrac", "", "éa"]))[0], return_counts=True)
    short, count = contexttree.levels_of(found, n, 1, 6)[0]
    for context in (b"cadabr", b"zzzzbr", b"zzzzzz"):
        every = np.array([_number(context + bytes([b])) for b in range(256)], np.uint64)
        both = np.concatenate([found, every])
        chances, below = contexttree.weigh_part(both, np.concatenate([n, np.zeros(256, np.int64)]))
        top = contexttree.weigh_top(short, count, below)
        assert (10 ** contexttree.log10_of(every, chances[len(found):], top)).sum() == pytest.approx(1, abs=1e-5)


def test_scores_of_documents(spark, odd_docs, no_docs, monkeypatch):
    # So that most words and strings are joined.
    monkeypatch.setattr(contexttree, "FREQUENT_WORDS", 20)
    monkeypatch.setattr(contexttree, "FREQUENT_STRINGS", 50)
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices(["tion", "er", "An", "ß"], k=draw.randint(1, 4))) for _ in range(80)]
    texts = {k: " \n".join(draw.choices(vocabulary, k=draw.randint(0, 90))) for k in range(120)}
    docs = spark.createDataFrame([*texts.items(), (200, None)], "doc_id long, text string")
    rows = contexttree.score(docs, held_out(docs["doc_id"], 10, 0)).collect()
    tokens = {r["doc_id"]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts.get(r["doc_id"], ""))), None] for r in rows}
    counts = Counter(t for r in rows if not r["held_out"] for t in tokens[r["doc_id"]])
    total = sum(counts.values())
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + .1) / (total + .1 * (len(counts) + 1))) for t in own))
        assert r["score"] < 0
    bits = [r["bits_per_byte"] for r in rows if r["held_out"] and len(texts.get(r["doc_id"], "")) > 50]
    assert bits and max(bits) < 2.5
    assert contexttree.score(odd_docs, held_out(odd_docs["doc_id"], 10, 0)).count() == odd_docs.count()
    assert contexttree.score(no_docs, held_out(no_docs["doc_id"], 10, 0)).count() == 0
