"""Periodic runs against comparing all words at all distances."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm.arrowtext import PRINTED, flat_texts, words
from reviewlens.llm.periodic import periodic_runs, runs_of


def brute_runs(text):
    found, out = text.split(), set()
    for period in range(1, len(found) // 4 + 1):
        start = 0
        while start + period < len(found):
            end = start
            while end + period < len(found) and found[end] == found[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(
                    found[start:start + length - p] == found[start + p:start + length] for p in range(1, period)):
                out.add((start, length, period))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def brute_collapsed(text, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(text.split()) if k not in dropped)


def found_runs(texts):
    found = words(flat_texts(texts, lower=False), PRINTED)
    runs = runs_of(found)
    owner = np.searchsorted(found.offsets, runs[:, 0], "right") - 1
    return [[(int(s - found.offsets[k]), int(n), int(p)) for s, n, p in runs[owner == k]] for k in range(len(texts))]


def a_text(draw):
    """Random words with stretches of random periods, some inside each other."""
    letters = [str(k) for k in range(draw.choice([2, 3, 50]))]
    out = []
    for _ in range(draw.randrange(1, 6)):
        phrase = draw.choices(letters, k=draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40, 64, 100]))
        if draw.random() < 0.3:
            phrase = phrase * draw.randrange(3, 6) + draw.choices(letters, k=draw.randrange(9))
        out += (phrase * draw.randrange(1, 7))[:draw.randrange(1, 900)]
    return " ".join(out)


def test_all_runs_of_many_texts_at_once():
    draw = random.Random(12)
    texts = [a_text(draw) for _ in range(250)] + ["", " ", "a", "a a a a a", "a a a a a a"]
    assert found_runs(texts) == [brute_runs(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=90).map(" ".join), min_size=1, max_size=6))
def test_runs_of_two_letters(texts):
    assert found_runs(texts) == [brute_runs(t) for t in texts]


def test_columns_and_odd_rows(spark, odd_docs, no_docs):
    texts = {1: "Go on  and\ton and on and on and on and stop", 2: "x y z " * 5 + "é é é é é é é", 3: "a b c d", 4: None, 5: ""}
    docs = spark.createDataFrame([(k, t, "old") for k, t in texts.items()], "doc_id long, text string, runs string")
    for row in periodic_runs(docs).collect():
        text = texts[row["doc_id"]] or ""
        runs = brute_runs(text)
        assert [tuple(r) for r in row["runs"]] == runs and row["collapsed"] == brute_collapsed(text, runs)
        assert row["strongest"] == (max(runs, key=lambda r: (r[1] / r[2], -r[0])) if runs else None)
    got = {r["doc_id"]: r for r in periodic_runs(odd_docs.distinct()).collect()}
    assert [tuple(r) for r in got[5]["runs"]] == [(0, 60_000, 1)] and got[5]["collapsed"] == "lang"
    assert got[6]["collapsed"] == "x" * 200_000 and got[2]["runs"] == [] and got[None]["_id"] == 3
    assert periodic_runs(odd_docs).count() == odd_docs.count() and periodic_runs(no_docs).count() == 0
