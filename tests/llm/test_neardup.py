"""Near-duplicate classes against exact shingle similarity of all pairs, and components against union-find."""

from __future__ import annotations

import random

import pytest

from reviewlens.llm import neardup
from reviewlens.operators.components import connected_components


def _components(edges):
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_random_graphs(spark):
    draw = random.Random(2)
    edges = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7)]
    edges += [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60)]
    got = connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()
    assert len(got) == len({r["node"] for r in got}) and {r["node"]: r["component"] for r in got} == _components(edges)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def test_classes_hold_all_near_copies_and_no_others(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)  # so that groups span several blocks
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    passage = draw.choices(vocabulary, k=40)
    texts = []
    for group in range(30):
        base = draw.choices(vocabulary, k=150) + passage * (group % 2)
        for _ in range(60 if group == 3 else draw.randrange(1, 5)):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append((group, " ".join(copy)))
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r["class_id"] for r in neardup.classes(docs).collect()}
    sets = [_shingles(t) for _, t in texts]
    similar = [(a, b) for a in range(len(sets)) for b in range(a + 1) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert got == _components(similar)


@pytest.mark.parametrize("copies", [300, 3000])
def test_copies_that_are_near_their_original_only_share_its_class(spark, monkeypatch, copies):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    original = draw.choices(vocabulary, k=304)
    texts = [original]
    for _ in range(copies):
        copy = list(original)
        for place in draw.sample(range(6, 298), 4):
            copy[place] = draw.choice(vocabulary)
        texts.append(copy)
    texts = [" ".join(t) for t in texts]
    sets = [_shingles(t) for t in texts]
    assert all(len(s & sets[0]) >= 0.8 * len(s | sets[0]) for s in sets)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    monkeypatch.setattr(neardup, "BLOCK", copies // 10)  # so that most copies are not in a block with the original
    assert {r["class_id"] for r in neardup.classes(docs).collect()} == {0}


def test_similar_pairs_share_a_band():
    assert (1 - neardup.SIMILARITY ** neardup.ROWS) ** neardup.BANDS < 0.0005


def test_keep_one_of_each_class_and_odd_rows(spark, odd_docs, no_docs):
    kept = neardup.keep_one(odd_docs)
    assert kept.schema == odd_docs.schema
    # Null and empty texts are copies of each other, and so are the repeated rows.
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 2, 4, 5, 6, 7, None]
    assert neardup.keep_one(no_docs).count() == 0
    found = {r["doc_id"]: r for r in neardup.classes(odd_docs).collect()}
    assert found[3]["class_id"] == 2 and found[1]["class_size"] == 2 and found[None]["class_id"] is None
