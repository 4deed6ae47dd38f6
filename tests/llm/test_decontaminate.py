"""Benchmark overlap against a plain search of every window in every document."""

from __future__ import annotations

import random
import re

from reviewlens.llm.decontaminate import overlap, remove_contaminated

ITEM = "item_id long, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=13):
    doc, hit, found, longest = words_of(text), set(), set(), 0
    for item, passage in items:
        item_words = words_of(passage)
        n = min(window, len(item_words))
        for k in range(len(item_words) - n + 1 if n else 0):
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == item_words[k:k + n]:
                    hit |= {*range(at, at + n)}
                    found |= {str(item)} - {"None"}
                    while at + n < len(doc) and k + n < len(item_words) and doc[at + n] == item_words[k + n]:
                        n += 1
                    longest = max(longest, n)
                    n = min(window, len(item_words))
    return len(doc), len(hit), sorted(found), longest, len(hit) > 0 and 20 * len(hit) >= len(doc)


def test_overlap_equals_plain_search(spark, odd_docs):
    draw = random.Random(5)
    vocabulary = ["a", "b", "É", "c7", "dog"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(k, text(draw.choice([0, 2, 7, 13, 14, 40]))) for k in range(12)] + [(3, "Dog dog dog"), (None, "b b b b"), (50, None)]
    docs = [(k, " ".join([text(draw.randrange(60)), (draw.choice(items)[1] or "").upper(), text(draw.randrange(200))])) for k in range(60)]
    got = overlap(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, ITEM))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["longest_match"], r["contaminated"]) for r in got.collect()}
    assert got == {k: expected(t, items) for k, t in docs}
    many = overlap(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, ITEM), block_bytes=100)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["longest_match"], r["contaminated"]) for r in many.collect()} == got
    assert any(r[4] for r in got.values()) and not all(r[4] for r in got.values())


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "brown fox jumps over the lazy dog"), (2, "")], ITEM)
    found = overlap(odd_docs, items).collect()
    assert sorted(r["n_hit"] for r in found) == [0] * 7 + [7, 7]
    assert {r["n_words"] for r in found if not r["text"]} == {0}
    kept = remove_contaminated(odd_docs, items)
    assert kept.schema == odd_docs.schema and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 7]
    assert kept.where("doc_id = 7").first()["n_words"] is None
    assert overlap(no_docs, items).count() == 0
    many = overlap(odd_docs, items, block_bytes=1)
    assert many.schema.names == overlap(odd_docs, items).schema.names
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(many) == rows(overlap(odd_docs, items))
    assert rows(remove_contaminated(odd_docs, items, block_bytes=1)) == rows(kept)
    assert remove_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()
