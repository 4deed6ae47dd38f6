"""Importance weights and ranks against plain Python, and the radix sort against a plain sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import resample
from reviewlens.llm.resample import crc32s, digits, features, importance_sample, radix_ranked


def _features(text, longest):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [zlib.crc32(" ".join(found[k:k + n]).encode()) % 10000 for n in range(1, longest + 1) for k in range(len(found) - n + 1)]


def brute(docs, target, longest, share=0.1):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(_features(text, longest)[1])
    for text in target:
        wanted.update(_features(text, longest)[1])
    a, b = source.total() + 10000, wanted.total() + 10000
    rows = []
    for doc_id, text in docs:
        n, own = _features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[k] + 1) * a / ((source[k] + 1) * b))) for k in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(fit[:int(len(fit) * share)], 1)}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_equals_plain_python(spark, longest):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randrange(1, 12))) for _ in range(300)] + ["é" * 30, "Z9", "日本語"]
    docs = [(k, " ".join(draw.choices(vocabulary, k=draw.choice([0, 5, 19, 20, 21, 60])))) for k in range(-40, 400)] + [(900, None), (901, "...")]
    target = [" ".join(draw.choices(vocabulary[:60], k=30)) for _ in range(20)] + [None]
    got = importance_sample(spark.createDataFrame(docs, "doc_id long, text string").repartition(6),
                            spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == brute(docs, target, longest)


def test_the_sample_is_nearer_to_the_target(spark):
    draw = random.Random(8)
    vocabulary = [f"w{k}" for k in range(200)]
    docs = [(k, " ".join(draw.choices(vocabulary[:100] if k % 5 else vocabulary[80:], k=60))) for k in range(1000)]
    target = spark.createDataFrame([(" ".join(vocabulary[100:]),)], "text string")
    drawn = importance_sample(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank IS NOT NULL").collect()
    assert len(drawn) == 100 and sum(r["doc_id"] % 5 == 0 for r in drawn) > 95


def test_radix_ranks_equal_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(resample, "RUN", 3)
    monkeypatch.setattr(resample, "DIGIT", 4)
    draw = random.Random(9)
    rows = list({(draw.choice([None, -5, 3, 3, 1 << 40, -(1 << 62)]), draw.randrange(-300, 300)) for _ in range(500)})
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    got = sorted(radix_ranked(df, [F.col("a"), F.col("b")]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == [*range(1, len(rows) + 1)]
    assert [tuple(r)[:2] for r in got] == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert radix_ranked(df.limit(0), [F.col("a")]).count() == 0


def test_digits_and_checksums():
    assert digits(0) == [] and digits(0b1011 << 20) == [(20, resample.DIGIT)] and digits(1 << 63) == [(63, 1)]
    parts = [b"", b"a", b"hello", b"x" * 32, b"y" * 33, b"z" * 5000]
    ends = np.cumsum([len(p) for p in parts])
    got = crc32s(np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends)
    assert got.tolist() == [zlib.crc32(p) for p in parts]
    rows, buckets = features(pa.array(["a b", None, "a"]), 2)
    assert sorted(zip(rows.tolist(), buckets.tolist(), strict=True)) == sorted(
        [(0, zlib.crc32(w) % 10000) for w in (b"a", b"b", b"a b")] + [(2, zlib.crc32(b"a") % 10000)])


def test_odd_rows(spark, odd_docs, no_docs):
    got = importance_sample(odd_docs, odd_docs, share=1.0).collect()
    assert len(got) == odd_docs.count() and {r["rank"] for r in got if r["n_features"] >= 20} == {1}
    assert importance_sample(no_docs, odd_docs).count() == 0 and importance_sample(odd_docs, no_docs).count() == len(got)
