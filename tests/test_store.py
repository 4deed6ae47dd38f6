"""Tables kept by streams: merged folders, stops at any point, and jobs that carry state from micro-batch to micro-batch."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from helpers import as_multiset
from reviewlens.functions.decode import DOCUMENT_FIELDS
from reviewlens.plans.feed import decode_documents
from reviewlens.sources.collection import COMMENT_DOCS_SCHEMA
from reviewlens.sources.feed import FEED_SCHEMA
from reviewlens.streaming import feed_rankings as fr
from reviewlens.streaming import merge, store
from reviewlens.streaming.jobs import FeedStream

T0 = dt.datetime(2026, 5, 20, 9, 0, 0)
START = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
TITLES = ("Dell a", "hp x", "MacBook", "Lenovo")


def _batches(count, draw):
    """Invented micro-batches, each over a few seconds that overlap those of its neighbours; some lines are deliberately broken."""
    seq = 0
    for k in range(count):
        rows = []
        for _ in range(draw.randrange(6)):
            line = "broken" if draw.random() < 0.2 else f'{{"reference_name":"{draw.choice(TITLES)}"}}'
            rows.append((seq, T0 + dt.timedelta(seconds=2 * k + draw.randrange(5)), "f", line))
            seq += 1
        yield rows


def _expected(batches):
    brands = {"Dell a": "戴尔", "hp x": "惠普", "MacBook": "苹果", "Lenovo": "联想"}
    counts = Counter()
    for rows in batches:
        for _, at, _, line in rows:
            if line != "broken":
                counts[START + int((at - T0).total_seconds()), brands[line.split('"')[3]]] += 1
    return dict(counts)


def test_merged_tables_survive_stops_and_repeats(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "FAN", 3)
    monkeypatch.setattr(store, "GRACE", 2)
    draw = random.Random(5)
    batches = list(_batches(30, draw))
    make = lambda: FeedStream(spark, f"{scratch}/out", [fr.ranking_table("brands", "brand", fr.brand_key())])
    stream = make()
    for k, rows in enumerate(batches):
        df = spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1)
        if k % 7 == 5:  # stopped after the folders were written and merged, before the commit
            monkeypatch.setattr(stream.store.files, "write", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                stream.on_batch(df, k)
            stream = make()
        elif k % 7 == 3:  # committed, but run again
            stream.on_batch(df, k)
            stream = make()
        stream.on_batch(df, k)
    got = {(r["batch_id"], r["brand"]): r["cnt"] for r in fr.read_ranking(stream, "brands", "brand").collect()}
    assert got == _expected(batches)
    bad = sum(line == "broken" for rows in batches for *_, line in rows)
    assert stream.quarantine().count() == bad
    assert len(stream.store.tables["brands"]) <= 10


def test_messages_keep_their_numbers(spark, scratch):
    draw = random.Random(7)
    batches = list(_batches(12, draw))
    seen: dict = {}
    for k, rows in enumerate(batches):
        stream = fr.feed_stream(spark, f"{scratch}/out", [fr.ranking_table("brands", "brand", fr.brand_key())], [fr.append_messages(6)])
        stream.on_batch(spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1), k)
        if "messages" in stream.store.tables:
            sent = {r["message_no"]: (r["batch_id"], r["message"]) for r in stream.store.read("messages").collect()}
            assert seen.items() <= sent.items() and sorted(sent) == [*range(1, len(sent) + 1)]
            seen = sent
    log = sorted(tuple(r) for r in fr.message_log(stream).collect())
    assert len(seen) > 10 and [n for n, *_ in log] == [*range(1, len(log) + 1)]
    counts, expected = _expected(batches), []
    for second in sorted({START + int((at - T0).total_seconds()) for rows in batches for _, at, *_ in rows}):
        own = sorted(((-n, brand) for (s, brand), n in counts.items() if s == second))
        expected += [(second, f"({brand},{-n})\r\n") for n, brand in own] + [(second, "\r\n")]
    assert [tuple(r)[1:] for r in log] == expected


def test_late_lines_send_nothing_but_count(spark, scratch):
    line = lambda seq, second: (seq, T0 + dt.timedelta(seconds=second), "f", '{"reference_name":"Dell a"}')
    stream = fr.feed_stream(spark, f"{scratch}/out", [fr.ranking_table("brands", "brand", fr.brand_key())], [fr.append_messages(5)])
    for k, rows in enumerate([[line(1, 0), line(2, 20)], [line(3, 0)], [line(4, 40)]]):
        stream.on_batch(spark.createDataFrame(rows, FEED_SCHEMA), k)
    assert sorted(r["message"] for r in fr.message_log(stream).where(f"batch_id = {START}").collect()) == ["\r\n", "(戴尔,1)\r\n"]
    assert fr.read_ranking(stream, "brands", "brand").where(f"batch_id = {START}").first()["cnt"] == 2


def test_a_small_feed_rewrites_only_the_parts_it_touches(spark, scratch):
    # Invented documents: the stored collection, and two micro-batches received in the wrong order.
    stored = spark.createDataFrame([(f"{k:024x}", k, 1, "Dell", 5, "old", 3, "n", [], None) for k in range(3000)], COMMENT_DOCS_SCHEMA)
    line = lambda seq, key, text: (seq, T0, "f", f'{{"_id":"{key:024x}","content":"{text}"}}')
    batches = [[line(9, 5, "newest"), line(2, 7, "seven"), (3, T0, "f", "broken"), (4, T0, "f", '{"content":"no id"}')],
               [line(5, 5, "older"), line(6, 9999, "new")], []]
    for _ in range(2):  # merging the feed again changes nothing
        for k, rows in enumerate(batches):
            job = merge.MergedCollection(spark, f"{scratch}/out", stored)
            job.on_batch(spark.createDataFrame(rows, FEED_SCHEMA), k)
        assert job.store.own(1, "collection").count() < 20
        found = {r["_id"]: r for r in job.collection().collect()}
        assert len(found) == 3001 and job.collection().schema.names == list(DOCUMENT_FIELDS)
        assert [found[f"{k:024x}"]["content"] for k in (5, 7, 8, 9999)] == ["newest", "seven", "old", "new"]
        assert job.store.read("quarantine").count() == 2
    received = decode_documents(spark.createDataFrame(batches[0][1:2], FEED_SCHEMA)).select("_id", "content", "score")
    assert as_multiset(received.collect()) == as_multiset([(f"{7:024x}", "seven", None)])
