"""Registered feed jobs on the smallest tables against batch or brute-force equivalents."""

from __future__ import annotations

import contextlib
import io
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from feed_reference import document, record
from helpers import as_multiset, tables_dir
from reviewlens.functions.batching import arrival_second
from reviewlens.functions.brands import brand_of
from reviewlens.operators.ranking import ranking
from reviewlens.plans import feed
from reviewlens.sources.feed import comment_feed
from reviewlens.streaming import event_time, feed_rankings as fr

SMALL = "sf0.001"


def _lines(folder=SMALL):
    path = f"{tables_dir(folder)}/comment_feed.parquet"
    return duckdb.sql(f"SELECT recv_seq, epoch_us(received_at) // 1000000, line FROM '{path}'").fetchall()


def _quiet(fn, *args):
    with contextlib.redirect_stdout(io.StringIO()):
        return fn(*args)


@pytest.fixture(scope="module")
def records(spark):
    return feed.good_records(comment_feed(spark, tables_dir(SMALL))).withColumn("brand", brand_of("reference_name"))


def test_feed_decode_full_matches_python(spark):
    got = {r["recv_seq"]: tuple(r)[1:] for r in feed.feed_decode_full(spark, tables_dir(SMALL)).collect()}
    expected = {seq: document(line) for seq, _, line in _lines()}
    expected = {k: v for k, v in expected.items() if v is not None}
    assert set(got) == set(expected)
    for k, v in expected.items():
        g = got[k]
        assert g[:8] == v[:8]
        assert (None if g[8] is None else list(g[8])) == v[8]
        assert (None if g[9] is None else (g[9]["color"], g[9]["spec"])) == v[9]


def test_stream_brand_ranking_and_heads(spark, records):
    expected = ranking(records, "batch_id", "brand")
    got = _quiet(fr.stream_brand_ranking, spark, tables_dir(SMALL))
    assert as_multiset(got.collect()) == as_multiset(expected.collect())
    top = _quiet(fr.stream_brand_top9, spark, tables_dir(SMALL))
    assert as_multiset(top.collect()) == as_multiset(expected.where("rnk <= 9").collect())


def test_stream_snapshot_covers_bad_only_seconds(spark, records):
    snaps = {r["batch_id"]: r["snapshot"] for r in _quiet(fr.stream_brand_snapshot, spark, tables_dir(SMALL)).collect()}
    seconds = {s for _, s, _ in _lines()}
    assert set(snaps) == seconds
    ranked = defaultdict(list)
    for r in ranking(records, "batch_id", "brand").collect():
        ranked[r["batch_id"]].append(r)
    for s in seconds:
        rows = sorted(ranked.get(s, []), key=lambda r: r["rnk"])
        text = "".join(f"({'null' if r['brand'] is None else r['brand']},{r['cnt']})\r\n" for r in rows) + "\r\n"
        assert snaps[s] == text


def test_stream_batch_sizes(spark):
    lines, good = Counter(), Counter()
    for _, s, line in _lines():
        lines[s] += 1
        good[s] += record(line) is not None
    got = {r["batch_id"]: (r["lines"], r["good_lines"], r["bad_lines"])
           for r in fr.stream_batch_sizes(spark, tables_dir(SMALL)).collect()}
    assert got == {s: (n, good[s], n - good[s]) for s, n in lines.items()}


def test_stream_first_seen_titles(spark):
    first, count = {}, Counter()
    for seq, s, line in sorted(_lines()):
        rec = record(line)
        if rec is None or rec[1] is None:
            continue
        first.setdefault(rec[1], (seq, s))
        count[rec[1]] += 1
    got = {r["reference_name"]: (r["first_seq"], r["first_batch"], r["lines"])
           for r in fr.stream_first_seen_titles(spark, tables_dir(SMALL)).collect()}
    assert got == {t: (q, s, count[t]) for t, (q, s) in first.items()}


def test_stream_minute_and_sliding(spark, records):
    minute = records.withColumn("batch_id", arrival_second("received_at", 60))
    got = fr.stream_brand_ranking_per_minute(spark, tables_dir(SMALL))
    assert as_multiset(got.collect()) == as_multiset(ranking(minute, "batch_id", "brand").collect())
    windows = records.withColumn("batch_id", F.explode(F.sequence(F.col("batch_id") - 9, F.col("batch_id"))))
    got = fr.stream_brand_ranking_sliding(spark, tables_dir(SMALL))
    assert as_multiset(got.collect()) == as_multiset(ranking(windows, "batch_id", "brand").collect())


def test_stream_running_totals_never_fall(spark):
    rows = fr.stream_brand_running_totals(spark, tables_dir(SMALL)).collect()
    per_brand = defaultdict(list)
    for r in rows:
        per_brand[r["brand"]].append((r["batch_id"], r["cnt"]))
    for series in per_brand.values():
        counts = [c for _, c in sorted(series)]
        assert counts == sorted(counts)


def test_event_time_counts_keep_on_time_lines(spark, records):
    got = {(r["batch_id"], r["brand"]): r["cnt"]
           for r in event_time.stream_brand_counts_event_time(spark, tables_dir(SMALL)).collect()}
    # A single micro-batch holds the whole table, so the watermark drops nothing yet.
    seconds = lambda t: t // 1000 if t >= 100_000_000_000 else t  # some producers write milliseconds
    expected = Counter((seconds(r["t"]) // 86400 * 86400, r["brand"])
                       for r in records.where("time_stamp IS NOT NULL")
                       .select(F.col("time_stamp").alias("t"), "brand").collect())
    assert got == dict(expected)


def test_feeds_without_good_lines_at_first_or_at_all(spark, tmp_path):
    """A first micro-batch of bad lines (made up here) stops neither the stream nor its readers."""
    import datetime as dt
    import time

    from reviewlens.sources.feed import FEED_SCHEMA
    at = dt.datetime(2026, 5, 20, 9, 0, 0)
    row = lambda k, line: (k, at + dt.timedelta(seconds=k), "20260520-0900-rcv00.jsonl", line)
    write = lambda rows: spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/comment_feed.parquet")
    write([row(1, "bad"), row(2, "")])
    for job in (fr.stream_brand_ranking, fr.stream_product_ranking, fr.stream_comment_id_counts):
        assert job(spark, str(tmp_path)).count() == 0
    time.sleep(1.1)  # files are taken in the order of their times, in seconds
    write([row(3, '{"comment_id":1,"reference_name":"Dell XPS"}')])
    source = fr.feed_source(spark, str(tmp_path), 1)
    stream = fr.brand_ranking_stream(spark, source)
    assert [r["cnt"] for r in fr.read_ranking(stream, "brands", "brand").collect()] == [1]


def test_event_time_counts_keep_few_parts_of_state(spark, tmp_path):
    """Every part costs files in every micro-batch, so their number doesn't follow the session's shuffles."""
    setting = spark.conf.get(event_time.SHUFFLE_PARTITIONS)
    spark.conf.set(event_time.SHUFFLE_PARTITIONS, "24")
    try:
        event_time.run_event_time_counts(spark, fr.feed_source(spark, tables_dir(SMALL)), str(tmp_path))
        assert spark.conf.get(event_time.SHUFFLE_PARTITIONS) == "24"
    finally:
        spark.conf.set(event_time.SHUFFLE_PARTITIONS, setting)
    assert len([p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]) == event_time.STATE_PARTS
