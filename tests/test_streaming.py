"""Streaming jobs: counts reset per batch, split seconds, retries, restarts, side outputs."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict


from helpers import as_multiset
from reviewlens.functions.brands import brand_of
from reviewlens.operators.ranking import ranking
from reviewlens.plans.feed import good_records
from reviewlens.sources.feed import FEED_SCHEMA, LANDING_TIMESTAMP_FORMAT, read_feed_stream
from reviewlens.streaming import feed_rankings as fr

T0 = dt.datetime(2026, 5, 20, 9, 0, 0)

# Invented comment lines (the golden stream): three files, the middle one empty.
FILE0 = ['{"comment_id":1,"reference_name":"Lenovo Air","time_stamp":100}',
         '{"comment_id":2,"reference_name":"Lenovo Air","time_stamp":102}',
         '{"comment_id":3,"reference_name":"联想 小新","time_stamp":101}',
         '{"comment_id":3,"reference_name":"DELL XPS","time_stamp":101}',
         '{"comment_id":4,"reference_name":"ThinkPad X1","time_stamp":103}']
FILE2 = ['{"comment_id":"1","reference_name":"Lenovo Air","time_stamp":50}',
         '{"comment_id":1,"reference_name":"Apple touchpad","time_stamp":104}',
         '{"reference_name":"Apple touchpad","time_stamp":105}']


def _write_landing(folder, files):
    os.makedirs(folder, exist_ok=True)
    seq = 0
    for i, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as out:
            for line in lines:
                at = (T0 + dt.timedelta(seconds=seq)).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
                out.write(json.dumps({"recv_seq": seq, "received_at": at, "feed_file": name, "line": line},
                                     ensure_ascii=False) + "\n")
                seq += 1
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _golden(scratch):
    folder = f"{scratch}/landing"
    _write_landing(folder, [("f0.jsonl", FILE0), ("f1.jsonl", []), ("f2.jsonl", FILE2)])
    return folder


def test_landing_timestamp_format_keeps_micros():
    assert "SSSSSS" in LANDING_TIMESTAMP_FORMAT


def _feed_rows(lines_by_second):
    rows, seq = [], 0
    for second, lines in lines_by_second:
        for j, line in enumerate(lines):
            rows.append((seq, T0 + dt.timedelta(seconds=second, microseconds=j), "f", line))
            seq += 1
    return rows


def _split_feed(spark, scratch):
    """Two landed Parquet files; second 1 has lines in both (invented lines, one deliberately broken)."""
    part_a = _feed_rows([(0, ['{"reference_name":"Dell a"}'] * 2), (1, ['{"reference_name":"hp x"}'] * 2)])
    part_b = [(100 + s, t, f, l) for s, t, f, l in _feed_rows(
        [(1, ['{"reference_name":"hp x"}', '{"reference_name":"Dell a"}', "oops"]), (2, ["", "  "])])]
    folder = f"{scratch}/feed"
    spark.createDataFrame(part_a, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/a")
    spark.createDataFrame(part_b, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/b")
    os.makedirs(f"{folder}/all")
    for i, sub in enumerate(("a", "b")):
        [name] = [n for n in os.listdir(f"{folder}/{sub}") if n.endswith(".parquet")]
        os.rename(f"{folder}/{sub}/{name}", f"{folder}/all/{sub}.parquet")
        os.utime(f"{folder}/all/{sub}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return f"{folder}/all", part_a + part_b


def test_second_split_across_micro_batches_counts_whole(spark, scratch):
    folder, rows = _split_feed(spark, scratch)
    printed, frames = [], []
    stream = fr.brand_ranking_stream(spark, read_feed_stream(spark, folder, 1), work_dir=f"{scratch}/w",
                                     viewer=lambda b, s: frames.append((b, s)), console=printed.append)
    got = sorted((r["batch_id"] - int(T0.replace(tzinfo=dt.timezone.utc).timestamp()), r["brand"], r["cnt"], r["rnk"])
                 for r in fr.read_ranking(stream, "brands", "brand").collect())
    assert got == [(0, "戴尔", 2, 1), (1, "惠普", 3, 1), (1, "戴尔", 1, 2)]
    snaps = dict(frames)
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert snaps[base + 1] == "(惠普,3)\r\n(戴尔,1)\r\n\r\n"
    assert snaps[base + 2] == "\r\n"
    assert any("(惠普,3)" in p for p in printed)
    assert frames and frames[-1][0] == base + 2


def test_retried_micro_batch_replaces_its_rows(spark, scratch):
    rows = _feed_rows([(0, ['{"reference_name":"Dell a"}', '{"reference_name":"MacBook"}'])])
    batch = spark.createDataFrame(rows, FEED_SCHEMA)
    from reviewlens.streaming.jobs import FeedStream
    stream = FeedStream(spark, f"{scratch}/out", [fr.ranking_table("brands", "brand", fr.brand_key())])
    for _ in range(3):
        stream.on_batch(batch, 0)
    stream.on_batch(batch, 1)
    got = sorted((r["brand"], r["cnt"]) for r in stream.result("brands").collect())
    assert got == [("戴尔", 2), ("苹果", 2)]


def test_restart_resumes_and_matches_batch(spark, scratch):
    folder, rows = _split_feed(spark, scratch)
    work = f"{scratch}/w"
    fr.brand_ranking_stream(spark, read_feed_stream(spark, folder, 1), work_dir=work, head=None, stop_after=1)
    stream = fr.brand_ranking_stream(spark, read_feed_stream(spark, folder, 1), work_dir=work, head=None)
    recs = good_records(spark.createDataFrame(rows, FEED_SCHEMA)).withColumn("brand", brand_of("reference_name"))
    assert as_multiset(fr.read_ranking(stream, "brands", "brand").collect()) == \
        as_multiset(ranking(recs, "batch_id", "brand").collect())


def _brute_running_totals(rows):
    from feed_reference import record
    from test_brands import python_brand
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    seconds = sorted({base + int((t - T0).total_seconds()) for _, t, _, _ in rows})
    per = defaultdict(Counter)
    for _, t, _, line in rows:
        rec = record(line)
        if rec is not None:
            per[base + int((t - T0).total_seconds())][python_brand(rec[1])] += 1
    out, total = set(), Counter()
    for s in seconds:
        total.update(per[s])
        for b, c in total.items():
            if c > 0:
                out.add((s, b, c))
    return out


def test_running_totals_brute_force(spark, scratch):
    folder, rows = _split_feed(spark, scratch)
    work = f"{scratch}/w"
    fr.running_totals_stream(spark, read_feed_stream(spark, folder, 1), work, stop_after=1)
    totals = fr.running_totals_stream(spark, read_feed_stream(spark, folder, 1), work)
    got = {(r["batch_id"], r["brand"], r["cnt"]) for r in totals.result("leaderboard").collect()}
    assert got == _brute_running_totals(rows)


def test_leader_changes(spark):
    ranked = spark.createDataFrame(
        [(10, "a", 5, 1), (11, "a", 3, 1), (12, "b", 4, 1), (3600 * 2 + 1, "b", 1, 1), (3600 * 3, None, 2, 1),
         (3600 * 3 + 5, None, 1, 1), (3600 * 3 + 6, "a", 1, 1)],
        "batch_id long, brand string, cnt long, rnk long")
    got = sorted(tuple(r) for r in fr.leader_changes_of(ranked).collect())
    assert got == [(10, "a", None), (12, "b", "a"), (3600 * 3, None, "b"), (3600 * 3 + 6, "a", None)]


def test_running_totals_carry_across_hours(spark, scratch):
    # Invented lines over three hours, landed as three files (three micro-batches).
    hours = [[(0, ['{"reference_name":"Dell a"}', '{"reference_name":"hp"}']), (5, ['{"reference_name":"hp"}'])],
             [(3600 + 1, ['{"reference_name":"Dell b"}', "bad"]), (3600 + 9, [""])],
             [(3 * 3600, ['{"reference_name":"MacBook"}', '{"reference_name":null}'])]]
    folder, rows, seq = f"{scratch}/feed", [], 0
    os.makedirs(f"{folder}/all")
    for i, spec in enumerate(hours):
        part = []
        for second, lines in spec:
            for j, line in enumerate(lines):
                part.append((seq, T0 + dt.timedelta(seconds=second, microseconds=j), "f", line))
                seq += 1
        rows += part
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/p{i}")
        [name] = [n for n in os.listdir(f"{folder}/p{i}") if n.endswith(".parquet")]
        os.rename(f"{folder}/p{i}/{name}", f"{folder}/all/p{i}.parquet")
        os.utime(f"{folder}/all/p{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    totals = fr.running_totals_stream(spark, read_feed_stream(spark, f"{folder}/all", 1), f"{scratch}/w")
    got = {(r["batch_id"], r["brand"], r["cnt"]) for r in totals.result("leaderboard").collect()}
    assert got == _brute_running_totals(rows)


def test_first_seen_titles_across_micro_batches(spark, scratch):
    from feed_reference import record
    from reviewlens.streaming.titles import FirstSeenTitles
    folder, rows = _split_feed(spark, scratch)
    job = FirstSeenTitles(spark, f"{scratch}/out")
    job.run(read_feed_stream(spark, folder, 1), f"{scratch}/ck", stop_after=1)
    FirstSeenTitles(spark, f"{scratch}/out").run(read_feed_stream(spark, folder, 1), f"{scratch}/ck")
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    first, count = {}, Counter()
    for seq, t, _, line in sorted(rows):
        rec = record(line)
        if rec is None or rec[1] is None:
            continue
        first.setdefault(rec[1], (seq, base + int((t - T0).total_seconds())))
        count[rec[1]] += 1
    got = {r["reference_name"]: (r["first_seq"], r["first_batch"], r["lines"]) for r in job.result().collect()}
    assert got == {t: (q, s, count[t]) for t, (q, s) in first.items()}
    events = [r["reference_name"] for r in job.new_titles().collect()]
    assert sorted(events) == sorted(first)


def test_messages_go_on_after_a_stop(spark, scratch):
    folder, _ = _split_feed(spark, scratch)
    for _ in range(2):  # the second run finds nothing new
        stream, query = fr.start_brand_messages(spark, read_feed_stream(spark, folder, 1), f"{scratch}/w", "0 seconds")
        query.processAllAvailable()
        query.stop()
    log = sorted(tuple(r) for r in fr.message_log(stream).collect())
    assert [m for _, _, m in log] == ["(戴尔,2)\r\n", "\r\n", "(惠普,3)\r\n", "(戴尔,1)\r\n", "\r\n", "\r\n"]
    assert [n for n, _, _ in log] == list(range(1, 7))
