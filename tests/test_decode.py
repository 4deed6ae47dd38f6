"""Line decoding: wrappers, literal numbers, nulls, bad lines, strict mode."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from helpers import tables_dir
from feed_reference import record
from reviewlens.functions.decode import comment_id_key
from reviewlens.plans.feed import (BadLineError, decode_documents, decode_feed, feed_bad_lines, feed_decode, feed_decode_full, good_records, validation_report_of,
                                   write_decoded)
from reviewlens.sources.feed import FEED_SCHEMA

# Invented lines covering each decoding rule; None marks a bad line.
CASES = [
    ('{"comment_id":7,"reference_name":"Dell XPS","time_stamp":100}', ("7", "Dell XPS", 100)),
    ('{"comment_id":"7"}', ("7", None, None)),
    ('{"_id":{"$oid":"5a0000000000000000000001"},"comment_id":{"$numberLong":"10000000001"}}',
     ("10000000001", None, None)),
    ('{ "comment_id" : { "$numberLong" : "30000079617" }, "time_stamp" : 5 }', ("30000079617", None, 5)),
    ('{"comment_id":7.0}', ("7.0", None, None)),
    ('{"comment_id":30000198412.0}', ("30000198412.0", None, None)),
    ('{"comment_id":null}', (None, None, None)),
    ('{}', (None, None, None)),
    ('{"comment_id":"null"}', ("null", None, None)),
    ('{"reference_name":42}', (None, "42", None)),
    ('{"reference_name":"\\u8054\\u60f3 x"}', (None, "联想 x", None)),
    ('{"reference_name":""}', (None, "", None)),
    ('{"time_stamp":"100"}', (None, None, 100)),
    ('{"time_stamp":1.5}', (None, None, None)),
    ('{"time_stamp":1773705931.5}', (None, None, None)),
    ('{"time_stamp":{"$numberLong":"3000000000"}}', (None, None, 3000000000)),
    ('{"time_stamp":{"$numberLong":"1773705931000"}}', (None, None, 1773705931000)),
    ('{comment_id:4}', ("4", None, None)),
    ('{"comment_id":', None),
    ('[{"comment_id":1}]', None),
    ('', None),
    ('   ', None),
    ('{"comment_id":NumberLong(5)}', None),
    ('ERR stream reset by peer', None),
]


def _feed(spark, lines):
    t0 = dt.datetime(2026, 5, 20, 9, 0, 0)
    rows = [(i, t0 + dt.timedelta(seconds=i // 3), "20260520-0900-rcv00.jsonl", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_decode_cases(spark):
    feed = _feed(spark, [line for line, _ in CASES])
    got = {r["recv_seq"]: r for r in decode_feed(feed).collect()}
    for i, (line, expected) in enumerate(CASES):
        r = got[i]
        if expected is None:
            assert r["bad"], line
        else:
            assert not r["bad"], line
            assert (r["comment_id"], r["reference_name"], r["time_stamp"]) == expected, line
        assert record(line) == expected, line


def test_comment_id_key_merges_null_forms(spark):
    feed = _feed(spark, ['{"comment_id":null}', '{}', '{"comment_id":"null"}', '{"comment_id":7}',
                         '{"comment_id":"7"}', '{"comment_id":7.0}'])
    keys = [r[0] for r in good_records(feed).select(comment_id_key("comment_id")).collect()]
    assert sorted(keys) == ["7", "7", "7.0", "null", "null", "null"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_matches_python_reference(spark, folder):
    path = f"{tables_dir(folder)}/comment_feed.parquet"
    lines = duckdb.sql(f"SELECT recv_seq, line FROM '{path}'").fetchall()
    expected = {seq: record(line) for seq, line in lines}
    feed = spark.read.schema(FEED_SCHEMA).parquet(path)
    got = {r["recv_seq"]: (None if r["bad"] else (r["comment_id"], r["reference_name"], r["time_stamp"]))
           for r in decode_feed(feed).collect()}
    assert got == expected


def test_quarantine_and_records_partition_the_feed(spark, scratch):
    feed = _feed(spark, [line for line, _ in CASES])
    records, quarantine = write_decoded(feed, f"{scratch}/out")
    good = {r[0] for r in spark.read.parquet(records).select("recv_seq").collect()}
    bad = {r[0] for r in spark.read.parquet(quarantine).select("recv_seq").collect()}
    assert good.isdisjoint(bad) and good | bad == set(range(len(CASES)))
    assert bad == {i for i, (_, e) in enumerate(CASES) if e is None}
    lines = {r["recv_seq"]: r["line"] for r in spark.read.parquet(quarantine).collect()}
    assert all(lines[i] == CASES[i][0] for i in bad)


def test_strict_mode_fails_on_bad_line(spark, scratch):
    # Invented lines; the second and fourth are deliberately bad.
    feed = _feed(spark, ['{"comment_id":1}', 'not json', '{"comment_id":2}', ''])
    with pytest.raises(BadLineError, match="bad feed line at recv_seq 1$"):
        write_decoded(feed, f"{scratch}/strict", strict=True)
    assert not os.path.exists(f"{scratch}/strict")
    clean = _feed(spark, ['{"comment_id":1}'])
    records, _ = write_decoded(clean, f"{scratch}/clean", strict=True)
    assert spark.read.parquet(records).count() == 1


def test_validation_report(spark):
    feed = _feed(spark, [line for line, _ in CASES])
    r = validation_report_of(feed).first()
    bad = [i for i, (_, e) in enumerate(CASES) if e is None]
    assert r["total_lines"] == len(CASES)
    assert r["bad_lines"] == len(bad) and r["good_lines"] == len(CASES) - len(bad)
    assert r["blank_lines"] == 2
    assert r["first_bad_seq"] == bad[0]
    assert r["missing_title"] == sum(1 for _, e in CASES if e is not None and e[1] is None)
    assert r["missing_time"] == sum(1 for _, e in CASES if e is not None and e[2] is None)
    with pytest.raises(Exception, match="bad lines"):
        validation_report_of(feed, strict=True).collect()


def test_feed_decode_reads_table(spark):
    df = feed_decode(spark, tables_dir("sf0.001"))
    assert df.columns == ["recv_seq", "received_at", "comment_id", "reference_name", "time_stamp"]
    assert df.count() == df.select("recv_seq").distinct().count()


def test_only_whole_objects_are_good(spark):
    """Lines made up for this test: text around an object, other quotes, and ids in the wrong places."""
    bad = ['{"comment_id":1}garbage', '{"comment_id":1} {"comment_id":2}', '{"comment_id":1}}', "{'comment_id':'1'}",
           '{"comment_id":NaN}', '{"comment_id":1},{"comment_id":2}', "[]", "5", "", " ", "null", '{"comment_id":1']
    good = {'{"product_attrs":{"comment_id":9.5},"comment_id":7.0}': "7.0", '{"content":"x, comment_id: 8.5,","comment_id":"7.5"}': "7.5",
            '{"content":"a \\" b","comment_id":30000198412.0}': "30000198412.0", ' {comment_id: 5} ': "5", "{}": None}
    rows = decode_feed(_feed(spark, [*bad, *good])).orderBy("recv_seq").collect()
    assert [r["bad"] for r in rows] == [True] * len(bad) + [False] * len(good)
    assert [r["comment_id"] for r in rows[len(bad):]] == [*good.values()]


def test_feeds_of_one_kind_of_line(spark, tmp_path):
    for kind, line in (("bad", "nothing"), ("good", '{"comment_id":1}')):
        _feed(spark, [line]).write.parquet(f"{tmp_path}/{kind}/comment_feed.parquet")
        expected = int(kind == "good")
        assert feed_decode(spark, f"{tmp_path}/{kind}").count() == feed_decode_full(spark, f"{tmp_path}/{kind}").count() == expected
        assert feed_bad_lines(spark, f"{tmp_path}/{kind}").count() == 1 - expected


def test_values_of_other_types_are_null(spark):
    """Made-up lines with a number, an object or an array where a string belongs, and strings that look like them."""
    lines = ['{"content":5,"nickname":{"a":1},"images":[1,2],"product_attrs":{"color":7,"spec":"x"},"time_stamp":"-5"}',
             '{"content":"5","nickname":"{a}","images":["1"],"product_attrs":"{}","time_stamp":-5}']
    docs = decode_documents(_feed(spark, lines)).orderBy("recv_seq").select("content", "nickname", "images", "product_attrs", "time_stamp").collect()
    assert tuple(docs[0]) == (None, None, None, (None, "x"), None)
    assert tuple(docs[1]) == ("5", "{a}", ["1"], None, -5)
