"""Operator properties: counts sum to rows, ranks run 1..n, top-N is a prefix,
distributed numbering equals a sorted enumeration, sketches keep their bounds."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens.operators.ranking import (global_rank, global_running_max, newest_first, rank_order,
                                          rank_spread, ranking, top_n)

keys = st.sampled_from(["a", "b", "B", "a ", "联想", "", None])
rows_strategy = st.lists(st.tuples(st.sampled_from([0, 86400, None]), keys), min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_ranking_properties(spark, rows):
    df = spark.createDataFrame(rows, "batch_id long, k string")
    ranked = ranking(df.repartition(3), "batch_id", "k").collect()
    assert sum(r["cnt"] for r in ranked) == len(rows)
    by_batch = {}
    for r in ranked:
        by_batch.setdefault(r["batch_id"], []).append(r)
    for batch, rs in by_batch.items():
        rs.sort(key=lambda r: r["rnk"])
        assert [r["rnk"] for r in rs] == list(range(1, len(rs) + 1))
        expected = sorted(Counter(k for b, k in rows if b == batch).items(),
                          key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        assert [(r["k"], r["cnt"]) for r in rs] == expected
    top = top_n(ranking(df, "batch_id", "k"), 2).collect()
    assert sorted((r["batch_id"] or -1, r["rnk"]) for r in top) == sorted(
        (b or -1, r["rnk"]) for b, rs in by_batch.items() for r in rs if r["rnk"] <= 2)


def test_newest_first_small_chunks(spark):
    rows = [(1, t) for t in [5, 5, 5, 3, 9, 9]] + [(2, t) for t in [1, 1, 1, 1, 1]] + [(1, None)]
    df = spark.createDataFrame(rows, "batch_id long, ts long")
    got = sorted((tuple(r) for r in newest_first(df, "batch_id", "ts", chunk=2).collect()), key=repr)
    expected = []
    for b in (1, 2):
        times = sorted((t for bb, t in rows if bb == b), key=lambda t: (t is None, -(t or 0)))
        expected += [(b, t, i + 1) for i, t in enumerate(times)]
    assert got == sorted(expected, key=repr)


def test_global_rank_equals_sorted_enumeration(spark):
    rnd = random.Random(7)
    rows = [(f"t{rnd.randint(0, 400)}", rnd.choice([1, 1, 1, 2, 3, 50])) for _ in range(500)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "reference_name string, cnt long").repartition(5)
    got = sorted((r["rnk"], r["reference_name"]) for r in global_rank(df, rank_order("reference_name")).collect())
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, t) for i, (t, _) in enumerate(expected)]


def test_global_running_max_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i * 10, rnd.randint(0, 1000)) for i in range(300)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, v long").repartition(4)
    got = {r["seq"]: r["prior"] for r in global_running_max(df, "seq", "v", "prior").collect()}
    best = None
    for seq, v in sorted(rows):
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_rank_spread_numbers_a_large_batch_over_partitions(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 1, 1, 1, 2, None]), f"t{i}", rnd.randint(1, 4)) for i in range(2000)]
    df = spark.createDataFrame(rows, "batch_id long, k string, cnt long").repartition(5)
    got = {(r["batch_id"], r["k"]): r["rnk"] for r in rank_spread(df, "batch_id", rank_order("k")).collect()}
    for batch in (1, 2, None):
        own = sorted((r for r in rows if r[0] == batch), key=lambda r: (-r[2], r[1]))
        assert [got[batch, k] for _, k, _ in own] == list(range(1, len(own) + 1))
    assert len(got) == len(rows)


def test_ranking_plan_has_no_python_and_prunes_columns(spark, tmp_path):
    from reviewlens.plans.collection import daily_brand_ranking_of
    from reviewlens.sources.collection import read_collection
    from helpers import tables_dir
    docs = read_collection(spark, f"{tables_dir('sf0.001')}/comment_docs.parquet")
    plan = top_n(daily_brand_ranking_of(docs), 9)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<reference_name:string,time_stamp:bigint>" in plan
