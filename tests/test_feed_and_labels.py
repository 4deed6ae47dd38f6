"""Feed reports and label jobs against brute-force Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from helpers import as_multiset, duckdb_rows, tables_dir
from feed_reference import record
from reviewlens.plans import approx, feed, labels
from test_brands import python_brand


def _feed(folder):
    path = f"{tables_dir(folder)}/comment_feed.parquet"
    return duckdb.sql(f"SELECT recv_seq, epoch_us(received_at) // 1000000, line, received_at "
                      f"FROM '{path}' ORDER BY recv_seq").fetchall()


def _labels(folder):
    path = f"{tables_dir(folder)}/title_labels.parquet"
    return duckdb.sql(f"SELECT reference_name, brand FROM '{path}'").fetchall()


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_out_of_order(spark, folder):
    best, expected = None, {}
    for seq, _, line, _ in _feed(folder):
        rec = record(line)
        if rec is None or rec[2] is None:
            continue
        if best is not None and rec[2] < best:
            expected[seq] = (rec[2], best, best - rec[2])
        best = rec[2] if best is None else max(best, rec[2])
    got = {r["recv_seq"]: (r["time_stamp"], r["prior_max"], r["lag"])
           for r in feed.out_of_order_comments(spark, tables_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_lines_per_second(spark, folder):
    best, expected = None, {}
    for seq, second, line, _ in _feed(folder):
        rec = record(line)
        if rec is None or rec[2] is None:
            continue
        at = rec[2] // 1000 if rec[2] >= 100_000_000_000 else rec[2]  # some producers write milliseconds
        if best is not None and at < best:
            n, lag = expected.get(second, (0, 0))
            expected[second] = (n + 1, max(lag, best - at))
        best = at if best is None else max(best, at)
    got = {r["batch_id"]: (r["late_lines"], r["max_lag"])
           for r in feed.stream_late_lines_per_second(spark, tables_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_conflicting_ids_and_ids_across_seconds(spark, folder):
    titles, lines, seconds = defaultdict(set), Counter(), defaultdict(list)
    for seq, second, line, _ in _feed(folder):
        rec = record(line)
        if rec is None:
            continue
        key = "null" if rec[0] is None else rec[0]
        seconds[key].append(second)
        if rec[0] is not None and rec[1] is not None:
            titles[rec[0]].add(rec[1])
            lines[rec[0]] += 1
    expected = {k: (len(v), lines[k]) for k, v in titles.items() if len(v) >= 2}
    got = {r["comment_id"]: (r["n_titles"], r["n_lines"])
           for r in feed.conflicting_comment_ids(spark, tables_dir(folder)).collect()}
    assert got == expected
    expected = {k: (len(set(v)), len(v), min(v), max(v)) for k, v in seconds.items() if len(set(v)) >= 2}
    got = {r["comment_id"]: (r["n_batches"], r["n_lines"], r["first_batch"], r["last_batch"])
           for r in feed.stream_comment_ids_across_batches(spark, tables_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_resent_lines(spark, folder):
    groups = defaultdict(list)
    for seq, _, line, at in _feed(folder):
        if line.strip(" \t\r\n\f\v") != "":
            groups[line].append(seq)
    expected = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r["line"]: (r["n"], r["first_seq"], r["last_seq"])
           for r in feed.feed_resent_lines(spark, tables_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_dictionary_accuracy(spark, folder):
    n_act, n_pred, n_ok = Counter(), Counter(), Counter()
    for title, brand in _labels(folder):
        pred = python_brand(title)
        n_act[brand] += 1
        n_pred[pred] += 1
        n_ok[brand] += pred == brand
    got = {r["brand"]: r for r in labels.dictionary_accuracy(spark, tables_dir(folder)).collect()}
    assert set(got) == set(n_act) | set(n_pred)
    for b, r in got.items():
        assert (r["n_actual"], r["n_predicted"], r["n_correct"]) == (n_act[b], n_pred[b], n_ok[b])
        assert r["precision"] == (n_ok[b] / n_pred[b] if n_pred[b] else None)
        assert r["recall"] == (n_ok[b] / n_act[b] if n_act[b] else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_conflicts(spark, folder):
    per = defaultdict(Counter)
    for title, brand in _labels(folder):
        per[title][brand] += 1
    expected = {t: (sum(c.values()), sorted(c), min(c, key=lambda b: (-c[b], b))) for t, c in per.items() if len(c) >= 2}
    got = {r["reference_name"]: (r["n_rows"], r["labels"], r["top_label"])
           for r in labels.label_conflicts(spark, tables_dir(folder)).collect()}
    assert got == expected


def test_learned_classifier_beats_dictionary_and_is_repeatable(spark):
    d = tables_dir("sf0.01")
    labelled = _labels("sf0.01")
    per = defaultdict(set)
    for t, b in labelled:
        per[t].add(b)
    single = {t: next(iter(b)) for t, b in per.items() if len(b) == 1}
    first = {r["reference_name"]: r["brand"] for r in labels.brand_classifier_learned(spark, d).collect()}
    second = {r["reference_name"]: r["brand"] for r in labels.brand_classifier_learned(spark, d).collect()}
    assert first == second
    shared = [t for t in single if t in first]
    assert shared
    model = sum(first[t] == single[t] for t in shared) / len(shared)
    dictionary = sum(python_brand(t) == single[t] for t in shared) / len(shared)
    assert model >= 0.9 and model > dictionary


def test_heavy_titles_bounds(spark):
    d = tables_dir("sf0.01")
    exact, n = Counter(), 0
    for _, _, line, _ in _feed("sf0.01"):
        rec = record(line)
        if rec is not None:
            n += 1
            if rec[1] is not None:
                exact[rec[1]] += 1
    got = {r["reference_name"]: r["est_cnt"] for r in approx.approx_heavy_titles(spark, d).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[t] >= 0.005 * n and abs(exact[t] - e) <= 0.001 * n for t, e in got.items())


def test_distinct_estimates_within_bounds(spark):
    d = tables_dir("sf0.01")
    path = f"{d}/comment_docs.parquet"
    exact = dict(duckdb.sql(f"SELECT time_stamp - (((time_stamp % 86400) + 86400) % 86400), "
                            f"count(DISTINCT comment_id) FROM '{path}' GROUP BY 1").fetchall())
    got = {r["batch_id"]: r["est_ids"] for r in approx.approx_distinct_comment_ids_daily(spark, d).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items() if v]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def test_batch_size_quantiles(spark):
    d = tables_dir("sf0.01")
    sizes = sorted(Counter(second for _, second, _, _ in _feed("sf0.01")).values())
    n = len(sizes)
    for r in approx.approx_batch_size_quantiles(spark, d).collect():
        ranks = [i for i, v in enumerate(sizes, start=1) if v == r["lines"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["dictionary_accuracy", "label_conflicts"])
def test_label_jobs_match_reference_sql(spark, folder, name):
    from reviewlens.plans.labels_sql import REFERENCE_SQL
    df = getattr(labels, name)(spark, tables_dir(folder))
    cols, rows = duckdb_rows(tables_dir(folder), REFERENCE_SQL[name])
    assert list(df.columns) == cols
    assert as_multiset(df.collect()) == as_multiset(rows)


def test_learned_classifier_held_out_beats_dictionary(spark):
    from pyspark.sql import functions as F
    from reviewlens.sources.collection import title_labels
    lab = title_labels(spark, tables_dir("sf0.1"))
    fold = F.pmod(F.xxhash64("reference_name"), F.lit(10))
    train, test = lab.where(fold >= 3), lab.where(fold < 3)
    model = labels.train_brand_model(train)
    report = labels.agreement_report(labels.predict_brands(model, test.select("reference_name").distinct()),
                                     test).first()
    assert report["titles"] >= 50
    assert report["model_agreement"] > report["dictionary_agreement"]
