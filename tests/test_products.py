"""Product jobs and the merge of feed and collection, against plain Python and reference SQL."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from feed_reference import document
from helpers import as_multiset, duckdb_rows, tables_dir
from reviewlens.plans import approx, collection, labels, products
from reviewlens.plans.collection_sql import REFERENCE_SQL
from reviewlens.plans.labels_sql import REFERENCE_SQL as LABELS_SQL
from reviewlens.sources.collection import comment_docs
from reviewlens.streaming.merge import collection_merge_feed
from test_brands import python_brand

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql", [(products.daily_trending_products, REFERENCE_SQL["daily_trending_products"]),
                                      (labels.alias_suggestions, LABELS_SQL["alias_suggestions"])])
def test_job_matches_reference_sql(spark, job, sql, folder):
    got = job(spark, tables_dir(folder))
    columns, expected = duckdb_rows(tables_dir(folder), sql)
    assert got.columns == columns
    assert as_multiset(got.collect()) == as_multiset(expected)


def _brute_products(rows):
    """Documents joined one by one through shared SKUs and folded titles."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    keys = []
    for r in rows:
        title = r["reference_name"]
        folded = None if title is None else " ".join(unicodedata.normalize("NFKC", title).lower().split())
        own = [("sku", r["reference_id"])] * (r["reference_id"] is not None) + [("title", folded)] * bool(folded)
        keys.append(own)
        if len(own) == 2:
            parent[root(own[0])] = root(own[1])
    groups = defaultdict(list)
    for r, own in zip(rows, keys, strict=True):
        if own:
            groups[root(own[0])].append(r)
    for docs in groups.values():
        values = lambda name, docs=docs: [r[name] for r in docs if r[name] is not None]
        names, scores, times = Counter(values("reference_name")), values("score"), values("time_stamp")
        title = min(names, key=lambda t: (-names[t], t), default=None)
        yield (min(r["_id"] for r in docs), title, python_brand(title), len(set(values("reference_id"))), len(names), len(docs),
               len(set(values("comment_id"))), sum(scores) / len(scores) if scores else None, min(times, default=None), max(times, default=None))


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_catalogue_brute_force(spark, folder):
    rows = comment_docs(spark, tables_dir(folder)).collect()
    assert as_multiset(products.product_catalogue(spark, tables_dir(folder)).collect()) == as_multiset(_brute_products(rows))


def test_replay_files_hold_the_documents_in_order(spark, scratch):
    import glob
    import json
    docs = comment_docs(spark, tables_dir("odd"))
    placed = collection.write_replay(docs, f"{scratch}/lines").orderBy("pos").collect()
    lines = [json.loads(line) for name in sorted(glob.glob(f"{scratch}/lines/part-*")) for line in open(name, encoding="utf-8")]
    assert [r["_id"] for r in placed] == [x["_id"] for x in lines]
    assert len(lines) == docs.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_keeps_the_last_received_document(spark, folder):
    expected = {r["_id"]: tuple(r) for r in comment_docs(spark, tables_dir(folder)).collect()}
    for _, line in duckdb.sql(f"SELECT recv_seq, line FROM '{tables_dir(folder)}/comment_feed.parquet' ORDER BY recv_seq").fetchall():
        doc = document(line)
        if doc is not None and doc[0] is not None:
            number = (doc[1] or "").removesuffix(".0")
            expected[doc[0]] = (doc[0], int(number) if number.isdigit() else None, *doc[2:])
    got = {r["_id"]: tuple(r) for r in collection_merge_feed(spark, tables_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimated_titles_per_brand_are_close(spark, folder):
    exact = defaultdict(set)
    for r in comment_docs(spark, tables_dir(folder)).select("reference_name").distinct().collect():
        if r[0] is not None:
            exact[python_brand(r[0])].add(r[0])
    got = {r["brand"]: r["est_titles"] for r in approx.approx_distinct_titles_per_brand(spark, tables_dir(folder)).collect()}
    assert set(got) == set(exact)
    assert all(abs(n - len(exact[brand])) <= 0.05 * len(exact[brand]) for brand, n in got.items())
