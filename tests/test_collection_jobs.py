"""Collection jobs against their reference SQL, on the smallest tables and the odd-rows copy."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from helpers import as_multiset, duckdb_rows, tables_dir
from reviewlens.plans import collection
from reviewlens.plans.collection_sql import REFERENCE_SQL

DIRECT = sorted(n for n in REFERENCE_SQL if hasattr(collection, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", DIRECT)
def test_job_matches_reference_sql(spark, name, folder):
    d = tables_dir(folder)
    df = getattr(collection, name)(spark, d)
    cols, expected = duckdb_rows(d, REFERENCE_SQL[name])
    assert list(df.columns) == cols
    assert as_multiset(df.collect()) == as_multiset(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_equals_full_ranking(spark, folder):
    from reviewlens.sources.collection import comment_docs
    d = tables_dir(folder)
    docs = comment_docs(spark, d).orderBy("_id")
    ids = [r[0] for r in docs.select("_id").collect()]
    cuts = [ids[len(ids) // 3], ids[2 * len(ids) // 3]]
    from pyspark.sql import functions as F
    loads = [docs.where(F.col("_id") < cuts[0]),
             docs.where((F.col("_id") >= cuts[0]) & (F.col("_id") < cuts[1])),
             docs.where(F.col("_id") >= cuts[1])]
    state = f"{spark.conf.get('spark.checkpoint.dir')}/upsert-test-{folder}-{id(loads)}"
    for load in loads + [loads[0], loads[2]]:
        collection.upsert_daily_brand_ranking(spark, load, state)
    got = collection.read_upserted_ranking(spark, state)
    cols, expected = duckdb_rows(d, REFERENCE_SQL["daily_brand_ranking"])
    assert as_multiset(got.collect()) == as_multiset(expected)


def _fold(title):
    return " ".join(unicodedata.normalize("NFKC", title).lower().split())


def _docs(folder):
    path = f"{tables_dir(folder)}/comment_docs.parquet"
    return duckdb.sql(f"SELECT reference_name, time_stamp FROM '{path}'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalized_product_ranking_brute_force(spark, folder):
    counts = Counter()
    for title, ts in _docs(folder):
        day = None if ts is None else ts - ts % 86400
        counts[(day, None if title is None else _fold(title))] += 1
    ranked = collection.normalized_product_ranking(spark, tables_dir(folder)).collect()
    assert {(r["batch_id"], r["title_key"]): r["cnt"] for r in ranked} == dict(counts)
    for day in {day for day, _ in counts}:
        own = sorted((-n, key is None, key or "") for (d, key), n in counts.items() if d == day)
        places = sorted((r["rnk"], -r["cnt"], r["title_key"] is None, r["title_key"] or "") for r in ranked if r["batch_id"] == day)
        assert places == [(k, *row) for k, row in enumerate(own, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_title_variants_brute_force(spark, folder):
    spellings = defaultdict(Counter)
    for title, _ in _docs(folder):
        if title is not None:
            spellings[_fold(title)][title] += 1
    expected = {k: (len(v), sorted(v), sum(v.values())) for k, v in spellings.items() if len(v) >= 2}
    got = {r["title_key"]: (r["n_spellings"], r["spellings"], r["cnt"])
           for r in collection.title_variants(spark, tables_dir(folder)).collect()}
    assert got == expected


def test_export_round_trip(spark):
    d = tables_dir("odd")
    exported = {r["_id"]: r["value"] for r in collection.collection_export_jsonl(spark, d).collect()}
    docs = collection.collection_scan(spark, d).collect()
    assert len(exported) == len(docs)
    for row in docs:
        value = exported[row["_id"]]
        assert "\n" not in value and "\r" not in value and len(value.splitlines()) == 1
        parsed = json.loads(value)
        expected = row.asDict(recursive=True)
        assert parsed == expected
