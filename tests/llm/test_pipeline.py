"""The pipeline's stages: what goes, what stays, and in which columns."""

from __future__ import annotations

import corpus_pipeline

WORDS = "river stone lamp winter garden paper violet thunder copper meadow silent harbor candle forest marble orchard saddle timber velvet willow".split()


def test_stages_do_their_work(spark, tmp_path, odd_docs):
    text = lambda k, n=60: " ".join(WORDS[(k * j + j // 7) % len(WORDS)] + "abcdefghij"[(j * k) % 10] for j in range(1, n))
    rows = [(k, text(k), "en", "s", len(text(k))) for k in range(3, 13)]
    rows += [(20, text(3) + " end", "en", "s", 1), (21, "... 123 ...", "en", "s", 1), (22, text(14) + " mail me@example.com", "en", "s", 1)]
    benchmark = text(5, 20)
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path)).cache()
        assert after.columns == docs.columns
        seen[name] = {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in after.collect()}
        docs = after
    assert seen == {"language": {21}, "near_duplicates": {20}, "decontamination": {5}, "personal_data": set()}
    assert "me@example.com" not in docs.where("doc_id = 22").first()["text"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, str(tmp_path)).count() > 0
        assert stage(spark, odd_docs.limit(0), str(tmp_path)).count() == 0
