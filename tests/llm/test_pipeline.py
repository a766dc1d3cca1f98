"""The whole corpus pipeline over a small folder."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small), "test")
        assert docs.columns == columns and 0.6 * before < docs.count() <= before, name
        before = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small).collect()
    assert {d for r in last for d in r.doc_ids} == {r.doc_id for r in docs.collect()}
    assert all(len(r.ids) == 4 * r.n_tokens <= 4 * 2048 for r in last)


def test_odd_rows_and_columns_pass_through(spark, small):
    # Made-up texts; the second repeats a passage of the first and has damaged characters of its own.
    passage = "it was a bright cold day in the made up town and all its clocks had stopped at noon. "
    rest = " ".join(f"word{i}" for i in range(90))
    own = ["kept", "n_bytes", "_row", "_group", "rest", "score", "a.b"]
    rows = [(1, passage + "so it went on and on there, with nobody to see to them at all", 80), (2, "�" + rest + passage + "� é", 9),
            (2, "�" + rest + passage + "� é", 9), (None, None, 0), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(c), F.coalesce(F.col("doc_id"), F.lit(0)).cast("string")).alias(c) for c in own])
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small), "test")
        assert docs.columns == ["doc_id", "text", "n_chars", *own]
        assert all(r[c] == f"{c}{r.doc_id or 0}" for r in docs.collect() for c in own), name
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    assert texts == {1: rows[0][1], 2: "�" + rest + "� é"} and docs.count() == 4
    assert corpus_pipeline.pack(spark, docs, small).count() == 1 and corpus_pipeline.pack(spark, docs.limit(0), small).count() == 0
