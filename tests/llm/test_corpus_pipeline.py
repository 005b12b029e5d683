"""Stages of the corpus pipeline, on rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_a_single_toxic_document_goes(spark, tmp_dir):
    rnd = random.Random(7)

    def text(mark, n):
        return " ".join([f"{mark}{k % 3}" for k in range(6)] + [f"w{rnd.randrange(200)}" for _ in range(n)])

    known = [(i, text("rude" if i % 5 == 0 else "calm", 20), int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame([r[:2] for r in known], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, _, t in known], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    rows = [(i, text("calm", 100)) for i in range(3000)] + [(3000, text("rude", 5))]
    kept = corpus_pipeline.leave_out_toxic(spark, spark.createDataFrame(rows, "doc_id long, text string"), tmp_dir)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(3000))


def test_different_texts_with_one_id_stay(spark, tmp_dir):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(50)) for x in "abcd")
    rows = [(1, a), (1, b), (1, c), (1, b), (2, a), (3, c), (4, d), (4, d), (5, b), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, tmp_dir).collect()]
    assert sorted(text for i, text in kept if i is not None) == [a, b, c, d]
    assert (None, a) in kept and set(kept) <= set(rows)
