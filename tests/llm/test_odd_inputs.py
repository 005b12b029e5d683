"""Odd rows that must not stop or empty a job.  All texts, keys and vectors are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from finmart.llm import bpe, mixing, neighbours, quality, queries, secrets

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def test_long_text_of_capital_letters(spark):
    begin, end = "-----BEGIN ", "PRIVATE KEY-----"
    rows = [(1, begin + "A " * 100_000 + end), (2, begin + "A " * 100_000), (3, begin + end)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.kind, s.end) for s in r.secrets] for r in found} == {
        1: [("private_key", 200_027)],
        2: [],
        3: [("private_key", 27)],
    }


def test_secrets_beside_maps_and_a_column_of_that_name(spark):
    docs = spark.createDataFrame([(1, "token = abcdef123", {"a": 1}, "old")], "doc_id long, text string, tags map<string,int>, secrets string")
    row = secrets.find_secrets(docs).first()
    assert row.tags == {"a": 1} and [s.kind for s in row.secrets] == ["assign"]


def test_vectors_of_another_length(spark):
    rows = [(k, [float(k), 1.0, 0.5]) for k in range(300)] + [(300 + k, [1.0]) for k in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=3).collect()
    assert len(found) == 9 and {r.query_id for r in found} == {0, 100, 200}


@pytest.mark.parametrize(
    ("line", "fails"),
    [
        ("The design in Berlin won a prize.", False),
        ("An analog input filter.", False),
        ("He read more than I did.", False),
        ("Log in | Sign up", True),
        ("Read more", True),
        ("© 2024 Acme. All rights reserved.", True),
        ("We use cookies to improve your visit.", True),
        ("Please enable JavaScript.", True),
    ],
)
def test_notices_and_prose_that_mentions_them(line, fails):
    assert bool(quality.line_fails(line, len(line.split()))) == fails


def test_full_encoding_caches_are_emptied(monkeypatch):
    coder = bpe.WordTrieBpe.__new__(bpe.WordTrieBpe)
    coder.kept, coder.special, coder.steps, coder.separate = {}, {}, dict.fromkeys(range(9)), {}
    monkeypatch.setattr(coder, "split", str.split, raising=False)
    monkeypatch.setattr(coder, "encode_words", lambda words: {w: len(w).to_bytes(4, "little") for w in words}, raising=False)
    monkeypatch.setattr(bpe, "KEPT_WORDS", 3)
    monkeypatch.setattr(bpe, "KEPT_STEPS", 5)
    for text in ("a bb", "a ccc dddd", "a bb ccc dddd eeeee"):
        assert coder.encode_batch(bpe.pa.array([text])).to_pylist() == [[len(w) for w in text.split()]]
        assert len(coder.kept) <= 3 and not coder.steps


def test_documents_with_a_number_column(spark, tmp_dir):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text, 7), (2, text, 8)], "doc_id long, text string, number int")
    assert [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, tmp_dir).collect()] == [(1, text, 7)]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


QUERIES = [
    queries.line_quality, queries.license_scan, queries.token_round_trip, queries.near_duplicate_documents, queries.nearest_vectors,
    queries.text_scores, queries.domain_mix, queries.secret_spans, queries.document_shards, queries.resampled_documents,
    queries.quality_scores, queries.compressed_vectors, corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    found = query(spark, empty_tables)
    assert found.columns and found.count() == 0


def test_no_labels_give_no_domains(spark):
    none = spark.createDataFrame([], "text string, domain string")
    classifier = mixing.fit_classifier(none)
    texts = spark.createDataFrame([("a b",), (None,)], "text string")
    assert [r.found.n_tokens for r in texts.select(mixing.predict_domains(classifier)("text").alias("found")).orderBy(F.desc("found")).collect()] == [2, 0]
