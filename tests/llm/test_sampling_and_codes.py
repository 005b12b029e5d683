"""Importance resampling, vector codes and the text classifier, against brute-force versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from finmart.llm import importance, text_classifier, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text: str | None) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [" ".join(pair) for pair in zip(words, words[1:], strict=False)]


def _bucket(run: str) -> int:
    return zlib.crc32(run.encode()) % importance.BUCKETS


def _resampled(docs: list[tuple[int | None, str | None]], target: list[str | None]) -> dict[int | None, tuple]:
    """n_features, weight, score and rank of each document, straight from their definitions."""
    source, wanted = (Counter(_bucket(r) for t in texts for r in _runs(t)) for texts in ([t for _, t in docs], target))
    s_all, t_all = source.total() + importance.BUCKETS, wanted.total() + importance.BUCKETS
    found = {}
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in map(_bucket, _runs(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found[doc_id] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    long_enough = [d for d, text in docs if len(_runs(text)) >= 2 * importance.LEAST_WORDS - 1]
    order = sorted(long_enough, key=lambda d: (-found[d][2], d))
    ranks = {d: k for k, d in enumerate(order[: len(order) * 25 // 100], 1)}
    return {d: (*row, ranks.get(d)) for d, row in found.items()}


def _texts(n: int) -> list[tuple[int | None, str | None]]:
    draw = np.random.default_rng(3)
    words = ["Risk", "loss", "été", "naïve", "x9", "B2B", "claim", "ratio", "日本語", "a", "premium" * 40]
    made = [(k, " ,-\n"[k % 4].join(draw.choice(words, k % 60))) for k in range(n)]
    return [*made, (n, None), (n + 1, ""), (n + 2, " \n .. "), (None, "risk " * 30), (n + 3, "word" * 50_000 + " end")]


def test_resample_equals_its_definition(spark):
    docs, target = _texts(300), ["Claim ratio, claim ratio.", None, "", "premium loss"]
    rows = spark.createDataFrame([(d, t, 5, "x") for d, t in docs], "doc_id long, text string, score int, found string")
    ranked = importance.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in ranked.collect()}
    assert found == _resampled(docs, target)
    assert {r.doc_id for r in importance.drawn(rows, ranked).collect()} == {d for d, row in found.items() if row[3]}


def test_resample_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(25))
    rows = spark.createDataFrame([(1, text)] * 8, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in importance.resample(rows, none).collect()) == [0] * 6 + [1, 2]
    assert importance.resample(none, rows).count() == 0


def test_joined_crc():
    pairs = [(b"", b"x"), (b"ab", b""), (b"some words", b"y" * 1000), (b"q", bytes(300))]
    left, right = (np.array([zlib.crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1))
    joined = importance.joined_crc(left, right, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def _compressed(vectors: dict[int, list[float]], entries: int) -> tuple[dict[int, tuple], list]:
    """Codes, errors and codebooks by plain loops over all entries in every round."""
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // vector_codes.PARTS
    parts = {k: [tuple(v[p * width : (p + 1) * width]) for p in range(vector_codes.PARTS)] for k, v in whole.items()}
    books = [[parts[k][p] for k in list(parts)[:entries]] for p in range(vector_codes.PARTS)]

    def nearest(p: int, part: tuple) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(books[p]))

    for _ in range(vector_codes.ROUNDS):
        held = [{} for _ in books]
        for v in parts.values():
            for p, part in enumerate(v):
                held[p].setdefault(nearest(p, part)[1], []).append(part)
        books = [[tuple(sum(c) // len(h[e]) for c in zip(*h[e], strict=True)) if e in h else entry for e, entry in enumerate(b)] for b, h in zip(books, held, strict=True)]
    best = {k: [nearest(p, part) for p, part in enumerate(v)] for k, v in parts.items()}
    return {k: ([e for _, e in b], sum(d for d, _ in b)) for k, b in best.items()}, books


def test_vector_codes_equal_full_search(spark):
    draw = np.random.default_rng(5)
    vectors = {k: (draw.integers(-3, 4, 8) / 1024 * (k % 3)).tolist() for k in range(400)}  # coarse values make ties
    bad = [(900, None), (901, [0.0] * 7), (902, [float("nan")] * 8), (903, [0.0] * 7 + [None]), (904, [1e30] * 8), (905, [float("inf")] * 8), (906, [])]
    rows = [(k, v, k % 3 or None, "x") for k, v in vectors.items()] + [(k, v, 1, "x") for k, v in bad]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, entry string").repartition(5)
    found = vector_codes.compress(frame, entries=20)
    codes, books = _compressed(vectors, 20)
    assert found.codebooks.tolist() == [[list(e) for e in b] for b in books]
    listed = vector_codes.label_errors(found.codes).collect()
    assert {r.vec_id: (list(r.entry), r.error) for r in listed} == codes
    for label in (None, 1, 2):
        mine = [r for r in listed if r.label == label]
        assert {r.label_error for r in mine} == {sum(r.error for r in mine)}
    assert vector_codes.restored(np.array([codes[0][0]]), found.codebooks).shape == (1, 8)


def test_vector_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = vector_codes.compress(spark.createDataFrame([(2, [0.5] * 5, None), (1, [0.25] * 5, None), (1, [0.25] * 5, None)], schema))
    assert sorted((r.vec_id, r.error) for r in few.codes.collect()) == [(1, 0), (1, 0), (2, 0)]
    none = vector_codes.compress(spark.createDataFrame([(1, None, 1)], schema))
    assert vector_codes.label_errors(none.codes).count() == 0 and none.codebooks.size == 0


@pytest.mark.parametrize("seed", range(3))
def test_reassigning_with_kept_distances(seed):
    draw = np.random.default_rng(seed)
    part, book = draw.integers(-4, 5, (500, 2)).astype(float), draw.integers(-4, 5, (30, 2))
    entry, distance = np.full(500, -1), np.zeros(500, np.int64)
    moved = np.ones(30, bool)
    for _ in range(6):
        vector_codes.reassign(part, entry, distance, book, moved)
        far = ((part[:, None] - book) ** 2).sum(axis=2)
        assert entry.tolist() == far.argmin(axis=1).tolist() and distance.tolist() == far.min(axis=1).tolist()
        moved = draw.random(30) < 0.3
        new = book + moved[:, None] * draw.integers(-1, 2, book.shape)
        moved, book = (new != book).any(axis=1), new


def test_text_statistics():
    texts = pa.array(["Aé a.\n", None, "", "#1 a a"])
    found = dict(zip(text_classifier.STATISTICS, text_classifier.text_statistics(texts).T, strict=True))
    assert found["n_words"].tolist() == pytest.approx([math.log(3), 0, 0, math.log(4)])
    assert found["upper"].tolist() == pytest.approx([1 / 7, 0, 0, 0])
    assert found["beyond_ascii"].tolist() == pytest.approx([2 / 7, 0, 0, 0])
    assert found["distinct_share"].tolist() == pytest.approx([1, 0, 0, 2 / 3])
    assert found["commonest_share"].tolist() == pytest.approx([1 / 2, 0, 0, 2 / 3])


def test_classifier_on_held_out_texts(spark):
    draw = np.random.default_rng(11)
    words = np.array(["rate", "of", "claims", "and", "the", "year"])

    def text(good: bool) -> str:
        found = [w + ("" if good or draw.random() < 0.4 else "##") for w in draw.choice(words, draw.integers(5, 60))]
        return " ".join(found)

    rows = [(k, text(k % 3 > 0), int(k % 3 > 0)) for k in range(900)] + [(900, None, 1), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    trees = text_classifier.fit_classifier(docs, docs.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = docs.select("*", text_classifier.quality_score(trees)("text").alias("found")).collect()
    right = [(r.found >= 0.5) == (r.quality == 1) for r in scored if r.doc_id % 2 and r.doc_id < 900]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r.found <= 1 for r in scored) and scored[-1].found == scored[-2].found


def test_classifier_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    trees = text_classifier.fit_classifier(none, none)
    assert trees.scores(text_classifier.text_statistics(pa.array(["a", None]))).tolist() == [0.5, 0.5]
