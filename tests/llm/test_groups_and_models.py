"""Near copies, neighbours, shards, language model, domain mix and archive records, on made-up rows."""

from __future__ import annotations

import gzip
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from finmart.llm import components, language_model, mixing, near_duplicates, neighbours, shards, warc


def test_components(spark):
    chain = [(k, k + 1) for k in range(10, 60)] + [(1, 2), (2, 1), (5, 5), (3, 2), (7, 3)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long"))
    want = dict.fromkeys(range(10, 61), 10) | dict.fromkeys((1, 2, 3, 7), 1)
    assert {r.node: r.component for r in found.collect()} == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()


def test_near_duplicates_match_comparing_all_pairs(spark):
    rnd = random.Random(4)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "Two  WORDS"), (4, "two"), (5, " \n")]
    for group in range(6):  # copies drift away from each other, so some are joined only through others
        words = [f"w{rnd.randrange(3000)}" for _ in range(120)]
        for _ in range(25):
            words = list(words)
            words[rnd.randrange(len(words))] = f"n{rnd.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    rows += [rows[10], (None, rows[10][1])]
    sets = {i: plain_sets(t) for i, t in rows if i is not None}
    first = {i: i for i in sets}
    for i in sorted(sets):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = {k: new if v == old else v for k, v in first.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("x"))
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), first[r.doc_id])
            assert r.kept == (r.doc_id == r.component_id)


def test_comparisons_stop_early_only_for_unlikely_links():
    assert all(near_duplicates.needed_matches(n) < 0.85 * n for n in (28, 84, 168))
    assert near_duplicates.needed_matches(168, miss=1e-9) < near_duplicates.needed_matches(168, miss=1e-2)


def _exact(rows, queries, k):
    return {
        q: sorted((math.dist(rows[q], x), i) for i, x in rows.items() if i != q)[:k]
        for q in queries
    }


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    good = {i: rng.normal(size=12).tolist() for i in range(600)}
    good |= {i: good[7] for i in range(600, 640)}  # ties
    odd = [(900, None), (901, [0.0] * 12), (902, [math.nan] * 12), (903, [None] * 12), (904, [1.0]), (None, good[1])]
    rows = spark.createDataFrame([*good.items(), *odd, (7, good[7])], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 7 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    want = _exact(good, [i for i in good if i % 7 == 0], 10)
    assert found.keys() == want.keys()
    assert found[7] == want[7]
    hits = sum(len({i for _, i in found[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)


def test_neighbours_with_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 5000.0]), (2, [-900.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [2, 1]
    assert neighbours.nearest_neighbours(rows.where("false"), rows).count() == 0


def test_probes_come_in_order_of_their_cost():
    inside = np.array([0.1, 0.45, 0.8])
    cost = [sum((x if s < 0 else 1 - x) ** 2 for x, s in zip(inside, step, strict=True) if s) for step in neighbours.probe_order(inside, 27)]
    assert len(cost) == 27 and cost == sorted(cost)


def test_shards(spark, tmp_dir):
    rows = [(i, "x" * (i % 977)) for i in range(5000)] + [(None, None), (3, "xxx")]
    records = shards.slotted(spark.createDataFrame(rows, "doc_id long, text string"), slots=256)
    first = shards.write_slot_map(records, tmp_dir, 1, 8)
    placed = shards.assign_shards(records, first).collect()
    size, slots = Counter(), defaultdict(list)
    for r in placed:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = shards.write_slot_map(records, tmp_dir, 2, 9, current=first)
    moved = first.alias("a").join(grown.alias("b"), "virtual_slot").where("a.shard <> b.shard")
    assert 0 < moved.count() < 60  # about a ninth of the slots
    by = [r.b for r in grown.groupBy("shard").agg(F.sum("slot_bytes").alias("b")).collect()]
    assert len(by) == 9 and max(by) < 1.1 * min(by)


@pytest.fixture(scope="module")
def scored(spark):
    rnd = random.Random(2)
    following = {w: rnd.sample(range(60), 2) for w in range(60)}  # each word has two that may follow
    rows = []
    for i in range(1500):
        w, text = rnd.randrange(60), []
        for _ in range(40):
            text.append(f"w{w}")
            w = rnd.choice(following[w])
        rows.append((i, " ".join(text)))
    rows += [(2000, None), (2001, ""), (2002, "Never seen"), (2003, "W1 w1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return dict(rows), language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()


def test_unigram_scores(scored):
    rows, found = scored
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows.items()}
    count = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    n, v = sum(count.values()), len(count)
    assert len(found) == len(rows)
    for r in found:
        want = sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(want)
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), n)
        assert r.n_known == sum(count[w] > 0 for w in tokens[r.doc_id])


def test_model_predicts_held_out_texts_better_than_counts(scored):
    held = [r for r in scored[1] if r.held_out and r.doc_id < 1500]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.1  # log10 for each token


def test_probabilities_add_up_to_one():
    share = np.array([0.5, 0.3, 0.2])
    model = language_model.Model.start(share)
    lex = language_model.Lexicon(np.arange(2), np.array([3, 2]), np.array([1, 2]), 10, 2)
    grams = np.array([(3, 1, w) for w in range(3)])
    assert (10 ** language_model._Scorer(model, lex).log10(grams)).sum() == pytest.approx(1, abs=1e-5)


def test_domain_mix(spark):
    rnd = random.Random(5)
    marks = {"good": "calm", "poor": "spam", "toxic": "rude"}
    rows = []
    for i in range(900):
        domain = rnd.choices(list(marks), [6, 3, 1])[0]
        words = [marks[domain] + str(rnd.randrange(3)) for _ in range(4)] + [f"w{rnd.randrange(200)}" for _ in range(rnd.randrange(80))]
        rows.append((i, " ".join(words), domain))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string").withColumn("rate", F.lit("own"))
    classifier = mixing.fit_classifier(docs.where("doc_id % 2 = 0"))
    scored = mixing.score_domains(docs, classifier).select("row.doc_id", "row.domain", "*")
    best = F.expr("case greatest(p_good, p_poor, p_toxic) when p_good then 'good' when p_poor then 'poor' else 'toxic' end")
    held = scored.where("doc_id % 2 = 1 and domain is not null").select((best == F.col("domain")).cast("int").alias("right"))
    assert held.agg(F.avg("right")).first()[0] > 0.95
    tokens = sum(mixing.domain_totals(scored, classifier.domains).values())
    targets = {"good": 0.5 * tokens, "poor": 0.5 * tokens, "toxic": 0.0}
    rated = mixing.fit_rates(scored, targets)
    totals = mixing.domain_totals(rated, classifier.domains, F.col("rate"))
    assert all(abs(totals[d] - targets[d]) < 0.01 * tokens for d in targets)
    assert rated.where("rate < 0").count() == 0 and rated.count() == len(rows)


def test_rates_come_near_to_targets_out_of_reach(spark, caplog):
    rnd = random.Random(6)
    rows = [(100, 1 - p, p) for p in (rnd.choice([0.9, 0.01]) * rnd.random() + 1e-4 for _ in range(2000))]
    scored = spark.createDataFrame(rows, "n_tokens long, p_good double, p_toxic double")
    n, p, want = 100, np.array([r[1:] for r in rows]), np.array([200_000.0, 0.0])
    plain, held = np.ones(len(rows)), n * p.sum(axis=0)
    for _ in range(2000):  # plain projected gradient steps
        plain = np.maximum(0, plain - p @ ((n * plain @ p - want) / held))
    rated = mixing.fit_rates(scored, dict(zip(["good", "toxic"], want.tolist(), strict=True)))
    totals = mixing.domain_totals(rated, ["good", "toxic"], F.col("rate"))
    assert totals["toxic"] <= n * plain @ p[:, 1] and totals["good"] == pytest.approx(200_000, rel=0.001)
    mixing.fit_rates(scored.where("p_toxic > 0.5"), {"good": 0.0, "toxic": 200_000.0})
    assert "targets" in caplog.text


def test_no_other_rates_are_nearer_to_the_targets():
    tokens = np.random.default_rng(8).gamma(0.3, 50, (400, 3)) + 1e-3
    held, size = tokens.sum(axis=0), tokens.sum(axis=1)
    for wanted in (held * [2, 0.1, 0], held * [0, 3, 1], held):
        rate = mixing._nearest_rates(tokens, wanted)
        slope = tokens @ ((rate @ tokens - wanted) / held) / size + mixing.NEAR_ONE * (rate - 1)
        assert (rate >= 0).all() and np.abs(slope[rate > 0]).max() < 1e-7 and slope.min() > -1e-7


def test_archive_records(spark, tmp_dir):
    page = "<html><title>T &amp; t</title><script>var x = '</p>';</script><p>One<br>two <a href='/x?a=1&amp;b=2'>link</a></p><!-- no -->"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Own: é\r\n\r\n{page}é".encode("latin-1")
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("<urn:a>", "http://a/", "2024-01-01T00:00:00Z", block), ("<urn:b>", None, None, image), (None, "x", "y", block), ("<urn:c>", "x", "y", None)]
    made = warc.derived_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    found = {(r.refers_to, r.record_type): r for r in made.collect()}
    assert set(found) == {("<urn:a>", "conversion"), ("<urn:a>", "metadata"), ("<urn:b>", "metadata")}
    text, about = found["<urn:a>", "conversion"], found["<urn:a>", "metadata"]
    assert text.block == "T & t\nOne\ntwo link\né"
    assert text.block_digest == warc.digest(text.block.encode())
    for line in (f"conversion: {text.record_id}", f"source-block-digest: {warc.digest(block)}", "source-header-x-own: é", "outlink: /x?a=1&b=2"):
        assert line in about.block.split("\r\n")
    warc.write_records(made.coalesce(1), f"{tmp_dir}/out")
    (file,) = spark.read.format("binaryFile").load(f"{tmp_dir}/out/*.gz").collect()
    data, lengths = gzip.decompress(file.content), []
    while data:  # each record tells its own length
        head, _, rest = data.partition(b"\r\n\r\n")
        n = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[n : n + 4] == b"\r\n\r\n"
        lengths.append(n)
        data = rest[n + 4 :]
    assert len(lengths) == 3


def test_domains_of_long_texts_are_predicted_in_small_slices(spark, monkeypatch):
    # Made-up texts of 1.2 MB each: a worker must not look up the words of all of them at once.
    texts = pa.array([f"{word} " * 200_000 for word in ("alpha", "gamma", "delta", "sigma")])
    classifier = mixing.Classifier(["a", "b"], np.arange(2.0 * mixing.FEATURES).reshape(-1, 2) % 7, np.zeros(2))
    whole, n_words = classifier.probabilities(texts)
    sizes, features = [], mixing._features
    monkeypatch.setattr(mixing, "_features", lambda part: sizes.append(sum(len(t) for t in part.to_pylist())) or features(part))
    found = mixing.predict_domains(classifier).func(texts)
    assert found.field("n_tokens").to_pylist() == n_words.tolist() == [200_000] * 4
    assert found.field("p_a").to_pylist() == pytest.approx(whole[:, 0].tolist())
    assert max(sizes) <= 2_000_000 and sum(sizes) == 4_800_000
