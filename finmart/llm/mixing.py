"""Mix documents so that the expected tokens of each domain meet a target.

A classifier fitted on labelled documents gives each document a probability of
belonging to each domain.  Projected gradient steps then find a rate of at
least 0 for every document, with the least squared misses of the domain totals.
Only sums over cells of like probabilities pass through the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.words import coded_words, release_memory, text_slices
from finmart.sources.workspace import materialize

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 10_000
#: Distinct words are hashed into so many features.
FEATURES = 2**16
#: Features of fewer sampled documents than this tell nothing.
LEAST_DOCS = 10
PASSES, STEP, MOMENTUM, SHRINK = 60, 0.2, 0.9, 1e-3
#: What the squared distance of all rates from 1 weighs against the squared misses of the targets.
NEAR_ONE = 1e-5
#: Steps end when they change no rate by more than this.
LEVEL = 1e-9
#: Bytes of text whose words are looked up at once, which bounds a worker's memory.
SLICE = 2_000_000
#: Steps of probability that rates tell apart: three domains have some 5,000 cells at most.
CELLS = 100

log = logging.getLogger(__name__)


class Classifier(NamedTuple):
    domains: list[str]
    weights: np.ndarray  # features x domains
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each domain, and the number of words, of each text."""
        feature, start, n_words = _features(texts)
        total = np.concatenate([np.zeros((1, len(self.domains))), np.cumsum(self.weights[feature], axis=0)])
        return _softmax(total[start[1:]] - total[start[:-1]] + self.bias), n_words


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return raised / raised.sum(axis=1, keepdims=True)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct features of each text, one text after the other, and where each begins."""
    words = coded_words(texts)
    n_words = np.diff(words.start)
    of_word = words.hashes() % FEATURES
    pairs = np.unique(np.repeat(np.arange(len(texts)), n_words) * FEATURES + of_word[words.code])
    return pairs % FEATURES, np.searchsorted(pairs, np.arange(len(texts) + 1) * FEATURES), n_words


def fit_classifier(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Logistic regression over the words that a text holds, from the columns ``text`` and ``domain``.

    Fitted on ``sample_rows`` rows at most, chosen by hash.  Words count by how
    much more or less often one domain uses them than the others, so that the
    many rare words don't drown the telling ones.  Rows without a text or
    domain don't count.  A domain without rows can't be predicted; without
    any rows there are no domains.
    """

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        parts = [_features(part) for part in text_slices(texts, texts, SLICE)]
        found = [pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(feature, pa.int32())) for feature, start, _ in parts]
        release_memory()
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    rows = labelled.select("text", "domain").dropna().orderBy(F.xxhash64("text"), "domain").limit(sample_rows)
    found = rows.select(features("text").alias("feature"), "domain").toArrow()
    names = found.column("domain").to_pylist()
    domains = sorted(set(names))
    if not domains:
        return Classifier([], np.zeros((FEATURES, 0)), np.zeros(0))
    lists = found.column("feature").combine_chunks()
    feature = lists.flatten().to_numpy()
    text = np.repeat(np.arange(len(names)), np.diff(lists.offsets.to_numpy()))
    true = np.eye(len(domains))[[domains.index(n) for n in names]]
    size, prior = true.sum(axis=0), LEAST_DOCS
    held = np.stack([np.bincount(feature, t[text], FEATURES) for t in true.T], axis=1)
    usual = prior * held.sum(axis=1, keepdims=True) / len(names) + 1e-9
    inside = (held + usual) / (size + prior)
    outside = (held.sum(axis=1, keepdims=True) - held + usual) / (len(names) - size + prior)
    telling = np.abs(np.log(inside / outside)) * (held.sum(axis=1, keepdims=True) >= LEAST_DOCS)
    weights, speed, bias = np.zeros_like(held), np.zeros_like(held), np.log(size / len(names))
    for _ in range(PASSES):
        scores = np.stack([np.bincount(text, w[feature], len(names)) for w in (weights * telling).T], axis=1)
        off = (true - _softmax(scores + bias)) / len(names)
        slope = np.stack([np.bincount(feature, o[text], FEATURES) for o in off.T], axis=1)
        speed = MOMENTUM * speed + slope * telling - SHRINK * weights
        weights += STEP * speed
        bias += off.sum(axis=0)
    weights *= telling
    return Classifier(domains, weights, bias)


def domain_columns(domains: Iterable[str]) -> list[str]:
    return [f"p_{d}" for d in domains]


def predict_domains(classifier: Classifier) -> Callable[[Column | str], Column]:
    """Column function from a text to ``n_tokens`` (words) and a probability ``p_<domain>`` for each domain.

    Missing and empty texts get the probabilities of a text without words.
    """
    names = ["n_tokens", *domain_columns(classifier.domains)]

    @F.arrow_udf(", ".join(["n_tokens bigint", *(f"{n} double" for n in names[1:])]))
    def predict(texts: pa.Array) -> pa.Array:
        parts = [classifier.probabilities(part) for part in text_slices(texts, texts, SLICE)]
        release_memory()
        p, n_words = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty((0, len(names) - 1)), np.empty(0, int))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), *(pa.array(np.ascontiguousarray(c)) for c in p.T)], names)

    return predict


def domain_totals(scored: DataFrame, domains: list[str], rate: Column | float = 1.0) -> dict[str, float]:
    """Expected tokens of each domain when every document is taken ``rate`` times."""
    if not domains:
        return {}
    weight = F.col("n_tokens") * (rate if isinstance(rate, Column) else F.lit(rate))
    sums = [F.coalesce(F.sum(weight * F.col(p)), F.lit(0.0)) for p in domain_columns(domains)]
    return dict(zip(domains, scored.agg(*sums).first(), strict=True))


def _nearest_rates(tokens: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rates of at least 0 for cells with ``tokens`` (cells x domains), by projected gradient steps.

    The steps are accelerated, start anew when they overshoot, and end when the projected gradient vanishes.
    """
    held, size = tokens.sum(axis=0), tokens.sum(axis=1)
    member = tokens / size[:, None]
    rate = ahead = np.ones(len(size))
    pace = 1.0
    while True:
        slope = member @ ((ahead @ tokens - wanted) / held) + NEAR_ONE * (ahead - 1)
        new = np.maximum(0, ahead - slope / (1 + NEAR_ONE))
        if np.abs(new - ahead).max() < LEVEL:
            return new
        if (size * (ahead - new)) @ (new - rate) > 0:
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        rate, ahead, pace = new, new + (pace - 1) / faster * (new - rate), faster


def fit_rates(scored: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Add ``rate``, at which the expected tokens of each domain meet ``targets``.

    ``scored`` holds ``n_tokens`` and the domain probabilities.  The rates are
    those of at least 0 with the least squared misses of the targets (each
    divided by the domain's tokens) plus ``NEAR_ONE`` times their squared
    distance from 1, weighted by tokens.  So they stay near 1 where targets
    leave a choice, and come near to targets that no rates can reach.
    Documents whose probabilities agree to within 1 / ``CELLS`` share a rate.  One
    pass adds up the tokens of these cells, so the totals are exact however
    large a cell is.  The totals reached are logged, as a warning if a target is
    missed by over a thousandth of all tokens.
    """
    held = domain_totals(scored, list(targets))
    domains = [d for d in targets if held[d]]
    if not domains:
        return scored.withColumn("rate", F.lit(1.0))
    names = domain_columns(domains)
    cell = F.array(*[F.round(F.col(p) * CELLS).cast("int") for p in names])
    sums = [F.sum(F.col("n_tokens") * F.col(p)).alias(p) for p in names]
    found = scored.groupBy(cell.alias("cell")).agg(*sums).where(" + ".join(f"`{p}`" for p in names) + " > 0").orderBy("cell").toPandas()
    tokens, wanted = found[names].to_numpy(float), np.array([targets[d] for d in domains])
    rates = _nearest_rates(tokens, wanted)
    reached = rates @ tokens
    missed = max(abs(reached - wanted)) > 0.001 * tokens.sum() or any(targets[d] for d in targets if not held[d])
    log.log(logging.WARNING if missed else logging.INFO, "tokens by domain: %s; targets: %s", dict(zip(domains, reached.tolist(), strict=True)), targets)
    rows = [(c.tolist() if isinstance(c, np.ndarray) else list(c), r) for c, r in zip(found["cell"], rates.tolist(), strict=True)]
    by_cell = scored.sparkSession.createDataFrame(rows, "_cell array<int>, _rate double")
    kept = [F.col(f"`{c}`") for c in scored.columns if c != "rate"]
    # as many rows as there are cells; documents without tokens have none and keep a rate of 1
    return scored.join(F.broadcast(by_cell), cell == F.col("_cell"), "left").select(*kept, F.coalesce("_rate", F.lit(1.0)).alias("rate"))


def copies(rate: Column, *key: str) -> Column:
    """Whole copies of a document: the rate, rounded up with the probability of its fraction, by a hash of ``key``."""
    return F.floor(rate + F.pmod(F.xxhash64(*key), F.lit(1_000_000)) / 1_000_000).cast("int")


def label_domains(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, domain) of documents whose labels say ``toxic``, ``poor`` or ``good``.

    ``sample_rows`` labels at most are chosen, by a hash of their ids, before
    any text is read: they are few enough to broadcast, so no text is shuffled.
    """
    domain = F.expr("case when toxic = 1 then 'toxic' when quality = 0 then 'poor' when quality = 1 then 'good' end")
    known = labels.select("doc_id", domain.alias("domain")).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain")


def score_domains(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """All rows and columns of ``docs``, with the predictions beside them, written once."""
    named = docs.select(F.struct("*").alias("row"), predict_domains(classifier)("text").alias("found"))
    return materialize(named.select("row", "found.*"), "domains")
