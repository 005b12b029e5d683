"""Log-bilinear language model, trained with noise-contrastive estimation, and a unigram baseline.

The model predicts a word from the two words before it.  It tells the most
frequent words of the corpus apart and treats all others as one word, whose
probability is divided among them by their counts.  Every partition trains on
all its texts, starting from common parameters, and the results are averaged;
this repeats for a few rounds.  Scores use exactly normalised probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.words import CodedWords, coded_words, text_slices
from finmart.sources.workspace import materialize

#: Words that make up at least this share of all tokens are sent to all executors: at most its inverse.
FREQUENT_SHARE = 1 / 500_000
#: Words that the model tells apart, the end of a text included; number 0 stands for all others.
MODEL_WORDS = 1023
WIDTH = 16
ROUNDS = 2
NOISE_WORDS = 256
NOISE_PER_TOKEN = 16
MINIBATCH = 8192
STEP = 0.1
#: A batch with fewer minibatches than this is gone through several times.
LEAST_STEPS = 20

#: No word is empty, so its hash is free for the end of a text.
END = int(np.array([xxhash.xxh3_64_intdigest("")], np.uint64).view(np.int64)[0])


class Model(NamedTuple):
    """Vectors of context and predicted words, one matrix per context place, and biases."""

    context: np.ndarray  # one row more than words, for the time before the first word
    places: np.ndarray
    words: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, share: np.ndarray, width: int = WIDTH, seed: int = 3) -> Model:
        random = np.random.default_rng(seed)
        n = len(share)
        places = np.stack([np.eye(width), 0.5 * np.eye(width)])
        values = random.normal(0, 0.1, (n + 1, width)), places, random.normal(0, 0.1, (n, width)), np.log(share)
        return cls(*(x.astype(np.float32) for x in values))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self])

    def filled(self, flat: np.ndarray) -> Model:
        ends = np.cumsum([x.size for x in self])
        return Model(*(p.reshape(x.shape).astype(np.float32) for p, x in zip(np.split(flat, ends[:-1]), self, strict=True)))

    def predict(self, before: np.ndarray, previous: np.ndarray) -> np.ndarray:
        return self.context[previous] @ self.places[0] + self.context[before] @ self.places[1]

    def log_totals(self, before: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Logarithm of what the exponentials of all words add up to, for each context."""
        scores = self.predict(before, previous) @ self.words.T + self.bias
        top = scores.max(axis=1, keepdims=True)
        return top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))


def _add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    order = np.argsort(rows, kind="stable")
    at = rows[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    target[at[first]] += np.add.reduceat(values[order], first, axis=0)


def train(model: Model, grams: np.ndarray, counts: np.ndarray, share: np.ndarray, seed: int = 0) -> Model:
    """One pass of noise-contrastive estimation over (before, previous, word) rows and how often each occurs.

    For each row the model learns to tell its word from words drawn by their
    overall share; a minibatch shares its noise words.  Steps are scaled for
    each parameter by its past gradients.
    """
    random = np.random.default_rng(seed)
    context, places, words, bias = (x.copy() for x in model)
    squares = [np.full_like(x, 1e-8) for x in model]
    log_noise = np.log(NOISE_PER_TOKEN * share).astype(np.float32)
    counts = counts.astype(np.float32)
    passes = max(1, LEAST_STEPS * MINIBATCH // max(len(grams), MINIBATCH))
    order = np.concatenate([random.permutation(len(grams)) for _ in range(passes)])
    for at in range(0, len(order), MINIBATCH):
        chosen = order[at : at + MINIBATCH]
        (before, previous, word), weight = grams[chosen].T, counts[chosen] / counts[chosen].sum()
        noise = random.choice(len(share), NOISE_WORDS, p=share)
        a, b = context[previous], context[before]
        predicted = a @ places[0] + b @ places[1]
        true = weight / (1 + np.exp((predicted * words[word]).sum(axis=1) + bias[word] - log_noise[word]))
        odds = predicted @ words[noise].T + bias[noise] - log_noise[noise]
        false = -weight[:, None] * (NOISE_PER_TOKEN / NOISE_WORDS) / (1 + np.exp(-odds))
        back = true[:, None] * words[word] + false @ words[noise]
        slopes = [np.zeros_like(x) for x in (context, places, words, bias)]
        _add_rows(slopes[0], np.concatenate([previous, before]), np.concatenate([back @ places[0].T, back @ places[1].T]))
        slopes[1][:] = a.T @ back, b.T @ back
        _add_rows(slopes[2], np.concatenate([word, noise]), np.concatenate([true[:, None] * predicted, false.T @ predicted]))
        _add_rows(slopes[3], np.concatenate([word, noise]), np.concatenate([true, false.sum(axis=0)]))
        for x, g, s in zip((context, places, words, bias), slopes, squares, strict=True):
            s += g * g
            x += STEP * g / np.sqrt(s)
    return Model(context, places, words, bias)


class Lexicon(NamedTuple):
    """Counts of the frequent words, by sorted hash, and the numbers of the model's words (0: any other)."""

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    tokens: int
    distinct: int

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash where it would stand, and whether it does."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def shares(self) -> np.ndarray:
        """Share of each model word in all tokens."""
        count = np.bincount(self.numbers, self.counts, self.numbers.max() + 1)
        count[0] = self.tokens - count[1:].sum()
        return (count + 1) / (count + 1).sum()


def _contexts(words: CodedWords, numbers: np.ndarray, end: int, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """(before, previous, word) of every token, the ends included, and where each text begins."""
    texts = len(words.start) - 1
    start = words.start + np.arange(texts + 1)
    tokens = np.full(start[-1], end, np.int64)
    inner = np.ones(start[-1], bool)
    inner[start[1:] - 1] = False
    tokens[inner] = numbers[words.code]
    previous = np.concatenate([[outside], tokens[:-1]])
    previous[start[:-1]] = outside
    before = np.concatenate([[outside], previous[:-1]])
    before[start[:-1]] = outside
    return np.stack([before, previous, tokens], axis=1), start


def count_words(texts: DataFrame) -> DataFrame:
    """(hash, n) of every distinct token of the column ``text``; each text has one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = coded_words(batch.column(0))
            n = np.bincount(words.code, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words.hashes(), END)), pa.array(np.append(n, len(batch)).astype(np.int64))], ["hash", "n"]
            )

    return texts.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 0")


def lexicon(counts: DataFrame, model_words: int = MODEL_WORDS) -> Lexicon:
    """The frequent words; there are at most 1 / ``FREQUENT_SHARE`` of them."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    rows = counts.where((F.col("n") >= total.n * FREQUENT_SHARE) | (F.col("hash") == END)).toArrow()
    hashes, n = (rows.column(c).to_numpy() for c in ("hash", "n"))
    if not len(hashes):
        hashes, n = np.array([END]), np.array([0])
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    top = np.lexsort((hashes, -n, hashes != END))[:model_words]
    numbers = np.zeros(len(hashes), np.int64)
    numbers[top] = np.arange(1, len(top) + 1)
    return Lexicon(hashes, n, numbers, total.n, total.v)


def fit(texts: DataFrame, lex: Lexicon, rounds: int = ROUNDS) -> Model:
    """Train on every text of the column ``text``; partitions count by their tokens."""
    share = lex.shares()
    model, context = Model.start(share), texts.sparkSession.sparkContext
    for number in range(rounds):
        sent = context.broadcast((model, lex))

        def learn(batches: Iterator[pa.RecordBatch], sent=sent, number=number) -> Iterator[pa.RecordBatch]:
            own, lex = sent.value
            tokens = 0
            for k, batch in enumerate(_slices(batches)):
                words = coded_words(batch.column(0))
                at, known = lex.places(words.hashes())
                size = len(own.context)
                grams, _ = _contexts(words, np.where(known, lex.numbers[at], 0), 1, size - 1)
                codes, counts = np.unique(grams @ np.array([size * size, size, 1]), return_counts=True)
                grams = np.stack([codes // size**2, codes // size % size, codes % size], axis=1)
                own = train(own, grams, counts, share, seed=1000 * number + k) if len(grams) else own
                tokens += int(counts.sum())
            if tokens:
                flat = own.flat().astype(float) * tokens
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat) + 1), "value": np.append(flat, tokens)})

        sums = texts.select("text").mapInArrow(learn, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
        flat = sums.orderBy("place").toArrow().column("value").to_numpy()
        if not len(flat):
            break
        model = model.filled(flat[:-1] / flat[-1])
    return model


class _Scorer:
    """Scores texts by a model, keeping the total of every context met so far."""

    def __init__(self, model: Model, lex: Lexicon):
        self.model, self.lex = model, lex
        size = len(model.context)
        self.totals = np.full(size * size, np.nan, np.float32)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        size = len(self.model.context)
        code = grams[:, 0] * size + grams[:, 1]
        new = np.unique(code[np.isnan(self.totals[code])])
        for at in range(0, len(new), 4096):
            some = new[at : at + 4096]
            self.totals[some] = self.model.log_totals(some // size, some % size)
        out = np.empty(len(grams))
        for at in range(0, len(grams), 65_536):
            before, previous, word = grams[at : at + 65_536].T
            raw = (self.model.predict(before, previous) * self.model.words[word]).sum(axis=1) + self.model.bias[word]
            out[at : at + 65_536] = raw - self.totals[code[at : at + 65_536]]
        return out / np.log(10)

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Sums over each text, and its words whose counts aren't known here."""
        lex, words = self.lex, coded_words(batch.column("text"))
        hashes = words.hashes()
        at, known = lex.places(hashes)
        grams, start = _contexts(words, np.where(known, lex.numbers[at], 0), 1, len(self.model.context) - 1)
        end = np.log10(lex.counts[lex.places(np.array([END]))[0]] + 1)[0]
        count = np.where(known, lex.counts[at], 0)
        sums = [
            np.add.reduceat(self.log10(grams), start[:-1]),
            _per_text(np.log10(count + 1.0)[words.code], words.start) + end,
            _per_text(np.where(known & (lex.numbers[at] == 0), np.log10(count + 1.0), 0)[words.code], words.start),
            np.add.reduceat((grams[:, 2] == 0).astype(np.int64), start[:-1]),
            _per_text(known[words.code].astype(np.int64), words.start),
        ]
        text = np.repeat(np.arange(len(batch)), np.diff(words.start))
        rare = ~known[words.code]
        pairs, n = np.unique(text[rare] * max(1, len(hashes)) + words.code[rare], return_counts=True)
        item = pa.StructArray.from_arrays([pa.array(hashes[pairs % max(1, len(hashes))]), pa.array(n)], ["hash", "n"])
        ends = np.searchsorted(pairs, np.arange(len(batch) + 1) * max(1, len(hashes)))
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "held_out")), pa.array(np.diff(start)), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), item)],
            ["doc_id", "held_out", "n_tokens", "model", "base", "others", "n_others", "n_frequent", "rare"],
        )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from text_slices(batch, batch.column("text"))


def _per_text(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[start[1:]] - total[start[:-1]]


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Learns from the rows that aren't held out.  Both scores are log10
    probabilities of the whole text and its end: ``base_score`` by counts
    plus one, ``score`` by the model.  Missing and empty texts consist of
    their end.  Words that are rare are looked up by a join.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    learned = rows.where("not held_out")
    counts = materialize(count_words(learned), "word-counts")
    lex = lexicon(counts)
    sent = rows.sparkSession.sparkContext.broadcast((fit(learned, lex), lex))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(*sent.value)
        for batch in _slices(batches):
            yield scorer.score(batch)

    schema = (
        "held_out boolean, n_tokens bigint, model double, base double, others double, n_others bigint,"
        " n_frequent bigint, rare array<struct<hash:bigint,n:bigint>>"
    )
    scored = materialize(rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}").withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    found = (
        scored.select("row", F.inline("rare"))
        .join(counts.withColumnRenamed("n", "count"), "hash")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare_log"), F.sum("n").alias("n_rare"))
    )
    inside = int(lex.counts[lex.numbers > 0].sum()), int((lex.numbers > 0).sum())
    per_other = float(np.log10(lex.tokens - inside[0] + max(0, lex.distinct - inside[1]) + 1))
    rare_log, n_rare = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    end_known = 1 if lex.tokens else 0
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + n_rare + end_known).alias("n_known"),
        F.lit(lex.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * float(np.log10(lex.tokens + lex.distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("others") + rare_log - F.col("n_others") * per_other).alias("score"),
    )
