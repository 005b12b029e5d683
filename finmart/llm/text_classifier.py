"""Rate the quality of texts by gradient-boosted trees over statistics of each document.

The trees are complete and of one depth, fitted on histograms of binned
statistics, and stored as arrays.  All texts of a batch walk down all trees
together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.words import coded_words, text_slices

#: Labelled documents that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
STEP = 0.15
#: Keeps leaves with few documents near 0.
PRIOR = 2.0

#: Kinds of bytes whose shares are told apart.
BYTE_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r",
    "line_end": b"\n",
    "stop": b".,;:",
    "call": b"!?",
    "symbol": b"#*$%&|<>",
    "other_sign": b"\"'()+-/=@[\\]^_`{}~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = ["size", "n_words", "word_length", "distinct_share", "longest_word", "commonest_share", *BYTE_KINDS]

_KIND = np.full(256, len(BYTE_KINDS), np.uint8)
for _k, _members in enumerate(BYTE_KINDS.values()):
    _KIND[list(_members)] = _k


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; missing texts count as empty, which have zeros only."""
    rows, kinds = len(texts), len(BYTE_KINDS) + 1
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(b"".join(filter(None, texts.cast(pa.binary()).to_pylist())), np.uint8)
    ends = np.cumsum(size)
    of_kind = np.stack([np.bincount(_KIND[raw[e - n : e]], minlength=kinds) for e, n in zip(ends, size, strict=True)]) if rows else np.zeros((0, kinds))

    words = coded_words(texts)
    n_words = np.diff(words.start)
    length = np.fromiter(map(len, words.distinct), np.int64, len(words.distinct))
    distinct, longest, commonest, letters = np.zeros((4, rows))
    for k in np.flatnonzero(n_words):
        code = words.code[words.start[k] : words.start[k + 1]]
        used, times = np.unique(code, return_counts=True)
        distinct[k], longest[k], commonest[k], letters[k] = len(used), length[used].max(), times.max(), length[used] @ times
    some, full = np.maximum(n_words, 1), np.maximum(size, 1)
    return np.column_stack(
        [np.log1p(size), np.log1p(n_words), letters / some, distinct / some, np.log1p(longest), commonest / some, of_kind[:, :-1] / full[:, None]]
    )


class Trees(NamedTuple):
    """Node ``k`` of a tree goes on to ``2k + 1`` or, if its statistic exceeds the limit, ``2k + 2``."""

    statistic: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.leaf))
        at = np.zeros((len(values), len(tree)), np.int64)
        row = np.arange(len(values))[:, None]
        for _ in range(DEPTH):
            at = 2 * at + 1 + (values[row, self.statistic[tree, at]] > self.limit[tree, at])
        return _probability(self.start + self.leaf[tree, at - (2**DEPTH - 1)].sum(axis=1))


def _probability(raised: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-raised))


def fit_trees(values: np.ndarray, label: np.ndarray) -> Trees:
    """Boosted trees for labels 0 and 1, each fitted to what the ones before it leave unexplained.

    Without rows all scores are 0.5.
    """
    rows, width = values.shape
    inner = 2**DEPTH - 1
    found = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), np.log((label.sum() + 1) / (rows - label.sum() + 1)))
    if not rows:
        return found
    limits = np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(limit, v) for limit, v in zip(limits, values.T, strict=True)], axis=1)
    offset = np.arange(width) * BINS
    raised = np.full(rows, found.start)
    for statistic, limit, leaf in zip(found.statistic, found.limit, found.leaf, strict=True):
        p = _probability(raised)
        slope, bend = label - p, p * (1 - p)
        at = np.zeros(rows, np.int64)
        for level in range(DEPTH):
            nodes, first = 2**level, 2**level - 1
            place = ((at - first)[:, None] * width * BINS + offset + binned).reshape(-1)
            below = [
                np.bincount(place, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2) for x in (slope, bend)
            ]
            above = [x[:, :, -1:] - x for x in below]
            gain = sum(g * g / (h + PRIOR) for g, h in (below, above))[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            chosen, cut = best // (BINS - 1), best % (BINS - 1)
            statistic[first : first + nodes], limit[first : first + nodes] = chosen, limits[chosen, cut]
            at = 2 * at + 1 + (binned[np.arange(rows), chosen[at - first]] > cut[at - first])
        end = at - inner
        leaf[:] = STEP * np.bincount(end, slope, inner + 1) / (np.bincount(end, bend, inner + 1) + PRIOR)
        raised += leaf[end]
    return found


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Learn ``label`` (0 or 1) of the documents that ``labels`` names by ``doc_id``.

    ``sample_rows`` labels at most are chosen by a hash of their ids, before
    any text is read, so they are few enough to broadcast.  Other label
    values, and labels without a document, don't count.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("label IN (0, 1) AND doc_id IS NOT NULL")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(STATISTICS))), *(text_statistics(part) for part in text_slices(texts, texts))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32()), pa.array(rows.reshape(-1)))

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(statistics("text").alias("found"), "label").toArrow()
    values = found["found"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    return fit_trees(values, found["label"].to_numpy().astype(float))


def quality_score(trees: Trees) -> Callable[[Column | str], Column]:
    """Column function from a text to the probability of label 1; missing texts score as empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(trees.scores(text_statistics(part)) for part in text_slices(texts, texts))]))

    return score
