"""Draw documents that resemble a target collection, by importance weights over hashed runs of words.

Every run of one or two words is a feature, hashed into a bucket.  A bucket's
gain tells how much more often the target uses it than the documents do; a
document's weight is its mean gain.  Weights plus seeded Gumbel noise rank the
documents, so the highest ones are a draw without replacement.

Words are found by an Aho-Corasick automaton over the distinct words of a
slice of texts, each with a delimiter on both sides.  A word's payload is its
CRC-32 and length.  The CRC of a run follows from the payloads of its words,
so no run is ever put together as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from finmart.llm.words import text_slices
from finmart.sources.workspace import materialize

BUCKETS = 10_000
LONGEST_RUN = 2
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

#: Lower-cases A-Z; every other ASCII character that is no letter or digit becomes the delimiter.
_DELIMITED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
_TEXT_END = -1


@lru_cache(maxsize=40)
def _shift_table(doublings: int) -> np.ndarray:
    """What each value of each of a CRC's four bytes turns into when ``2 ** doublings`` zero bytes follow."""
    if not doublings:
        zero = zlib.crc32(b"\0")
        return np.array([[zlib.crc32(b"\0", v << 8 * k) ^ zero for v in range(256)] for k in range(4)], np.uint32)
    half = _shift_table(doublings - 1)
    return _look_up(half, half)


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(left: np.ndarray, right: np.ndarray, right_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from theirs (uint32) and the second one's length in bytes."""
    left = left.copy()
    for k in range(int(right_length.max(initial=0)).bit_length()):
        far = np.flatnonzero(right_length >> k & 1)
        left[far] = _look_up(_shift_table(k), left[far])
    return left ^ right


def _payloads(texts: pa.Array) -> np.ndarray:
    """``length << 32 | crc`` of every word in order, and ``_TEXT_END`` after each text."""
    found = [(t or b"").translate(_DELIMITED) for t in texts.cast(pa.binary()).to_pylist()]
    scanned = (b" " + b" \n ".join(found) + b" \n ").decode("latin-1")  # one character for each byte
    automaton = ahocorasick.Automaton()
    for word in set(scanned.split(" ")) - {"", "\n"}:
        raw = word.encode("latin-1")
        automaton.add_word(f" {word} ", len(raw) << 32 | zlib.crc32(raw))
    automaton.add_word(" \n ", _TEXT_END)
    automaton.make_automaton()
    return np.fromiter(map(itemgetter(1), automaton.iter(scanned)), np.int64)


def run_buckets(texts: pa.Array, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, text) of every run of up to ``longest`` words, repeats included, and the words of each text.

    A missing text has no words.
    """
    payload = _payloads(texts)
    end = payload == _TEXT_END
    text = np.cumsum(end) - end
    crc, length = (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32
    run, at = crc[~end], np.flatnonzero(~end)
    found = [(run, text[at])]
    space = np.uint32(zlib.crc32(b" "))
    for n in range(1, longest):
        goes_on = ~end[at + n]  # the last text's end follows every word
        run, at = run[goes_on], at[goes_on]
        run = joined_crc(joined_crc(run, space, np.ones(len(run), np.int64)), crc[at + n], length[at + n])
        found.append((run, text[at]))
    bucket, of_text = (np.concatenate(x) for x in zip(*found, strict=True))
    return bucket % np.uint32(buckets), of_text, np.bincount(text[~end], minlength=len(texts))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many runs of all texts (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), batch.column(0)):
                total += np.bincount(run_buckets(part, buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():  # at most one row for each bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    all_target, all_source = int(target.sum()) + len(target), int(source.sum()) + len(source)
    ratios = (float(t + 1) * all_source / (float(s + 1) * all_target) for t, s in zip(target.tolist(), source.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_weight(gains: np.ndarray, longest: int = LONGEST_RUN) -> Callable[[Column | str], Column]:
    """Column function from a text to ``n_words``, ``n_features`` and ``weight``, its mean gain rounded down (0 without words)."""

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0), np.int64)]
        for part in text_slices(texts, texts):
            bucket, text, n_words = run_buckets(part, len(gains), longest)
            n = np.bincount(text, minlength=len(part))
            total = np.bincount(text, gains[bucket], len(part)).astype(np.int64)  # whole numbers far below 2**53
            found.append(np.stack([n_words, n, total // np.maximum(n, 1)]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate that the seed and ``doc_id`` decide; a missing id counts as an empty one."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296))).cast("bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Every document's ``doc_id, n_words, n_features, weight, score`` and ``rank``.

    ``docs`` holds ``doc_id`` and ``text``, ``target`` holds ``text``; other
    columns are ignored.  ``percent`` of the documents with at least
    ``LEAST_WORDS`` words are drawn, rounded down, and ranked from 1 by score,
    then by id; the others have no rank.  Missing and empty texts weigh 0.
    Rows that repeat an id are documents of their own.  ``drawn`` gives the texts.

    Scores are whole numbers that noise spreads out, so counts by score (a
    small table) and an order within each score give all ranks.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    weighed = docs.select("doc_id", importance_weight(gains)("text").alias("found")).select("doc_id", "found.*")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)), "importance")
    long_enough = F.col("n_words") >= LEAST_WORDS
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    by_score = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    before = by_score.select(
        "score",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("wanted"),
        F.lit(True).alias("long_enough"),
    )
    placed = scored.withColumn("long_enough", long_enough).join(before, ["score", "long_enough"], "left")
    within = Window.partitionBy("score", "long_enough").orderBy("doc_id", "n_features", "weight")
    rank = F.col("before") + F.row_number().over(within)
    return placed.withColumn("place", rank).select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= F.col("wanted"), F.col("place")).cast("bigint").alias("rank")
    )


def drawn(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ids were drawn, with all their columns."""
    return docs.join(ranked.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi")
