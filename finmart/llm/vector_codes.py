"""Compress vectors to a few bytes: each part of a vector becomes the number of a similar codebook entry.

Codebooks are fitted by Lloyd's rounds in whole numbers.  The entry that each
part was assigned and its exact distance are kept between rounds.  A part whose
entry stayed in place needs only the entries that moved: none of the others was
nearer before.  All other parts are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.sources.workspace import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are rounded down to multiples of one over this.
SCALE = 1024


class Compressed(NamedTuple):
    """``codes`` holds vec_id, label, entry (for each part) and error; ``codebooks`` is parts x entries x components."""

    codes: DataFrame
    codebooks: np.ndarray


def _most(length: int) -> float:
    """Components below this have squared distances that doubles hold exactly."""
    return 2**25 / length**0.5 / SCALE


def _squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` from all entries, as exact whole numbers."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)


def reassign(part: np.ndarray, entry: np.ndarray, distance: np.ndarray, book: np.ndarray, moved: np.ndarray) -> None:
    """Update the nearest ``entry`` and ``distance`` of each row of ``part``; of equally near entries the first counts.

    ``entry`` is -1 where none is assigned yet; ``moved`` marks the entries of
    ``book`` that differ from those of the last call.
    """
    anew = (entry < 0) | moved[entry]
    if anew.any():
        far = _squared(part[anew], book)
        entry[anew] = far.argmin(axis=1)
        distance[anew] = far.min(axis=1)
    kept, active = np.flatnonzero(~anew), np.flatnonzero(moved)
    if len(kept) and len(active):
        far = _squared(part[kept], book[active])
        best, new = far.min(axis=1), active[far.argmin(axis=1)]
        nearer = (best < distance[kept]) | ((best == distance[kept]) & (new < entry[kept]))
        entry[kept[nearer]], distance[kept[nearer]] = new[nearer], best[nearer]


def _matrix(lists: pa.ListArray, rows: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(rows, -1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.reshape(-1), kind))


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with the nearest entry of each part and its distance."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            held = dict(zip(batch.schema.names, batch.columns, strict=True))
            x = _matrix(held["vector"], batch.num_rows).astype(float)
            entry, distance = (_matrix(held[c], batch.num_rows).T.copy() for c in ("entry", "distance"))
            for p, part in enumerate(np.split(x, PARTS, axis=1)):
                reassign(part, entry[p], distance[p], books[p], moved[p])
            held |= {"entry": _lists(entry.T, pa.int32()), "distance": _lists(distance.T, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(held.values()), list(held))

    return rows.mapInArrow(assign, rows.schema)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts assigned to it; unused ones stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(0), batch.num_rows).reshape(-1, parts, width)
            at = _matrix(batch.column(1), batch.num_rows) + np.arange(parts) * entries
            for p in range(parts):
                order = np.argsort(at[:, p], kind="stable")
                used, first = np.unique(at[order, p], return_index=True)
                total[used, :width] += np.add.reduceat(x[order, p].astype(np.int64), first)
                total[used, width] += np.diff(np.append(first, len(order)))
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), _lists(total[used], pa.int64())], ["at", "sums"])

    sums = rows.select("vector", "entry").mapInArrow(add, "at int, sums array<bigint>")
    added = sums.select("at", F.posexplode("sums")).groupBy("at", "pos").agg(F.sum("col").alias("total"))
    found = added.toArrow()  # as many rows as the codebooks have components, at most
    total = np.zeros((parts * entries, width + 1), np.int64)
    total[found["at"].to_numpy(), found["pos"].to_numpy()] = found["total"].to_numpy()
    count = total[:, width:]
    means = np.where(count > 0, total[:, :width] // np.maximum(count, 1), books.reshape(-1, width))
    return means.reshape(books.shape)


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """Rows whose vectors can be compressed, and the vectors' length.

    Vectors that are missing, empty, hold missing or non-finite components, or
    have another length than most take no part; nor do those with components so
    large (thousands) that their distances can't be exact.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sizes = rows.where(finite & (F.size(vector) > 0)).groupBy(F.size(vector).alias("length")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    length = usual.length if usual else 0
    small = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < _most(max(length, 1))))
    return rows.where(small & (F.size(vector) == length) & (F.size(vector) > 0)), length


def compress(rows: DataFrame, vector: str = "embedding", entries: int = ENTRIES, rounds: int = ROUNDS) -> Compressed:
    """Fit codebooks on all vectors and assign their parts to the nearest entries.

    ``rows`` holds ``vec_id``, ``label`` and the vectors; other columns are
    ignored.  Codebooks start from the vectors with the smallest ids (of equal
    ids, the smallest vectors).  Lengths that the number of parts doesn't divide are
    filled up with zeros.  Rows that repeat an id are vectors of their own.
    No usable vectors give no codes and empty codebooks.
    """
    usable, length = usable_vectors(rows, vector)
    width = -(-length // PARTS)

    def whole(x: Column) -> Column:
        return F.floor(x.cast("double") * SCALE).cast("int")

    padding = F.array_repeat(F.lit(0), width * PARTS - length)
    state = usable.select(
        "vec_id",
        "label",
        F.concat(F.transform(vector, whole), padding).alias("vector"),
        F.array_repeat(F.lit(-1), PARTS).alias("entry"),
        F.array_repeat(F.lit(0).cast("bigint"), PARTS).alias("distance"),
    )
    first = [r.vector for r in state.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    if not first:
        return Compressed(state.select("vec_id", "label", "entry", F.lit(0).cast("bigint").alias("error")), books)
    for _ in range(rounds):
        state = materialize(_assign(state, books, moved), "vector-codes")
        new = _means(state, books)
        books, moved = new, (new != books).any(axis=2)
    error = F.aggregate("distance", F.lit(0).cast("bigint"), lambda a, b: a + b)
    codes = _assign(state, books, moved).select("vec_id", "label", "entry", error.alias("error"))
    return Compressed(materialize(codes, "vector-codes"), books)


def restored(entry: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes (rows x parts) stand for."""
    return np.concatenate([book[e] for book, e in zip(codebooks, entry.T, strict=True)], axis=1) / SCALE


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error of all rows with the same label; missing labels count as one.

    Errors are added up by label first and written, so Spark knows whether the
    sums are small enough to send to all tasks and leave the codes unshuffled.
    """
    sums = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
