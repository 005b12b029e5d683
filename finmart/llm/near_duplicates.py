"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification.

Documents with equal shingle sets count as one.  Distinct sets that share a
band of their signatures are candidates; candidates that hang together are
compared in blocks.  A comparison reads the two signatures in batches and
stops as soon as the posterior probability that the similarity reaches the
threshold falls under the chosen miss probability.  What survives is verified
on the full shingle sets.  Sets already joined through others need no further
comparison, so a block returns at most one link for each of its sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.components import connected_components
from finmart.llm.shingles import hash_multipliers, minhash, shingle_set
from finmart.sources.workspace import materialize

#: At a similarity of 0.85 a pair shares no band once in 500,000 times.
BANDS, BAND_ROWS = 28, 6
#: Links have at least this similarity, in percent.
PERCENT = 85
#: A comparison stops when the pair is a link with less than this probability.
MISS = 1e-4
#: Signature values compared at a time.
BATCH = 28
#: Shingles in a block of documents that one task compares.
BLOCK_SHINGLES = 3_000_000

_MULTIPLIERS = hash_multipliers(BANDS * BAND_ROWS)


def needed_matches(n: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """Fewest matches among ``n`` signature values that leave a link possible.

    With a uniform prior, the probability that the similarity is t or more
    after m matches of n is that of at most m successes in n + 1 trials of t.
    """
    t, total = percent / 100, 0.0
    for m in range(n + 1):
        total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if total >= miss:
            return m
    return n


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            if len(shingles):
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                rows = minhash(shingles, _MULTIPLIERS).reshape(BANDS, BAND_ROWS)
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), k) - 2**63 for k, r in enumerate(rows)])
            else:
                keys.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "bands"],
        )


def _links(table: pa.Table) -> pa.Table:
    """Verified links that join the documents of one block, or of two blocks with each other."""
    ids = table.column("doc_id").to_numpy()
    side = table.column("second").to_numpy(zero_copy_only=False)
    sets = [shingle_set(t.as_py()) for t in table.column("text")]
    size = np.array([len(s) for s in sets])
    signatures = np.stack([minhash(s, _MULTIPLIERS) for s in sets])
    across = bool(side.any()) and not side.all()
    group = np.arange(len(ids))  # what is joined has equal numbers
    steps = [(at, at + BATCH, needed_matches(at + BATCH)) for at in range(0, signatures.shape[1], BATCH)]
    found: list[tuple[int, int]] = []
    for k in range(len(ids)):
        if across and side[k]:
            continue
        rest = np.flatnonzero(side) if across else np.arange(k + 1, len(ids))
        low, high = np.minimum(size[rest], size[k]), np.maximum(size[rest], size[k])
        rest = rest[(group[rest] != group[k]) & (100 * low >= PERCENT * high)]
        matches = np.zeros(len(rest), np.int64)
        for start, end, need in steps:
            matches += (signatures[rest, start:end] == signatures[k, start:end]).sum(axis=1)
            rest, matches = rest[matches >= need], matches[matches >= need]
        rest = rest[np.argsort(-matches, kind="stable")]
        while len(rest):
            some, rest = rest[:32], rest[32:]
            ends = np.cumsum(size[some])
            shingles = np.concatenate([sets[i] for i in some])
            at = np.minimum(np.searchsorted(sets[k], shingles), size[k] - 1)
            common = np.add.reduceat(sets[k][at] == shingles, ends - size[some], dtype=np.int64)
            for i in some[100 * common >= PERCENT * (size[some] + size[k] - common)]:
                if group[i] != group[k]:
                    group[group == group[i]] = group[k]
                    found.append((ids[k], ids[i]))
            rest = rest[group[rest] != group[k]]
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    ``component_id`` is the smallest document id that links reach, and
    ``kept`` is true for that document.  Documents without words are linked
    with nothing.  Rows that share an id are one document.  Rows without an id
    take no part: they have no component and are kept.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = materialize(
        rows.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>"), "signatures"
    )
    sets = materialize(
        signed.where("doc_id is not null and set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n")),
        "shingle-sets",
    )
    keys = sets.select("first_id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).where("hub < last")
    near = connected_components(
        keys.join(hubs, "band").where("first_id > hub").select(F.col("hub").alias("a"), F.col("first_id").alias("b"))
    )
    members = near.join(sets.select(F.col("first_id").alias("node"), "n"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    placed = materialize(
        members.join(blocks, "component").select(
            F.col("node").alias("doc_id"), "component", "blocks", F.expr("pmod(xxhash64(node), blocks)").alias("block")
        ),
        "near-groups",
    )
    compared = (
        rows.join(placed, "doc_id")
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(
            "doc_id",
            "text",
            "component",
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
            (F.col("block") > F.col("other")).alias("second"),
        )
    )
    links = compared.groupBy("component", "i", "j").applyInArrow(_links, "a bigint, b bigint")
    joined = connected_components(links)
    classes = sets.join(joined, sets.first_id == joined.node, "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.join(classes, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
