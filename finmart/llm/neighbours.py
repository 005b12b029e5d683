"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts space into cells by the floors of a few random projections.  A
query visits its own cell and then the neighbouring cells in the order of
their estimated success: the nearer the query lies to the borders it crosses,
the likelier a neighbour is on the other side.  The candidates of all tables
are ranked by their exact distance.  Queries that find too few are compared
with every row.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.sources.workspace import materialize

#: Rows that the cell width is fitted on, at most.
SAMPLE_ROWS = 1000
#: Rows and queries of one cell that a task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 5_000


class Hashing(NamedTuple):
    """``width`` is the side of a cell as a multiple of the usual distance between two rows.

    The defaults find over nine tenths of the true neighbours even where all
    rows are about equally far apart.
    """

    tables: int = 8
    projections: int = 8
    width: float = 2.1
    probes: int = 16
    seed: int = 7


class _Cells(NamedTuple):
    hashing: Hashing
    dimensions: int
    side: float

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in cell widths: rows x tables x projections."""
        h, random = self.hashing, np.random.default_rng(self.hashing.seed)
        directions = random.normal(size=(self.dimensions, h.tables * h.projections))
        shift = random.uniform(0, 1, h.tables * h.projections)
        return (vectors @ directions / self.side + shift).reshape(len(vectors), h.tables, h.projections)


def _name(table: int, cell: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(cell.astype(np.int64).tobytes(), table) - 2**63


def probe_order(inside: np.ndarray, probes: int) -> Iterator[np.ndarray]:
    """Steps to the cells to visit, likeliest first; ``inside`` is the place in the own cell, from 0 to 1."""
    n = len(inside)
    cost = np.concatenate([inside**2, (1 - inside) ** 2])
    order = np.argsort(cost, kind="stable")
    yield np.zeros(n, np.int64)
    left, heap = probes - 1, [(cost[order[0]], (0,))]
    while heap and left > 0:
        total, chosen = heapq.heappop(heap)
        dims = [order[k] % n for k in chosen]
        if len(set(dims)) == len(dims):
            step = np.zeros(n, np.int64)
            step[dims] = [-1 if order[k] < n else 1 for k in chosen]
            left -= 1
            yield step
        last = chosen[-1]
        if last + 1 < 2 * n:
            more = total + cost[order[last + 1]]
            heapq.heappush(heap, (more, (*chosen, last + 1)))
            heapq.heappush(heap, (more - cost[order[last]], (*chosen[:-1], last + 1)))


def _matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _cell_lister(cells: _Cells) -> Callable:
    @F.arrow_udf("array<bigint>")
    def list_cells(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        """The cell of a row in each table; for a query all cells that it visits."""
        out = []
        for place, query in zip(cells.places(_matrix(vectors, cells.dimensions)), is_query.to_pylist(), strict=True):
            own = np.floor(place)
            if query:
                out.append([_name(t, c + s) for t, c in enumerate(own) for s in probe_order(place[t] - c, cells.hashing.probes)])
            else:
                out.append([_name(t, c) for t, c in enumerate(own)])
        return pa.array(out, pa.list_(pa.int64()))

    return list_cells


def _nearest_in_block(k: int, dimensions: int) -> Callable[[pa.Table], pa.Table]:
    def nearest(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("embedding"), dimensions)
        row_ids, first = np.unique(ids[~is_query], return_index=True)
        rows = vectors[~is_query][first]
        out: list[tuple[np.ndarray, ...]] = []
        squares = (rows**2).sum(axis=1)
        for query_id, query in zip(ids[is_query], vectors[is_query], strict=True):
            if not len(rows):
                break
            rough = squares - 2 * (rows @ query)
            rough[row_ids == query_id] = np.inf
            most = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
            near = np.flatnonzero((rough <= most + 1e-9 * (1 + query @ query + abs(most))) & (rough < np.inf))
            distance = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((row_ids[near], distance))[:k]
            out.append((np.full(len(best), query_id), row_ids[near][best], distance[best]))
        q, v, s = (np.concatenate(c) for c in zip(*out, strict=True)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    return nearest


def _compare(placed: DataFrame, k: int, dimensions: int) -> DataFrame:
    """The k nearest rows of each query within each cell that both are placed in.

    Large cells are split into blocks of rows and blocks of queries, and each
    pair of blocks is a task of its own.
    """
    sizes = placed.groupBy("cell").agg(
        F.count_if(~F.col("is_query")).alias("rows"), F.count_if("is_query").alias("queries")
    )
    sizes = sizes.where("rows > 0 and queries > 0").select(
        "cell", F.ceil(F.col("rows") / BLOCK_ROWS).alias("i_n"), F.ceil(F.col("queries") / BLOCK_QUERIES).alias("j_n")
    )
    own = "xxhash64(vec_id)"
    dealt = placed.join(sizes, "cell").selectExpr(
        "cell", "vec_id", "embedding", "is_query",
        f"if(is_query, sequence(0L, i_n - 1), array(pmod({own}, i_n))) as i",
        f"if(is_query, array(pmod({own}, j_n)), sequence(0L, j_n - 1)) as j",
    )
    dealt = dealt.withColumn("i", F.explode("i")).withColumn("j", F.explode("j"))
    found = dealt.groupBy("cell", "i", "j").applyInArrow(
        _nearest_in_block(k, dimensions), "query_id bigint, vec_id bigint, score double"
    )
    return found.distinct()


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 10, hashing: Hashing = Hashing(), vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each query, by Euclidean distance.

    Rows with the query's own id don't count, and rows that repeat an id count
    once.  Equal distances go to the smaller id.  Vectors that are missing,
    zero, of another length than most sampled ones, or hold missing or
    non-finite components take no part.  A query gets fewer than k rows only
    if there are no more.
    """

    def usable(df: DataFrame) -> DataFrame:
        real = df.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return real.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    spark, usable_rows = rows.sparkSession, usable(rows)
    result = "query_id bigint, rank int, vec_id bigint, score double"
    sample = usable_rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).collect()
    if not sample:
        return spark.createDataFrame([], result)
    dimensions = Counter(len(r.embedding) for r in sample).most_common(1)[0][0]
    vectors = np.array([r.embedding for r in sample if len(r.embedding) == dimensions])
    usual = float(np.median(np.linalg.norm(vectors - np.roll(vectors, 1, axis=0), axis=1))) or 1.0
    cells = _Cells(hashing, dimensions, hashing.width * usual)
    fits = F.size("embedding") == dimensions
    both = usable_rows.where(fits).withColumn("is_query", F.lit(False)).union(
        usable(queries).where(fits).withColumn("is_query", F.lit(True))
    )
    placed = both.withColumn("cell", F.explode(_cell_lister(cells)("embedding", "is_query")))
    found = materialize(_compare(placed, k, dimensions), "neighbours")
    few = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = both.where("is_query").join(few, F.col("vec_id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        everywhere = both.where("not is_query").union(short).withColumn("cell", F.lit(0).cast("bigint"))
        found = found.union(_compare(everywhere, k, dimensions)).distinct()
    ranked = found.selectExpr("query_id", "row_number() over (partition by query_id order by score, vec_id) as rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
