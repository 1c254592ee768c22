"""Exact search for the vectors with the highest inner products, with a table of pivot distances.

The distances of every row to a few fixed pivots are stored with it.  They bound its distance to
a query from below (triangle inequality), and so its inner product from above.  A block's rows are evaluated
in the order of that bound; a query is done once no bound left reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from requeue.llm.tables import keep, table

PIVOTS = 16
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 1024
# Relative room for the rounding of distances.
ROUNDING = 1e-9


def whole_steps(embedding: Column, per_unit: int = 64) -> Column:
    """floor(per_unit * x) of each component, or null if the vector or a component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * per_unit)))


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
    far: tuple[np.ndarray, np.ndarray], k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and scores of each query's k best rows; equal scores go to smaller ids.

    Vectors hold whole numbers; ``far`` holds the pivot distances of queries and rows.  A query
    never meets the row with its own id.
    """
    largest = max(float(np.abs(x).max(initial=0)) for x in (queries, rows))
    exact = np.float64 if largest**2 * max(1, rows.shape[1]) < 2**53 else np.int64
    rows, queries = rows.astype(exact), queries.astype(exact)
    square = [np.einsum("ij,ij->i", x.astype(np.float64), x.astype(np.float64)) for x in (queries, rows)]
    table_, found = np.ascontiguousarray(far[1].T), []
    for q in range(len(queries)):
        least = np.zeros(len(rows))
        for pivot, distances in enumerate(table_):
            np.maximum(least, np.abs(distances - far[0][q, pivot]), out=least)
        bound = (square[0][q] + square[1]) * (0.5 + ROUNDING) - 0.5 * least * least + ROUNDING
        bound[row_ids == query_ids[q]] = -np.inf
        left, step, best = np.flatnonzero(bound > -np.inf), max(4 * k, 512), None
        while len(left):
            if len(left) > step:
                order = np.argpartition(-bound[left], step)
                now, left = left[order[:step]], left[order[step:]]
            else:
                now, left = left, left[:0]
            score = rows[now] @ queries[q]
            if best is not None:
                now, score = np.concatenate([best[0], now]), np.concatenate([best[1], score])
            if len(now) > k:
                kth = -np.partition(-score, k - 1)[k - 1]
                now, score = now[score >= kth], score[score >= kth]
                left = left[bound[left] >= kth]
            order = np.lexsort((row_ids[now], -score))[:k]
            best, step = (now[order], score[order]), step * 4
        if best is not None:
            found.append((np.full(len(best[0]), query_ids[q]), row_ids[best[0]], best[1].astype(np.int64)))
    return tuple(np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found, strict=True) if found else ((), (), ())))


def pivot_distances(vector: Column, pivots: list[np.ndarray]) -> Column:
    """Distances to each pivot; one of another length than the vector counts as 0 away from all, which excludes nothing."""

    widths = {len(pivot): [i for i, other in enumerate(pivots) if len(other) == len(pivot)] for pivot in pivots}
    stacked = {width: np.array([pivots[i] for i in places]) for width, places in widths.items()}

    @arrow_udf("array<double>")
    def distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            far = np.zeros((len(batch), len(pivots)))
            for i, row in enumerate(batch):
                if (width := len(row)) in widths:
                    far[i, widths[width]] = np.linalg.norm(stacked[width] - row.values.to_numpy(), axis=1)
            yield pa.array(list(far), pa.list_(pa.float64()))

    return distances(vector)


def highest_products(
    queries: DataFrame, rows: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k highest inner products among ``rows``.

    Both frames have vec_id and vector (array of whole numbers).  A row with the query's own
    vec_id is left out.  Null vectors and rows without vec_id take no part, and only vectors
    of equal length are compared; two empty ones have the product 0.  Queries and rows meet in blocks, so that neither side has to
    fit into one task.
    """
    sides = [
        keep(side.where("vector is not null and vec_id is not null").select("vec_id", "vector", F.size("vector").alias("width")))
        for side in (queries, rows)
    ]
    sizes = [side.count() for side in sides]
    blocks = [max(1, -(-n // most)) for n, most in zip(sizes, (block_queries, block_rows), strict=True)]
    chosen = sides[1].orderBy(F.xxhash64("vector"), "vec_id").limit(PIVOTS).collect()
    pivots = [np.array(row.vector, np.float64) for row in chosen]
    sides = [keep(side.withColumn("far", pivot_distances(F.col("vector"), pivots))) for side in sides]

    def placed(side: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[side])).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - side] - 1)))
        names = ("own", "other") if side == 0 else ("other", "own")
        paired = sides[side].withColumns({"own": own, "other": other})
        return paired.select("width", F.col(names[0]).alias("q"), F.col(names[1]).alias("r"), "vec_id", "vector", "far")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(left) and len(right):
            matrix = lambda x, name: x[name].combine_chunks().flatten().to_numpy().reshape(len(x), len(x[name][0]))
            vectors, far = ([matrix(x, name) for x in (left, right)] for name in ("vector", "far"))
            found = best_in_block(vectors[0], left["vec_id"].to_numpy(), vectors[1], right["vec_id"].to_numpy(), tuple(far), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found), strict=True)))

    by = ("width", "q", "r")
    found = placed(0).groupBy(*by).cogroup(placed(1).groupBy(*by)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding, in steps of 1/64."""
    rows = table(spark, tables_dir, "embeddings").select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return highest_products(rows.where("vec_id % 20 = 0"), rows)
