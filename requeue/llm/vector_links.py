"""Near-duplicate vectors: quantised tile products first, full precision only where in doubt.

Within a label, equal vectors are first merged into one that knows its number of copies.  The
distinct ones are compared tile by tile.  Each unit vector is rounded to 8-bit steps, and the
length of what the rounding cut off bounds how far any of its products can be off.  A pair
surely above or below the threshold is settled by the product of the rounded vectors; only
pairs within the bounds are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.llm.graph import UnionFind, components
from requeue.llm.tables import keep, table
from requeue.llm.tiles import in_tiles

TILE_VECTORS = 2048
# Up to so many products of two 8-bit codes add up to less than 2**24.
EXACT_WIDTH = 2**24 // 127**2
# Covers the rounding of single-precision products and of the bounds themselves.
ROUNDING = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their step sizes, and the length of each rounding error."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / step).astype(np.int8)
    return codes, step, np.linalg.norm(unit - codes * step, axis=1)


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of 8-bit rows; each part's sum is a whole number that single precision holds exactly."""
    total = np.zeros((len(a), len(b)), np.float64 if a.shape[1] > EXACT_WIDTH else np.float32)
    for at in range(0, a.shape[1], EXACT_WIDTH):
        part = slice(at, at + EXACT_WIDTH)
        total += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    return total


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the rows of ``left`` and ``right`` (doubles, none zero) whose cosine reaches the threshold."""
    lengths = [np.linalg.norm(side, axis=1) for side in (left, right)]
    (a, a_step, a_off), (b, b_step, b_off) = (
        quantise(side / length[:, None]) for side, length in zip((left, right), lengths, strict=True)
    )
    near = whole_products(a, b) * a_step.astype(np.float32) * b_step.astype(np.float32).T
    bound = (a_off[:, None] + b_off + a_off[:, None] * b_off + ROUNDING).astype(np.float32)
    linked = near - bound >= threshold
    rows, columns = np.nonzero(~linked & (near + bound >= threshold))
    for at in range(0, len(rows), 65_536):
        i, j = rows[at : at + 65_536], columns[at : at + 65_536]
        exact = np.einsum("ij,ij->i", left[i], right[j]) / (lengths[0][i] * lengths[1][j])
        linked[i, j] = exact >= threshold
    return linked


def link_vectors(vectors: DataFrame, threshold: float = 0.98, tile: int = TILE_VECTORS) -> DataFrame:
    """vec_id, n_links, component_id, kept for each row of ``vectors`` (vec_id, embedding, label).

    Links join vectors of one label and one length whose cosine reaches the threshold.  A null
    label, a null, empty or zero vector, or one with a null, infinite or NaN component links
    with nothing and is kept.  Rows that repeat a vector count as linked copies.  A row
    without a vec_id takes part as a copy but can't name a component.
    """
    usable = (
        F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = rows.where("embedding is not null and vec_id is not null").groupBy("label", "embedding")
    distinct = keep(
        distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("width", F.size("embedding"))
    )

    def compare(key: tuple, part: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        block = part["block"].to_numpy()
        order = np.argsort(block != low, kind="stable")
        part, split = part.take(pa.array(order)), int((block == low).sum())
        node, copies = part["node"].to_numpy(), part["copies"].to_numpy()
        matrix = part["embedding"].combine_chunks().flatten().to_numpy().reshape(len(part), -1).astype(np.float64)
        sides = (slice(0, split), slice(0 if low == high else split, None))
        linked = linked_pairs(matrix[sides[0]], matrix[sides[1]], threshold)
        links, groups = np.zeros(len(part), np.int64), UnionFind()
        if low == high:
            np.fill_diagonal(linked, False)
        else:
            links[sides[1]] += copies[sides[0]] @ linked
        links[sides[0]] += linked @ copies[sides[1]]
        for i in np.flatnonzero(linked.any(axis=1)):
            for other in node[sides[1]][linked[i]].tolist():
                groups.union(int(node[i]), other)
        met = np.flatnonzero(links)
        return pa.table({"node": node[met], "links": links[met], "root": [groups.find(int(n)) for n in node[met]]},
                        schema=pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())]))

    tiles = in_tiles(distinct, ["label", "width"], "node", F.lit(1), tile)
    found = keep(tiles.groupBy("label", "width", "low", "high").applyInArrow(compare, "node long, links long, root long"))
    groups = components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    joined = rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate links of every vector in ``embeddings``."""
    return link_vectors(table(spark, tables_dir, "embeddings"))
