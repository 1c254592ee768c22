"""Near-copies among documents: SuperMinHash signatures, banding, exact verification, grouping.

Documents with the same set of word shingles are merged first.  A signature is drawn from
every set.  Sets that agree on a whole band of the signature fall into one bucket, and sets
connected through buckets form a candidate group.  A large group is cut into blocks.  Each block is
verified on the full sets, together with the group's first text, so that its copies are joined
at once.  After that only texts still apart from the first one are compared with other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from requeue.llm.graph import UnionFind, components
from requeue.llm.tables import joined_evenly, joined_with_few, keep, table, with_memory_returned, without_few

SHINGLE_WORDS = 5
BAND_ROWS = 7
# Chance that a pair right at the threshold shares no band.
MISSED = 1e-4
# Characters of text in a block of documents that are compared with each other.
TILE_CHARACTERS = 2_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """The next pseudo-random 64-bit word after each of these."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A text of
    fewer words has one shingle with all of them; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
    length = min(SHINGLE_WORDS, len(codes))
    joined = np.full(len(codes) - length + 1, length, np.uint64)
    for i in range(length):
        joined = joined * np.uint64(0x5851F42D4C957F2D) + codes[i : len(codes) - length + 1 + i]
    return np.unique(_mixed(joined))


def signature(elements: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash of a non-empty set of 64-bit hashes.

    Each element visits the places in an order of its own, one per round, and offers round +
    random fraction there; a place keeps the least offer.  As an element never visits a place
    twice, its offers are spread more evenly than independent ones.  Once every place holds an
    offer of an earlier round, later rounds can't change anything.
    """
    best = np.full(size, np.inf)
    order, state, each = None, elements, np.arange(len(elements))
    for turn in range(size):
        state = _mixed(state)
        pick = turn + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(size - turn) >> np.uint64(32)).astype(np.int64)
        if turn == 0:
            place = pick
        else:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.int32), (len(elements), 1))
                order[each, first], order[:, 0] = 0, first
            place = order[each, pick]
            order[each, pick] = order[:, turn]
        first = pick if turn == 0 else first
        np.minimum.at(best, place, turn + (state >> np.uint64(32)) / 2.0**32)
        if best.max() < turn + 1:
            break
    return best


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with a chance of at most ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def verified_links(texts: list[str], nodes: list[int], split: int | None, percent: int) -> UnionFind:
    """Groups of the texts whose shingle sets overlap by ``percent`` of their union.

    With ``split``, only texts before that place are compared with those from it on.
    """
    sets = [shingles(text) for text in texts]
    side = np.zeros(len(sets), bool) if split is None else np.arange(len(sets)) >= split
    # In order of size, the sets large enough for a link and no larger than this one stand together.
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1] if len(sets) else np.empty(0, int)
    marked, groups = np.zeros(len(codes) + 1, bool), UnionFind()
    for at in range(len(order)):
        low = int(np.searchsorted(sizes[:at], -(-sizes[at] * percent // 100)))
        if low >= at or not sizes[at]:
            continue
        own = codes[starts[at] : starts[at] + sizes[at]]
        marked[own] = True
        common = np.add.reduceat(marked[codes[starts[low] : starts[at]]], starts[low:at] - starts[low], dtype=np.int64)
        marked[own] = False
        linked = 100 * common >= percent * (sizes[low:at] + sizes[at] - common)
        for other in order[low:at][linked]:
            if split is None or side[other] != side[order[at]]:
                groups.union(nodes[order[at]], nodes[other])
    return groups


def _links_in_groups(texts: DataFrame, groups: DataFrame, percent: int, tile_characters: int) -> DataFrame:
    """Links (a, b) that connect what is linked in each of ``groups`` (node, component), by ``texts`` (node, text).

    A group is named after its first node.  Blocks are planned on lengths alone, and texts join last.
    """

    def verify(part: pa.Table) -> pa.Table:
        # Texts to compare with all others of a block come first.
        rows = sorted(zip(part["later"].to_pylist(), part["node"].to_pylist(), part["text"].to_pylist(), strict=True), key=lambda r: r[0])
        split = sum(not r[0] for r in rows) or None
        stars = verified_links([r[2] for r in rows], [r[1] for r in rows], split, percent).stars()
        return pa.table([pa.array([s[i] for s in stars], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def compared(tiles: DataFrame, *tile: str) -> DataFrame:
        return joined_with_few(texts, tiles, "node").groupBy("component", *tile).applyInArrow(verify, "a long, b long")

    def in_blocks(rows: DataFrame, blocks: str, block: str) -> DataFrame:
        """``rows`` with the number of blocks of their group, and their own by a hash of the node."""
        rows = keep(rows)
        count = F.greatest(F.ceil(F.sum("size") / tile_characters), F.lit(1)).cast("int").alias(blocks)
        sizes = rows.groupBy("component").agg(count, F.count("*").alias("degree"))
        placed = joined_evenly(rows, sizes, "component", rows.count())
        return keep(placed.withColumn(block, F.pmod(F.xxhash64("node"), blocks).cast("int")))

    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    members = texts.groupBy("node").agg(F.sum(F.length("text")).alias("size")).join(groups, "node")
    placed = in_blocks(members, "blocks", "block")
    tiles = placed.select("component", "block", "node", F.lit(True).alias("later"))
    first = placed.where("node = component and blocks > 1").withColumn("to", every("blocks")).where("to != block")
    near = keep(compared(tiles.unionByName(first.select("component", F.col("to").alias("block"), "node", F.lit(True).alias("later"))), "block"))
    # In a group of one block all pairs are done.  In a larger one, a link still missing has an end apart from the first text.
    large = placed.where("blocks > 1")
    apart = large.join(components(near).withColumnRenamed("component", "found"), "node", "left")
    apart = in_blocks(apart.where(F.coalesce("found", "node") != F.col("component")).select(*large.columns).drop("block"), "parts", "part")
    parts = apart.groupBy("component").agg(F.max("parts").alias("parts"))
    parts = parts.join(large.groupBy("component").agg(F.count("*").alias("degree")), "component")
    columns = ["component", "part", "block", "node"]
    left = apart.withColumn("block", every("blocks")).select(*columns, F.lit(False).alias("later"))
    right = joined_evenly(large, parts, "component", placed.count()).withColumn("part", every("parts"))
    return near.unionByName(compared(left.unionByName(right.select(*columns, F.lit(True).alias("later"))), "part", "block"))


def near_copies(docs: DataFrame, percent: int = 85, tile_characters: int = TILE_CHARACTERS) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for each row of ``docs`` (doc_id, text).

    Two documents are linked if the intersection of their shingle sets is at least ``percent``
    hundredths of the union.  A component is named after its smallest doc_id, whose document
    is the one to keep.  A text without words, or null, is linked with nothing.  Rows that
    share a doc_id count as one document as to links; a row without doc_id is kept and
    linked with nothing.
    """
    bands = bands_for(percent)

    @arrow_udf("struct<n:long,digest:binary,bands:array<long>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in with_memory_returned(batches):
            sizes, digests, keys = [], [], []
            for text in batch:
                found = shingles(text.as_py())
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                if len(found):
                    rows = signature(found, bands * BAND_ROWS).reshape(bands, BAND_ROWS)
                    keys.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) for i, row in enumerate(rows)])
                else:
                    keys.append([])
            ends = np.cumsum([0] + [len(k) for k in keys])
            flat = np.array([x for k in keys for x in k], np.uint64).view(np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                names=["n", "digest", "bands"],
            )

    drawn = keep(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    sets = drawn.where("digest is not null and doc_id is not null").groupBy("digest")
    sets = keep(sets.agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("digest", F.col("first.doc_id").alias("node"), "first.bands"))
    entries = sets.select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub < top")
    groups = components(entries.join(buckets, "bucket").where("node != hub").select("node", "hub").distinct())

    texts = docs.select(F.col("doc_id").alias("node"), "text")
    links = components(_links_in_groups(texts, groups, percent, tile_characters))
    known = sets.join(links, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    joined = drawn.join(known, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return joined.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy component of every document."""
    return near_copies(table(spark, tables_dir, "documents"))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document is the one to keep of its near-copies, with all columns.

    The default is lower than that of ``near_copies``: training data should lose copies that were
    edited more, while a report on copies names only close ones.
    Rows that share a doc_id are one document and stay or go together.
    """
    found = near_copies(docs, percent).where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    copies = keep(found.where("not kept").select(F.col("doc_id").alias("id")))
    return without_few(docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row")), copies, "id").select("row.*")
