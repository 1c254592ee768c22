"""The tree of shared beginnings of conversations, as one row per node.

A node is a distinct sequence of first turns (role and text); the root is the empty one.  Serving
or training on the tree instead of the single conversations reads each shared beginning once.

Equal conversations are first collapsed into one weighted sequence, with the list of those that
end there.  From then on only one path per distinct sequence counts, with its weight.
Sequences that another one starts with are no leaves.  Sums over subtrees need no walk through the
tree: each node belongs to its smallest member, whose nodes are the last ones of its path.  So the
words below a node are summed backwards along each path, once for the weight of its sequence and
once less for the nodes that belong to it.

Sequences are told apart by 128-bit codes of their turns, so texts are read once and not
shuffled.  A null role or text counts as empty.  Turns are taken by number, nulls first; turns
with equal numbers stay apart, in an order set by their codes.  A null conv_id is no conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requeue.llm.tables import keep

# Conversations whose ids share all but these bits are listed together.
CHUNK_BITS = 16
# Parents with more than this share of all nodes below them are few; their names are sent to all tasks.
BUSY_SHARE = 1000
KEY = ["key1", "key2", "depth"]


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of turns, from 0: conv_id, KEY, words, ends."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("part"), "turn",
        F.xxhash64(F.lit(1), role, text).alias("code1"), F.xxhash64(F.lit(2), role, text).alias("code2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    starts = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    turn_type = turns.schema["turn"].dataType
    starts = starts.select("conv_id", F.lit(0), F.lit(None).cast(turn_type), F.lit(0), F.lit(0), F.lit(0))
    in_order = Window.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "code1", "code2")
    depth = F.row_number().over(in_order) - 1
    rows = starts.toDF(*coded.columns).unionByName(coded).select("*", depth.cast("long").alias("depth"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The place is part of each code, so the sum of codes depends on the order of the turns.
    keys = [
        F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", f"code{i}", f"code{3 - i}")).otherwise(0)).over(so_far).alias(f"key{i}")
        for i in (1, 2)
    ]
    return rows.select("conv_id", *keys, "depth", "words", F.lead("depth").over(in_order).isNull().alias("ends"))


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per key over the joined pieces of its list, which arrive in order."""
    now, digest = None, None

    def finished() -> pa.RecordBatch:
        values = [*now, digest.hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=[*KEY, "ends_sha256"])

    for batch in batches:
        for *key, piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key == now:
                digest.update(b"," + piece.encode())
                continue
            if now is not None:
                yield finished()
            now, digest = key, hashlib.sha256(piece.encode())
    if now is not None:
        yield finished()


def _end_lists(ends: DataFrame) -> DataFrame:
    """KEY and the hash of the ascending ids of the conversations that end there.

    Lists are joined in pieces of bounded size; the pieces of a list are hashed one by one.
    """
    chunk = F.shiftright("conv_id", CHUNK_BITS).alias("chunk")
    pieces = ends.groupBy(*KEY, chunk).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("piece")
    )
    in_order = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "chunk").select(*KEY, "piece")
    return in_order.mapInArrow(_hashes, "key1 long, key2 long, depth long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id.  A node that isn't its member's first one has that member's parent."""
    total = nodes.count()
    name = nodes.select(F.col("key1").alias("above1"), F.col("key2").alias("above2"), (F.col("depth") + 1).alias("depth"),
                        F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.col("n_children") * BUSY_SHARE > total  # fewer than BUSY_SHARE nodes, as each child has one parent
    on = ["above1", "above2", "depth"]
    inner = nodes.where(~F.col("tops")).withColumn("parent_conv_id", F.col("conv_id"))
    tops = nodes.where("tops").join(F.broadcast(name.where(busy).drop("n_children")), on, "left")
    found = tops.where("parent_conv_id is not null or depth = 0")
    rest = tops.where("parent_conv_id is null and depth > 0").drop("parent_conv_id")
    rest = rest.join(name.where(~busy).drop("n_children"), on)
    return inner.unionByName(found).unionByName(rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further ones without turns.  A node has: conv_id, its
    smallest member; depth; parent_conv_id, that of its parent, null for the root; n_convs, its
    members; n_children; n_leaves, childless nodes in its subtree; saved_tokens, the words read
    less often in its subtree if each node is read once instead of once per member; ends_sha256, the
    hash of the ids of the conversations that end there.  Without conversations there's no row.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    paths = keep(_paths(turns, ids))
    ends = paths.where("ends")
    # Whole sequences: equal conversations become one, which stands for all of them.
    sequences = ends.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    kept = keep(
        paths.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")
    )
    begun = kept.where(~F.col("ends")).select(*KEY).distinct()
    leaves = kept.where("ends").join(begun, KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owners = kept.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id")).groupBy("conv_id").agg(F.count("*").alias("owned"))
    placed = kept.join(leaves, "conv_id", "left").join(owners, "conv_id", "left")
    # The nodes that belong to a sequence are the last ones of its path.
    first_own = F.col("length") + 1 - F.coalesce("owned", F.lit(0))
    backwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    forwards = Window.partitionBy("conv_id").orderBy("depth")
    less = F.when(F.col("depth") >= first_own, 1).otherwise(0)
    below = F.sum(F.col("words") * (F.col("weight") - less)).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    own_child = (F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= first_own)
    above = [F.lag(f"key{i}").over(forwards).alias(f"above{i}") for i in (1, 2)]
    placed = placed.select("*", below.alias("below"), own_child.alias("own_child"), *above, (F.col("depth") == first_own).alias("tops"))
    nodes = placed.groupBy(*KEY).agg(
        F.min(F.struct("conv_id", "tops", "above1", "above2")).alias("owner"), F.sum("weight").alias("n_convs"),
        F.count_if("own_child").alias("n_children"), F.count("leaf").alias("n_leaves"), F.sum("below").alias("saved_tokens"),
    )
    nodes = keep(nodes.select("*", "owner.*").drop("owner"))
    named = _with_parents(nodes).join(_end_lists(ends), KEY, "left")
    nothing = hashlib.sha256(b"").hexdigest()
    return named.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
