"""Staged records grouped by the tax numbers that they share, directly or through other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requeue.functions.text import digits_only
from requeue.operators.spread import join_spread
from requeue.session import stored


def _lowest_neighbour(links: DataFrame, total: int) -> DataFrame:
    """Each link's ``a`` replaced by the smallest node among ``a`` and everything linked to it: (node, low)."""
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return join_spread(links, lowest, "a", total)


def connected(links: DataFrame) -> DataFrame:
    """(node, first): the smallest node that each linked node can reach; smallest nodes themselves are left out.

    ``links`` has the columns a and b of any type that can be ordered.  In turns, each node hands
    its larger neighbours, then its smaller ones, to the smallest of them.  The number of turns grows with
    the logarithm of a group's size, and links never become more than twice as many.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("first"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _lowest_neighbour(both, state[0]).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct())
        smaller = _lowest_neighbour(larger, state[0]).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(smaller.filter("a != b").distinct())


def record_groups(customers: DataFrame, establishments: DataFrame) -> DataFrame:
    """Each record with the first record, the size and the number of tax numbers of its group.

    A record is an id within its stage, with the tax numbers of all its rows.  Numbers are compared by
    their digits; those without a digit other than zero link nothing.  Rows without an id are no records.
    """
    digits = digits_only("tax_number")
    # Customers come before establishments, as their names do.
    of_stage = lambda name, stage: stage.filter(F.col("entity_id").isNotNull()).select(
        F.struct(F.lit(name).alias("stage"), "entity_id").alias("record"), F.when(digits.rlike("[1-9]"), digits).alias("number")
    )
    rows = stored(of_stage("customer", customers).unionByName(of_stage("establishment", establishments)).distinct())
    total = rows.count()

    # One link per row, to the first record with the same number, says as much as links between all of them.
    numbered = rows.filter(F.col("number").isNotNull())
    holders = stored(numbered.groupBy("number").agg(F.min("record").alias("holder")))
    links = join_spread(numbered, holders, "number", total).select(F.col("record").alias("a"), F.col("holder").alias("b"))
    groups = connected(links).withColumnRenamed("node", "record")
    placed = stored(
        rows.select("record").distinct().join(groups, "record", "left").select("record", F.coalesce("first", "record").alias("first"))
    )

    numbers = holders.join(placed, F.col("holder") == F.col("record")).select("first", F.lit(0).alias("records"), F.lit(1).alias("numbers"))
    sizes = placed.select("first", F.lit(1).alias("records"), F.lit(0).alias("numbers")).unionByName(numbers).groupBy("first").agg(
        F.sum("records").alias("records"), F.sum("numbers").alias("tax_numbers")
    )
    return join_spread(placed, sizes, "first", total).select(
        "record.stage", "record.entity_id", F.col("first.stage").alias("group_stage"),
        F.col("first.entity_id").alias("group_entity_id"), "records", "tax_numbers",
    )
