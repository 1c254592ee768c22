"""Comparison of all rows within a group, cut into tiles that tasks can share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tiles(rows: DataFrame, group: list[str], node: str, weight: Column, tile_weight: int) -> DataFrame:
    """Each row once for every tile it belongs to, with the columns block, low and high.

    A group's rows fall into blocks of about ``tile_weight`` in total, by a hash of ``node``.
    The rows of tile (low, high) are those of the two blocks; for low = high, those of one.
    So every pair of a group's rows meets in one tile, and a large group becomes many tiles
    instead of one large task.
    """
    blocks = rows.groupBy(*group).agg(F.ceil(F.sum(weight) / tile_weight).cast("int").alias("blocks"))
    placed = rows.join(blocks, group).withColumn("blocks", F.greatest("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64(node), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return paired.select(
        *rows.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
