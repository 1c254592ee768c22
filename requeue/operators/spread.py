"""Ranks and joins whose work stays spread over the tasks, however many rows one key holds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requeue.session import stored

# A key with more than this fraction of all rows is busy; there can't be more busy keys than this number.
BUSY_FRACTION = 1000
# Rows that a task can sort, join and count at once in a few hundred MB.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks among which to deal rows of these tables, so that longer tables mean more tasks, not larger ones."""
    usual = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, *(math.ceil(rows.count() / ROWS_PER_TASK) for rows in tables))


def in_ranges(rows: DataFrame, *order: str, parts: int | None = None) -> DataFrame:
    """The same rows, stored in ranges of ``order``; ``part`` numbers the ranges in that order.

    Rows that are equal in all these columns lie in the same range.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))


def running_totals(rows: DataFrame, key: str, value: str, count: str, parts: int) -> DataFrame:
    """``rows`` with ``upto``, the sum of ``count`` over the key's rows up to this value, and ``total`` over all of them.

    Each of ``parts`` ranges adds up its own rows; only one sum per key and range is carried on to later ranges.
    """
    ranges = in_ranges(rows, key, value, parts=parts)
    of_key = Window.partitionBy(key)
    earlier = of_key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy(key, "part").agg(F.sum(count).alias("sum")).select(
        key, "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"), F.sum("sum").over(of_key).alias("total")
    )
    here = F.sum(count).over(Window.partitionBy(key, "part").orderBy(value))
    return ranges.repartition(parts, key, "part").join(carried, [key, "part"]).withColumn("upto", F.col("before") + here).drop("before", "part")


def join_spread(rows: DataFrame, keyed: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows``, about ``total`` of them, with ``keyed``, which has one row per key.

    The entries of busy keys are sent to every task, so their rows stay where they are.  All
    other rows meet their key by hash.
    """
    busy = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * BUSY_FRACTION > total).select(key)
    few = keyed.join(F.broadcast(busy), key, "left_semi")
    rest = rows.join(F.broadcast(busy), key, "left_anti")
    return rows.join(F.broadcast(few), key).unionByName(rest.join(keyed, key))
