"""Table access and lineage cuts shared by the operators of this package."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.session import checkpoint_root

BUSY_SHARE = 1000
# Bits that tell which keys may be in a set; with as many words of 64 bits as this allows, they take about 10 MB.
KEY_BITS = 1 << 24


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and stored in the session's shared checkpoint folder."""
    spark = frame.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


def joined_evenly(rows: DataFrame, keyed: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row per key and the key's number of rows as ``degree``.

    A key with more than one in ``BUSY_SHARE`` of the ``total`` rows is one of a few.  Those are sent to
    every task, so that their rows stay where they are; all other rows meet their key by hash.
    """
    busy = F.col("degree") * BUSY_SHARE > total
    few = F.broadcast(keyed.where(busy).drop("degree"))
    rest = rows.join(few, key, "left_anti").join(keyed.where(~busy).drop("degree"), key)
    return rows.join(few, key).unionByName(rest)


def _with_guess(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``likely``, which is true for every row whose ``key`` is in ``keys``, and for few others.

    Each key sets one of ``KEY_BITS`` bits.  Only these are sent to every task, so that no row has to move.
    """
    bit = lambda of: F.pmod(F.xxhash64(of), F.lit(KEY_BITS))
    words = keys.select(bit(key).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
    guessed = rows.withColumn("word", F.shiftright(bit(key), 6)).join(F.broadcast(words), "word", "left")
    likely = F.coalesce(F.getbit("bits", (bit(key) % 64).cast("int")) == 1, F.lit(False))
    return guessed.select(*rows.columns, likely.alias("likely"))


def joined_with_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join of large ``rows`` with ``few``, which names few of their keys; most other rows stay where they are."""
    return _with_guess(rows, key, few).where("likely").drop("likely").join(few, key)


def without_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``few``, or is null; most of them stay where they are."""
    guessed = _with_guess(rows, key, few)
    checked = guessed.where("likely").join(few, key, "left_anti").select(*rows.columns)
    return guessed.where("not likely").select(*rows.columns).unionByName(checked)


Batch = TypeVar("Batch")


def _return_memory() -> None:
    """Hand what Arrow and the C library (if it is glibc) keep of freed memory back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def with_memory_returned(batches: Iterable[Batch]) -> Iterator[Batch]:
    """The same batches; what the work on each has freed goes back to the system, as workers outlive their tasks."""
    for batch in batches:
        yield batch
        del batch
        _return_memory()
