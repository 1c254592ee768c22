"""Boilerplate lines: those that many distinct sites publish.

A sketch per line counts its distinct sites; sketches merge, so a line that a third of all
pages hold costs no more than any other.  Lines whose estimate is near the threshold are
counted exactly.  A document loses its boilerplate lines, however many, if text of its own
remains.  One made up of nothing else is a copy as a whole, and removal of duplicate documents
decides about it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue.llm.tables import keep, table

LEAST_SITES = 8
SKETCH_BITS = 10
# Estimates within this share of the threshold are counted again exactly; the sketch's error is a third of it.
NEAR = 0.1


def _bare(line: Column) -> Column:
    """Lines are compared without the white space around them."""
    return F.btrim(line, F.lit(" \t\r"))


def _key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def boilerplate_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """line: keys of the lines in ``docs`` (text and the site column) on at least ``least_sites`` sites.

    Blank lines never count, and rows without a site don't count as one.
    """
    lines = docs.select(F.col(site).cast("string").alias("site"), F.explode(F.split("text", "\n")).alias("text"))
    lines = lines.where("site is not null and btrim(text, ' \t\r') != ''").select("site", _key(F.col("text")).alias("line"))
    # One sketch per task and line leaves before the shuffle, so a line in most documents weighs no more than others.
    sites = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    sites = keep(sites.where(F.col("sites") >= least_sites * (1 - NEAR)))
    sure = F.col("sites") > least_sites * (1 + NEAR)
    # Only lines near the threshold are counted exactly; in the same way, one row per task, line and site.
    exact = lines.join(sites.where(~sure).select("line"), "line", "left_semi").distinct()
    exact = exact.groupBy("line").agg(F.count("*").alias("sites"))
    return sites.where(sure).select("line").union(exact.where(F.col("sites") >= least_sites).select("line"))


def without_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """struct column ``row`` with each row of ``docs`` as it was, its cleaned ``text`` and ``removed`` lines.

    A null text stays null.  Rows that repeat are treated alike.
    """
    common = boilerplate_lines(docs, site, least_sites)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("text_key"))
    lines = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.explode(F.split("text", "\n")).alias("text"))
    lines = lines.select("key", _key(F.col("text")).alias("line"))
    found = lines.join(common, "line").groupBy("key").agg(F.collect_set("line").alias("common"))
    parts = F.split("row.text", "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains("common", _key(x)))
    text = F.array_join(kept, "\n")
    joined = rows.join(found, F.col("text_key") == F.col("key"), "left")
    whole = F.col("common").isNull() | ~F.exists(kept, lambda x: _bare(x) != "")
    return joined.select(
        "row", F.when(whole, F.col("row.text")).otherwise(text).alias("text"),
        F.when(whole, 0).otherwise(F.size(parts) - F.size(kept)).alias("removed"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many were removed."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return without_boilerplate(docs).select("row.doc_id", "text", F.col("removed").cast("long").alias("n_removed"))


def without_common_lines(docs: DataFrame) -> DataFrame:
    """The documents with their cleaned texts; all rows and columns stay."""
    return without_boilerplate(docs).select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
