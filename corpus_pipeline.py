"""From raw documents to training sequences, in stages that each read what the last one wrote.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but the last keep the
columns of ``documents``: toxic documents go, boilerplate lines go, one document of each
group of near-copies stays, live-looking secrets are masked, and the rest is packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from requeue.llm import common_lines, near_copies, packing, secret_spread, toxicity
from requeue.llm.tables import table
from requeue.llm.word_codes import default_vocabulary, send_vocabulary
from requeue.session import default_output_root, new_run_id


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.without_toxic(spark, docs, tables_dir)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return common_lines.without_common_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_copies.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secret_spread.without_live_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    files = send_vocabulary(spark, default_vocabulary())
    return packing.pack(docs, files, packing.END_OF_DOCUMENT)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near-copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; each stage's rows are kept in the shared output folder."""
    folder = f"{default_output_root(spark)}/{new_run_id('corpus')}"
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
