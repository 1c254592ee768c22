"""All stages from raw documents to packed sequences, on small tables that the test builds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from requeue.llm.word_codes import default_vocabulary

SCHEMA = "doc_id long, text string, source string, score string, live int"
FOOTER = "all rights reserved by the people who run these pages"
# A made-up credential.
SECRET = "a1B2c3D4e5F6g7H8i9J0k1L2m3"


def _words(random: np.random.Generator, count: int) -> str:
    return " ".join("".join(random.choice(list("abcdefghij"), 6)) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with one planted case for each stage, odd rows, and columns whose names the stages also use."""
    random = np.random.default_rng(3)
    texts = {i: f"{_words(random, 30)}\n{FOOTER}" for i in range(120)}
    # Insults are made up for the test.
    texts |= {i: f"you are a stupid idiot {_words(random, 8)}" for i in range(200, 260)}
    copied = _words(random, 80)
    texts |= {300: copied, 301: copied + " end", 302: copied.upper(), 310: f"{_words(random, 20)} key {SECRET} end", 320: None, 321: "", 322: "\n \t"}
    texts[330] = _words(random, 20_000)
    rows = [(i, text, f"site{i % 20}" if i != 321 else None, "kept", None) for i, text in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    # One row stands twice.
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 260)) for i in texts if i < 260]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_acts_on_what_the_last_one_left(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == columns and docs.where("score = 'kept'").count() == docs.count()
            left[name] = [(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()]

    clean = {*range(120), 300, 301, 302, 310, 320, 321, 322, 330}
    assert {i for i, _ in left["toxicity"]} == clean and len(left["toxicity"]) == len(clean) + 1
    assert len(left["line dedup"]) == len(clean) + 1 and not any(FOOTER in (text or "") for _, text in left["line dedup"])
    assert {i for i, _ in left["near-copies"]} == clean - {301, 302}
    texts = dict(left["secrets"])
    assert SECRET not in texts[310] and texts[310].endswith(" key [secret] end") and texts[320] is None
    assert {i: t for i, t in left["secrets"] if i != 310} == {i: t for i, t in left["near-copies"] if i != 310}

    library = Tokenizer.from_file(default_vocabulary())
    expected = {i: len(library.encode(text or "", add_special_tokens=False).ids) + 1 for i, text in texts.items()}
    expected[5] *= 2
    packed = {row.doc_id: row.tokens for row in docs.groupBy("doc_id").agg(F.sum("length").alias("tokens")).collect()}
    assert packed == expected


def test_empty_tables_give_no_sequences(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
