"""Quality scores of texts: a short list of weighted rules over simple statistics.

Small trees are grown on labelled texts.  Each path from a root to a node is a rule: a few bounds
on statistics that hold together.  A logistic regression with a lasso penalty keeps the rules
that matter and weights them.  The result is a plain Spark column expression over the statistics, and
the rules can be read (``str`` of a ``RuleModel``).

The statistics are shares and rates that mean the same for short and long texts.  Null and empty
texts have the same statistics, and so the same score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from requeue.llm.tables import keep, table

# At most so many labelled texts are used to grow trees and weight rules.
FIT_ROWS = 20_000
TREES, DEPTH, PENALTY = 30, 3, 0.001
THRESHOLD = 0.3

STATISTICS = [
    "log_words", "word_length", "capital_share", "sign_share", "digit_share", "doubled_signs",
    "distinct_words", "distinct_lines", "sentence_ends",
]
# What each byte of UTF-8 text is: 1 capital, 2 sign, 3 digit, 0 anything else.
CAPITAL, SIGN, DIGIT = 1, 2, 3
BYTE_KINDS = np.zeros(256, np.uint8)
for _byte in range(33, 127):
    _char = chr(_byte)
    BYTE_KINDS[_byte] = CAPITAL if _char.isupper() else DIGIT if _char.isdigit() else 0 if _char.isalpha() else SIGN


def text_statistics(text: bytes) -> list[float]:
    """STATISTICS of a text in UTF-8."""
    letters = np.frombuffer(text, np.uint8)
    kinds = BYTE_KINDS[letters]
    found = np.bincount(kinds, minlength=4)
    signs = kinds == SIGN
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    size, many = max(1, len(text)), max(1, len(words))
    ends = sum(map(text.count, (b".", b"!", b"?")))
    return [
        math.log1p(len(words)), size / many, found[CAPITAL] / size, found[SIGN] / size, found[DIGIT] / size,
        np.count_nonzero(signs[1:] & signs[:-1]) / many, len(set(words)) / many, len(set(lines)) / max(1, len(lines)), ends / many,
    ]


@arrow_udf(ArrayType(DoubleType()))
def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([text_statistics(text.as_py() or b"") for text in batch], pa.list_(pa.float64()))


def statistics_of(text: str) -> Column:
    return statistics(F.col(text).cast("binary")).alias("stats")


@dataclass(frozen=True, order=True)
class Rule:
    """Bounds that hold together: statistic number, lowest value (excluded), highest value."""

    bounds: tuple[tuple[int, float, float], ...]

    def holds(self) -> Column:
        parts = []
        for number, low, high in self.bounds:
            value = F.col("stats")[number]
            parts += [value > low] if low > -math.inf else []
            parts += [value <= high] if high < math.inf else []
        return reduce(Column.__and__, parts)

    def __str__(self) -> str:
        return " and ".join(f"{low:.3g} < {STATISTICS[n]} <= {high:.3g}" for n, low, high in self.bounds)


def rules_of(trees: str) -> list[Rule]:
    """The distinct rules for all nodes below the roots, from the text form of a tree model."""
    rules, path = set(), []
    for line in trees.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        if not (step := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)):
            continue
        indent, number, sign, value = len(step[1]), int(step[2]), step[3], float(step[4])
        path = [part for part in path if part[0] < indent] + [(indent, number, sign, value)]
        bounds: dict[int, tuple[float, float]] = {}
        for _, number, sign, value in path:
            low, high = bounds.get(number, (-math.inf, math.inf))
            bounds[number] = (low, min(high, value)) if sign == "<=" else (max(low, value), high)
        rules.add(Rule(tuple((n, *ends) for n, ends in sorted(bounds.items()))))
    return sorted(rules)


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The chance that a text is good, from its column ``stats``."""
        parts = [F.when(rule.holds(), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join([f"{self.intercept:+.2f}", *(f"{weight:+.2f} if {rule}" for rule, weight in rules)])


def _constant(share: float) -> RuleModel:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return RuleModel(math.log(share / (1 - share)), {})


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> RuleModel:
    """Rules and weights from at most ``rows`` of ``labels`` (doc_id, quality).

    The rows are picked by a hash of doc_id, the same at every run.  If all have one label, there are
    no rules and every text gets the same score; without any label that is 0.5.
    """
    # At most ``rows`` small rows, so a broadcast is safe and the texts aren't shuffled.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = labelled.select(statistics_of("text"), F.col("quality").cast("double").alias("quality"))
    sample = keep(sample.withColumn("features", array_to_vector("stats")))
    counts = {row.quality: row["count"] for row in sample.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return _constant(next(iter(counts), 0.5))
    trees = RandomForestClassifier(
        labelCol="quality", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=7
    ).fit(sample)
    rules = rules_of(trees.toDebugString)
    if not rules:
        return _constant(counts.get(1.0, 0) / sum(counts.values()))
    held = keep(sample.select("quality", array_to_vector(F.array(*[rule.holds().cast("double") for rule in rules])).alias("rules")))
    lasso = LogisticRegression(featuresCol="rules", labelCol="quality", elasticNetParam=1.0, regParam=PENALTY).fit(held)
    weights = {rule: float(weight) for rule, weight in zip(rules, lasso.coefficients.toArray(), strict=True) if weight}
    return RuleModel(float(lasso.intercept), weights)


def score(docs: DataFrame, model: RuleModel) -> DataFrame:
    """struct column ``row`` with each row of ``docs`` and its quality ``score`` from 0 to 1."""
    rows = docs.select(F.struct("*").alias("row"), statistics_of("text"))
    return rows.select("row", model.score().alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for tests: a fifth of all by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labels that aren't held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).where("quality in (0, 1)")
    model = fit(docs, labels.groupBy("doc_id").agg(F.max("quality").alias("quality")))
    return score(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
