"""Toxicity scores of texts: boosted trees over a few dense features, with calibrated output.

The features are rates that hold for texts of any length: words of a lexicon, words that
match it only once their disguise is removed, second-person words close to those, capitals
and punctuation.  The lexicon is a short public list of insults plus words that the labelled
texts show to be typical of toxic ones.  Trees and calibration learn from separate rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from requeue.llm.tables import keep, table, with_memory_returned

# Common insults in English, German, French and Spanish.
INSULTS = """
idiot idiots stupid moron morons loser losers scum trash pathetic worthless disgusting clown dumb fool fools
imbecile retard bastard jerk creep ugly filth vermin
dumm dummkopf trottel depp arschloch abschaum blödmann versager widerlich erbärmlich
crétin connard imbécile abruti salaud ordure débile minable dégoûtant
idiota estúpido estúpida imbécil tonto tonta basura asqueroso patético escoria
""".split()
SECOND_PERSON = """
you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre vos usted tú ti tus
""".split()
# Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("01345789@$!|", "oieastbgasii")
FIT_ROWS = 20_000
LEAST_TOXIC_TEXTS = 5
# A learned word is at least so many times as frequent among toxic texts as among others.
LEAST_RATIO = 20
NEAR_WORDS = 5
THRESHOLD = 0.3
PLAIN, INSULT, DISGUISED, PERSON = range(4)
KNOWN_WORDS = 150_000


def bare(word: str) -> str:
    """A word in lower case without the signs around it."""
    return word.lower().strip("""!"#$%&'()*+,-./:;<=>?@[]^_`{|}~«»“”„¿¡…""")


class WordKinds(dict):
    """The kind of each word as written; works it out once per word."""

    def __init__(self, lexicon: Iterable[str]) -> None:
        super().__init__()
        self.lexicon, self.persons = frozenset(lexicon), frozenset(SECOND_PERSON)

    def __missing__(self, word: str) -> int:
        plain = bare(word)
        kind = INSULT if plain in self.lexicon else PERSON if plain in self.persons else PLAIN
        if kind == PLAIN and not plain.isalpha():
            letters = "".join(filter(str.isalpha, plain.translate(DISGUISE)))
            kind = DISGUISED if letters in self.lexicon or "".join(filter(str.isalpha, plain)) in self.lexicon else PLAIN
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = kind
        return kind


def text_features(text: str | None, kinds: WordKinds) -> list[float]:
    """Dense features of a text; all are 0 for a null or empty one."""
    text = text or ""
    words = text.split()
    found = np.frombuffer(bytes(map(kinds.__getitem__, words)), np.uint8)
    letters = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    total, size = max(1, len(words)), max(1, int(letters.sum()))
    hits = np.flatnonzero((found == INSULT) | (found == DISGUISED))
    persons = np.flatnonzero(found == PERSON)
    near = 0
    if len(hits) and len(persons):
        at = np.searchsorted(persons, hits)
        gaps = np.minimum(np.abs(persons[np.minimum(at, len(persons) - 1)] - hits), np.abs(persons[np.maximum(at - 1, 0)] - hits))
        near = int((gaps <= NEAR_WORDS).sum())
    capitals, signs = int(letters[65:91].sum()), int(letters[33:48].sum() + letters[58:65].sum() + letters[91:97].sum() + letters[123:127].sum())
    disguised = int((found == DISGUISED).sum())
    return [
        len(hits) / total, math.log1p(len(hits)), disguised / total, near / total, len(persons) / total,
        capitals / size, signs / size, int(letters[33] + letters[63]) / size, math.log1p(len(words)),
    ]


def features(text: Column, lexicon: list[str]) -> Column:
    """The feature vector of a text column."""

    @arrow_udf("array<double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = WordKinds(lexicon)
        for batch in with_memory_returned(batches):
            yield pa.array([text_features(value.as_py(), kinds) for value in batch], pa.list_(pa.float64()))

    return array_to_vector(measured(text))


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's toxic and other texts that hold each word."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            for word in set(map(bare, (text.as_py() or "").split())):
                counts.setdefault(word, [0, 0])[toxic] += 1
        rows = [(word, *n) for word, n in counts.items() if word]
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["word", "clean", "toxic"])


def learned_words(labelled: DataFrame) -> list[str]:
    """Words typical of the toxic texts in ``labelled`` (text, toxic)."""
    sizes = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    counted = labelled.select("text", "toxic").mapInArrow(_distinct_words, "word string, clean long, toxic long")
    counted = counted.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = (F.col("toxic") / max(1, sizes.get(1, 0))) / ((F.col("clean") + 1) / max(1, sizes.get(0, 0)))
    typical = counted.where(F.col("toxic") >= LEAST_TOXIC_TEXTS).where(ratio >= LEAST_RATIO)
    return [row.word for row in typical.select("word").collect()]


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> tuple[list[str], PipelineModel | None, float]:
    """Lexicon, model and the share of toxic texts, from at most ``rows`` of ``labels`` (doc_id, toxic).

    The rows are picked by a hash of doc_id, the same at every run.  Where a class has no row,
    there's no model, and the share is the score of every text.
    """
    # At most ``rows`` small rows, so a broadcast is safe and the texts aren't shuffled.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    part = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(4))
    sample = keep(
        labelled.where("text is not null").select("text", F.col("toxic").cast("int").alias("toxic"), (part == 0).alias("calibrates"))
    )
    classes = {(row.calibrates, row.toxic): row["count"] for row in sample.groupBy("calibrates", "toxic").count().collect()}
    toxic = sum(n for (_, label), n in classes.items() if label)
    share = toxic / max(1, sum(classes.values()))
    if len(classes) < 4:
        return INSULTS, None, share
    lexicon = sorted({*INSULTS, *learned_words(sample.where("not calibrates"))})
    measured = keep(sample.select(features(F.col("text"), lexicon).alias("features"), F.col("toxic").cast("double").alias("toxic"), "calibrates"))
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=15, maxDepth=3, seed=7)
    trees = trees.fit(measured.where("not calibrates"))
    scored = _with_margin(trees.transform(measured.where("calibrates")))
    steps = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(scored.select("margin", "toxic"))
    return lexicon, PipelineModel([trees, steps]), share


def _with_margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("margin", vector_to_array("probability")[1])


def score(docs: DataFrame, model: tuple[list[str], PipelineModel | None, float]) -> DataFrame:
    """struct column ``row`` with each row of ``docs`` and its toxicity ``score`` from 0 to 1."""
    lexicon, stages, share = model
    rows = docs.select(F.struct("*").alias("row"))
    if stages is None:
        return rows.withColumn("score", F.lit(float(share)))
    trees, steps = stages.stages
    measured = rows.withColumn("features", features(F.col("row.text"), lexicon))
    scored = steps.transform(_with_margin(trees.transform(measured)))
    return scored.select("row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for tests: a fourth of all by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> tuple[list[str], PipelineModel | None, float]:
    """A model from the labelled documents that aren't held out."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).where("toxic in (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit(docs, labels)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit_documents(spark, docs, tables_dir))
    return scored.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose score stays below the threshold, with all their columns."""
    return score(docs, fit_documents(spark, docs, tables_dir)).where(F.col("score") < THRESHOLD).select("row.*")
