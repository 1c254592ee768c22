"""Secrets in texts, told apart by how widely each value is spread.

Three known forms are always reported.  Other long mixed strings are only candidates: the
whole corpus decides.  A value that many owners publish is an example that people copy; one
that stays with few owners looks like a live credential.  All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requeue.llm.tables import keep, table

# Known forms: name, pattern, group that holds the value, least characters of that group.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMS = [("assign", ASSIGNED, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24)]
# Long strings with letters and digits.
CANDIDATE = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{24,}"
# Owners from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 5
FORMS = [*KNOWN_FORMS, ("candidate", CANDIDATE, 0, 24)]
MASK = "[secret]"


def _pieces(text: Column, pattern: str) -> Column:
    """Each of the pattern's leftmost matches that don't overlap, with the number of characters since the last one."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(hits.alias("hit"), F.split(text, pattern, -1).alias("gap"))
    pieces = F.transform(pairs, lambda p: F.struct(F.length(p["gap"]).alias("gap"), p["hit"].alias("hit")))
    # The stretch after the last match has none of its own.
    return F.when(text.rlike(pattern), F.filter(pieces, lambda p: p["hit"].isNotNull()))


def _spans(found: DataFrame) -> DataFrame:
    """One row per span: row, owner, repository, form, kind, start, end, value.

    A match's place is the sum of the lengths before it, so time grows in proportion to the
    matches, however many a text has.  Short values are dropped.
    """
    parts = []
    for number, (kind, pattern, group, least) in enumerate(FORMS):
        rows = found.select("row", "owner", "repository", F.posexplode(f"pieces_{kind}").alias("place", "piece"))
        value = F.regexp_extract("piece.hit", pattern, group) if group else F.col("piece.hit")
        parts.append(rows.select(
            "row", "owner", "repository", F.lit(number).alias("form"), F.lit(kind).alias("kind"), "place", "piece",
            value.alias("value"), (F.length(value) >= least).alias("long_enough"),
        ))
    in_order = Window.partitionBy("row", "form").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("piece.gap") + F.length("piece.hit")).over(in_order).cast("int")
    spans = reduce(DataFrame.unionByName, parts).withColumn("end", end).where("long_enough")
    return spans.select(
        "row", "owner", "repository", "form", "kind", (F.col("end") - F.length("piece.hit")).alias("start"), "end", "value"
    )


def _apart(spans: DataFrame) -> DataFrame:
    """``spans`` without the candidates that overlap a known form."""
    known = F.col("kind") != "candidate"
    onward, backward = (
        Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        for order in (F.asc("start"), F.desc("start"))
    )
    before = F.max(F.when(known, F.col("end"))).over(onward)
    after = F.min(F.when(known, F.col("start"))).over(backward)
    clear = (F.coalesce(before, F.lit(0)) <= F.col("start")) & F.coalesce(after >= F.col("end"), F.lit(True))
    return spans.withColumn("clear", clear).where(known | F.col("clear")).drop("clear")


def secret_spans(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS
) -> DataFrame:
    """doc_id, text_key, spans for each row of ``docs``.

    ``spans`` holds all known forms and the candidates that look live, each with its value's number
    of repositories and owners and with ``live``: fewer than ``example_owners`` owners have the
    value.  They are in the order of start, then of the forms as listed.  ``text_key`` is a
    hash of the text, by which decisions are joined back.  A null text is empty; a null owner or
    repository counts as one of its own.  Long texts are searched whole, and their spans sorted
    by Spark, which spills what doesn't fit.
    """
    text = F.coalesce("text", F.lit(""))
    found = keep(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64(text).alias("text_key"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        *(_pieces(text, pattern).alias(f"pieces_{kind}") for kind, pattern, _, _ in FORMS),
    ))
    each = _apart(_spans(found)).withColumn("value_key", F.sha2(F.col("value").cast("binary"), 256))
    by_owner = each.groupBy("value_key", "owner").agg(F.count_distinct("repository").alias("repositories"))
    spread = by_owner.groupBy("value_key").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners")
    )
    judged = each.join(spread, "value_key").withColumn("live", F.col("owners") < example_owners)
    judged = judged.where("live or kind != 'candidate'")
    one = F.struct("start", "form", "kind", "end", "value", "repositories", "owners", "live")
    judged = judged.groupBy("row").agg(F.sort_array(F.collect_list(one)).alias("spans"))
    return found.select("row", "doc_id", "text_key").join(judged, "row", "left").select(
        "doc_id", "text_key", F.coalesce("spans", F.array()).alias("spans")
    )


def listed(found: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all secrets lie."""
    found = secret_spans(table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "candidate")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(form[0]).alias(f"n_{form[0]}") for form in KNOWN_FORMS),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with ``MASK`` in place of each span's value, which ends the span; all else stays."""

    def step(state: Column, span: Column) -> Column:
        start = span["end"] - F.length(span["value"])
        between = F.substring(text, state["at"] + 1, start - state["at"])
        further = F.struct(span["end"].alias("at"), F.concat(state["text"], between, F.lit(MASK)).alias("text"))
        # A value that begins in the one before it only makes that one longer.
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text"))
        return F.when(start >= state["at"], further).otherwise(longer)

    by_start = F.array_sort(spans, lambda a, b: (a["end"] - F.length(a["value"])) - (b["end"] - F.length(b["value"])))
    done = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step)
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))


def without_live_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each live-looking secret replaced by ``[secret]``; all columns and rows stay."""
    live = F.filter("spans", lambda s: s["live"])
    found = secret_spans(docs).select(F.col("doc_id").alias("id"), "text_key", live.alias("live")).where(F.size("live") > 0)
    found = found.dropDuplicates(["id", "text_key"])
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("text_key"))
    clean = F.when(F.col("live").isNull(), F.col("row.text")).otherwise(_masked(F.col("row.text"), F.col("live")))
    return rows.join(found, same, "left").select(F.col("row").withField("text", clean).alias("row")).select("row.*")
