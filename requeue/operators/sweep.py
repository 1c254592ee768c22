"""Building blocks of the daily resend sweeps.

A sweep finds screening requests that got no answer, pairs each with the due
staged records of the same tax number, lets the first request to reach a
record claim it, caps the run and stamps what it sent.  Row by row this is a
nested loop that reads its own updates; here every step is a set operation:

* open requests: newest request of its tax number, inside the look-back
  window, of the sweep's type, unanswered, not from the excluded source;
* due records: the survivor rule first, then status, kind, source, update
  window and retry stamp;
* first claim: a record belongs to the earliest request that reaches it, so a
  record id is sent once per run, with all its rows of that tax number;
* cap: the first ``cap`` claims in a fixed order;
* gate: a looser count of the same pairs that allows or blocks the sweep.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.clock import ts_lit
from requeue.session import checkpoint_root
from requeue.functions.text import present
from requeue.operators.latest import gate_establishments, surviving_customers, surviving_establishments
from requeue.operators.predicates import (
    in_window,
    is_pending,
    is_retry_due,
    is_unanswered,
    keeps_source,
)
from requeue.settings import (
    COMPANY_KIND,
    COMPANY_TAX_TYPE,
    DEFAULT_SETTINGS,
    PERSON_KIND,
    PERSON_TAX_TYPE,
    Settings,
)


@dataclass(frozen=True)
class SweepSpec:
    """What distinguishes the three sweeps."""

    name: str
    stage: str  # "customers" or "establishments"
    tax_kind: int
    tax_type: str

    @property
    def establishment(self) -> bool:
        return self.stage == "establishments"


COMPANIES = SweepSpec("companies", "customers", COMPANY_KIND, COMPANY_TAX_TYPE)
PERSONS = SweepSpec("persons", "customers", PERSON_KIND, PERSON_TAX_TYPE)
ESTABLISHMENTS = SweepSpec("establishments", "establishments", COMPANY_KIND, COMPANY_TAX_TYPE)
SWEEPS = (COMPANIES, PERSONS, ESTABLISHMENTS)
SWEEPS_BY_NAME = {s.name: s for s in SWEEPS}

PAIR_COLUMNS = ["request_id", "request_ts", "tax_number", "entity_id", "origin", "org_id"]
REQUEST_ORDER = ["request_ts", "request_id", "tax_number"]

def _window_requests(log: DataFrame, as_of: str | datetime, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Requests in the look-back window, and the newest time of each tax number there."""
    window = log.filter(in_window("request_ts", as_of, settings) & present("tax_number"))
    newest = window.groupBy("tax_number").agg(F.max("request_ts").alias("request_ts"))
    return window, newest


def open_requests(log: DataFrame, as_of: str | datetime, tax_type: str,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Unanswered recent requests of one type that are the newest of their tax number.

    "Newest" is decided over every request of the tax number, before the type,
    source and answer filters, so a newer answered or excluded request hides
    older open ones.  Exact copies collapse to one row before the join.
    """
    window, newest = _window_requests(log, as_of, settings)
    candidates = (
        window.filter(
            (F.col("tax_type") == F.lit(tax_type)) & keeps_source("subsystem", settings) & is_unanswered()
        )
        .select("request_id", "tax_number", "request_ts", "subsystem")
        .distinct()
    )
    return candidates.join(newest, ["tax_number", "request_ts"], "left_semi").select(
        "request_id", "tax_number", "request_ts", "subsystem"
    )


def _gate_requests(log: DataFrame, as_of: str | datetime, tax_type: str, settings: Settings) -> DataFrame:
    """The gate's requests: as ``open_requests`` but any source, copies kept."""
    window, newest = _window_requests(log, as_of, settings)
    return window.filter((F.col("tax_type") == F.lit(tax_type)) & is_unanswered()).join(
        newest, ["tax_number", "request_ts"], "left_semi"
    )


def _record_filters(as_of: str | datetime, kind: int, settings: Settings):
    return (
        is_pending(settings)
        & (F.col("tax_kind") == F.lit(kind))
        & keeps_source("origin", settings)
        & is_retry_due(as_of, settings)
    )


def due_survivors(stage: DataFrame, spec: SweepSpec, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The rows among which a sweep looks for due records."""
    return surviving_establishments(stage, settings) if spec.establishment else surviving_customers(stage)


def due_customers(stage: DataFrame, as_of: str | datetime, kind: int,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Customer records a sweep may resend today; the survivor rule comes first."""
    return surviving_customers(stage).filter(
        _record_filters(as_of, kind, settings) & in_window("last_update_ts", as_of, settings)
    )


def due_establishments(stage: DataFrame, as_of: str | datetime,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return surviving_establishments(stage, settings).filter(
        _record_filters(as_of, COMPANY_KIND, settings) & in_window("last_update_ts", as_of, settings)
    )


def due_records(stage: DataFrame, as_of: str | datetime, spec: SweepSpec,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    if spec.establishment:
        return due_establishments(stage, as_of, settings)
    return due_customers(stage, as_of, spec.tax_kind, settings)


def _gate_records(stage: DataFrame, as_of: str | datetime, spec: SweepSpec, settings: Settings) -> DataFrame:
    survivors = gate_establishments(stage, settings) if spec.establishment else surviving_customers(stage)
    return survivors.filter(_record_filters(as_of, spec.tax_kind, settings))


def backlog_count(stage: DataFrame, log: DataFrame, as_of: str | datetime, spec: SweepSpec,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row, ``gate_count``: record-request pairs under the gate's looser filters.

    The pairs are counted, not built: each side is counted per tax number and
    the products are summed, so a hot tax number never expands into pairs.
    """
    requests = _gate_requests(log, as_of, spec.tax_type, settings).groupBy("tax_number").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    records = _gate_records(stage, as_of, spec, settings).groupBy("tax_number").agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return requests.join(records, "tax_number").agg(
        F.coalesce(F.sum(F.col("n_requests") * F.col("n_records")), F.lit(0)).cast("bigint").alias("gate_count")
    )


def gate_count(stage: DataFrame, log: DataFrame, as_of: str | datetime, spec: SweepSpec,
               settings: Settings = DEFAULT_SETTINGS) -> int:
    return int(backlog_count(stage, log, as_of, spec, settings).first()["gate_count"])


def retry_pairs(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Every open request with every due record of the same tax number."""
    return requests.select("request_id", "request_ts", "tax_number").join(
        records.select("tax_number", "entity_id", "origin", "org_id"), "tax_number"
    ).select(*PAIR_COLUMNS)


def first_claim(requests: DataFrame, records: DataFrame) -> DataFrame:
    """The pairs of the first request (by time, id, tax number) to reach each record id.

    Serving requests in that order and hiding every id once sent is the same
    as: each tax number offers its records to its own first request only (all
    its open requests reach the same records), and each id goes to the
    earliest of the offers it gets.  So no request-record product is built:
    one row per tax number, one lookup per record row, one small aggregate per
    id, and a semi-join back.
    """
    first = requests.groupBy("tax_number").agg(
        F.min(F.struct("request_ts", "request_id")).alias("f")
    ).select("tax_number", F.col("f.request_ts").alias("request_ts"), F.col("f.request_id").alias("request_id"))
    return earliest_offers(records.select("tax_number", "entity_id", "origin", "org_id").join(first, "tax_number"))


def earliest_offers(offers: DataFrame) -> DataFrame:
    """Of ``offers``, record rows with the first request of their tax number, those of each id's earliest request."""
    winners = offers.groupBy("entity_id").agg(
        F.min(F.struct(*REQUEST_ORDER)).alias("w")
    ).select(
        "entity_id",
        F.col("w.request_id").alias("request_id"),
        F.col("w.tax_number").alias("tax_number"),
    )
    return offers.join(winners, ["entity_id", "request_id", "tax_number"], "left_semi").select(*PAIR_COLUMNS)


def pair_order() -> list:
    return [F.col(c).asc_nulls_last() for c in PAIR_COLUMNS]


def cap_batch(claimed: DataFrame, cap: int | None) -> DataFrame:
    """The first ``max(0, cap)`` claims in pair order; ``None`` keeps all.

    Claims are range-partitioned in pair order and checkpointed; each partition
    keeps the rows that fall before the cut, given the row counts of the
    partitions before it.  No task gets more than its range.
    """
    if cap is None:
        return claimed
    n = max(0, int(cap))
    if n == 0:
        return claimed.limit(0)
    return _cut_sorted(claimed, n)


def _cut_sorted(claimed: DataFrame, n: int) -> DataFrame:
    spark = claimed.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = claimed.repartitionByRange(parts, *pair_order()).sortWithinPartitions(*pair_order()).checkpoint()
    part = F.spark_partition_id()
    counts = {r["p"]: r["n"] for r in ordered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return ordered
    before, offsets = 0, {}
    for p in sorted(counts):
        offsets[p] = before
        before += counts[p]
    offset_of = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    position = offset_of[part] + (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33))
    return ordered.filter(position < F.lit(n))


def stamp_retries(stage: DataFrame, sent: DataFrame, as_of: str | datetime,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Set ``retry_ts = as_of`` on every due row whose id was sent.

    Any origin, status, kind or tax number: the stamp goes by id.  Row count,
    columns and repeats are unchanged.
    """
    ids = sent.select("entity_id").distinct().withColumn("_sent", F.lit(True))
    hit = F.coalesce(F.col("_sent"), F.lit(False)) & is_retry_due(as_of, settings)
    stamped = stage.join(ids, "entity_id", "left")
    return stamped.select(
        *[
            F.when(hit, ts_lit(as_of)).otherwise(F.col("retry_ts")).alias("retry_ts")
            if c == "retry_ts"
            else F.col(c)
            for c in stage.columns
        ]
    )


def stamp_events(sent: DataFrame, as_of: str | datetime, seq: int) -> DataFrame:
    """One stamp per distinct sent record id, tagged with the sweep's place ``seq``."""
    return (
        sent.filter(F.col("entity_id").isNotNull())
        .select(F.col("entity_id").cast("bigint").alias("entity_id"))
        .distinct()
        .select("entity_id", F.lit(seq).cast("int").alias("seq"), ts_lit(as_of).alias("stamp_ts"))
    )


def _due_at(stamp: Column, run_ts: Column, settings: Settings) -> Column:
    """``is_retry_due`` for a stamp column and a run-time column."""
    if settings.retry_older_stamps:
        return stamp.isNull() | (F.to_date(stamp) < F.to_date(run_ts))
    return stamp.isNull() | (F.to_date(stamp) == F.date_sub(F.to_date(run_ts), 1))


def apply_stamps(stage: DataFrame, stamps: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The stage as it stands after a series of sweeps, given their ``stamp_events``.

    Equal to calling ``stamp_retries`` once per sweep in ``seq`` order, but
    the stage is read once and never rewritten: each id's few stamps (at most
    one per sweep) are gathered into a sorted array, joined to its rows and
    folded over ``retry_ts`` with the due rule, all in JVM expressions.
    """
    by_id = stamps.groupBy("entity_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "stamp_ts"))).alias("_stamps")
    )
    folded = F.aggregate(
        "_stamps",
        F.col("retry_ts"),
        lambda acc, s: F.when(_due_at(acc, s["stamp_ts"], settings), s["stamp_ts"]).otherwise(acc),
    )
    retry = F.when(F.col("_stamps").isNull(), F.col("retry_ts")).otherwise(folded)
    return stage.join(by_id, "entity_id", "left").select(
        *[retry.alias(c) if c == "retry_ts" else F.col(c) for c in stage.columns]
    )


def stamp_effects(stage: DataFrame, stamps: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(entity_id, seq, stamped_rows): how many rows of ``stage`` each of a series of stamps changed.

    A row takes a stamp only if it is due by then, given the stamps that it took before.
    """
    by_id = stamps.groupBy("entity_id").agg(F.array_sort(F.collect_list(F.struct("seq", "stamp_ts"))).alias("_stamps"))
    start = F.struct(F.col("retry_ts").alias("ts"), F.array().cast("array<int>").alias("taken"))
    taken = F.aggregate(
        "_stamps",
        start,
        lambda acc, s: F.when(
            _due_at(acc["ts"], s["stamp_ts"], settings),
            F.struct(s["stamp_ts"].alias("ts"), F.concat(acc["taken"], F.array(s["seq"])).alias("taken")),
        ).otherwise(acc),
        lambda acc: acc["taken"],
    )
    rows = stage.select("entity_id", "retry_ts").join(by_id, "entity_id").select("entity_id", F.explode(taken).alias("seq"))
    return rows.groupBy("entity_id", "seq").agg(F.count(F.lit(1)).alias("stamped_rows"))


def stamped_rows(stage: DataFrame, sent: DataFrame, as_of: str | datetime,
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The stage rows that ``stamp_retries`` changes."""
    ids = sent.select("entity_id").distinct()
    return stage.join(ids, "entity_id", "left_semi").filter(is_retry_due(as_of, settings))
