"""What the unanswered backlog looks like: its age, why records wait, and when they come due.

All of it rests on one fact: the requests of a tax number that can be open share the newest
request time of that number.  So a tax number's state is one small row, and records are looked
up by it instead of being paired with requests.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requeue.functions.clock import date_lit, midnight, run_day, ts_lit, window_start
from requeue.functions.text import present
from requeue.operators.latest import latest_recent_requests, latest_requests, surviving_customers, surviving_establishments
from requeue.operators.predicates import is_pending, is_stale_stamp, is_unanswered, keeps_source
from requeue.operators.sweep import (
    PAIR_COLUMNS, SWEEPS, SweepSpec, cap_batch, due_records, first_claim, gate_count, open_requests,
)
from requeue.session import stored
from requeue.settings import COMPANY_TAX_TYPE, DEFAULT_SETTINGS, PERSON_TAX_TYPE, Settings

TAX_TYPES = (COMPANY_TAX_TYPE, PERSON_TAX_TYPE)


def open_parties(log: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(tax_type, tax_number, request_ts, requests): newest requests that are open, of any age.

    Copies of a request count once.
    """
    newest = latest_requests(log).filter(
        F.col("tax_type").isin(*TAX_TYPES) & keeps_source("subsystem", settings) & is_unanswered()
    )
    once = newest.select("tax_type", "tax_number", "request_ts", "request_id").distinct()
    return once.groupBy("tax_type", "tax_number").agg(F.max("request_ts").alias("request_ts"), F.count(F.lit(1)).alias("requests"))


def backlog_age(customers: DataFrame, establishments: DataFrame, log: DataFrame, as_of: str | datetime,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Open newest requests per type and request day, with the due records that share their tax numbers.

    A record counts once a day, however many requests, rows or tax numbers lead to it.
    """
    parties = stored(open_parties(log, settings).withColumn("request_day", F.to_date("request_ts")))
    days = parties.groupBy("tax_type", "request_day").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("parties")
    )
    due = reduce(DataFrame.unionByName, [
        due_records(establishments if spec.establishment else customers, as_of, spec, settings).select(
            F.lit(spec.stage).alias("stage"), F.lit(spec.tax_type).alias("tax_type"), "tax_number", "entity_id"
        )
        for spec in SWEEPS
    ]).distinct()
    reached = due.join(parties, ["tax_type", "tax_number"]).select("stage", "tax_type", "request_day", "entity_id").distinct()
    of_stage = lambda stage: F.count_if(F.col("stage") == stage)
    reached = reached.groupBy("tax_type", "request_day").agg(
        of_stage("customers").alias("due_customers"), of_stage("establishments").alias("due_establishments")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return days.join(reached, ["tax_type", "request_day"], "left").select(
        "tax_type", "request_day", F.date_diff(date_lit(run_day(as_of)), "request_day").alias("age_days"),
        "requests", "parties", zero("due_customers"), zero("due_establishments"),
    )


def due_periods(customers: DataFrame, establishments: DataFrame, log: DataFrame,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The first and last day on which a sweep could resend each pending record, from any day on.

    A record and its request each stay in the look-back window for a fixed number of days.  Within
    that time an unstamped record is due every day (``first_day`` is NULL), a stamped one on the day
    after its stamp only, or from then on with the ``retry_older_stamps`` correction.
    """
    parties = open_parties(log, settings).select("tax_type", "tax_number", "request_ts")
    window_end = lambda column: F.date_add(F.to_date(column), settings.look_back_days)

    def of_sweep(spec: SweepSpec) -> DataFrame:
        stage = surviving_establishments(establishments, settings) if spec.establishment else surviving_customers(customers)
        return stage.filter(
            is_pending(settings) & (F.col("tax_kind") == spec.tax_kind) & keeps_source("origin", settings)
            & F.col("last_update_ts").isNotNull()
        ).select(F.lit(spec.name).alias("sweep"), F.lit(spec.tax_type).alias("tax_type"), "*")

    records = reduce(DataFrame.unionByName, map(of_sweep, SWEEPS)).join(parties, ["tax_type", "tax_number"])
    first_day = F.date_add(F.to_date("retry_ts"), 1)
    limit = F.least(window_end("last_update_ts"), window_end("request_ts"))
    last_day = limit if settings.retry_older_stamps else F.least(limit, F.coalesce(first_day, limit))
    periods = records.select(
        "sweep", "entity_id", "tax_number", "origin", "org_id", first_day.alias("first_day"), last_day.alias("last_day")
    )
    return periods.filter("first_day is null or first_day <= last_day")


def party_states(log: DataFrame, as_of: str | datetime, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(tax_number, answered, open_types): whether a newest request has an answer, and the types of the open ones."""
    unanswered = is_unanswered()
    newest = F.col("request_ts").isNotNull()
    recent = F.col("request_ts") >= ts_lit(window_start(as_of, settings.look_back_days))
    # The greatest (time, flag) tells whether the flag holds for any of the newest requests.
    at_newest = lambda flag: F.coalesce(F.max(F.struct("request_ts", (newest & flag).alias("flag")))["flag"], F.lit(False))
    is_open = [
        at_newest(F.coalesce(recent & unanswered & keeps_source("subsystem", settings) & (F.col("tax_type") == t), F.lit(False)))
        for t in TAX_TYPES
    ]
    return log.filter(present("tax_number")).groupBy("tax_number").agg(
        at_newest(~unanswered).alias("answered"), *[flag.alias(f"open_{t}") for t, flag in zip(TAX_TYPES, is_open)]
    )


def _sweep_marks(stage: DataFrame, recent: DataFrame, as_of: str | datetime, spec: SweepSpec, cap: int,
                 settings: Settings) -> DataFrame:
    """Records that a sweep claims without a cap, each once, and whether they are sent with it."""
    claimed = stored(first_claim(
        open_requests(recent, as_of, spec.tax_type, settings), due_records(stage, as_of, spec, settings)
    ).select(*PAIR_COLUMNS))
    both = claimed.withColumn("sent", F.lit(False)).unionByName(cap_batch(claimed, cap).withColumn("sent", F.lit(True)))
    return both.groupBy(F.lit(spec.name).alias("sweep"), "entity_id", "origin", "org_id", "tax_number").agg(
        F.max("sent").alias("sent")
    )


def _with_survival(rows: DataFrame, survivors: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the column ``survives``; the keys also hold the id, so that no tax number is one large group."""
    marked = survivors.select(*keys).distinct().withColumn("survives", F.lit(True))
    return rows.join(marked, keys, "left").withColumn("survives", F.coalesce("survives", F.lit(False)))


def explain_pending(customers: DataFrame, establishments: DataFrame, log: DataFrame, as_of: str | datetime, cap: int,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each pending record with the first rule that keeps today's sweep from resending its request, or ``sent``.

    The rules, in order: no_sweep, excluded_origin, superseded, stale, stamped, stranded, then by
    the requests of its tax number never_requested, answered, unserved, and at last gate_closed,
    claimed (by another request of the same id), over_cap.  Repeated rows stay repeated.
    """
    stages = {"customers": customers, "establishments": establishments}
    recent = stored(latest_recent_requests(log, as_of, settings))
    work = {spec.name: gate_count(stages[spec.stage], recent, as_of, spec, settings) > 0 for spec in SWEEPS}
    marks = reduce(DataFrame.unionByName, [
        _sweep_marks(stages[spec.stage], recent, as_of, spec, cap, settings) for spec in SWEEPS if work[spec.name]
    ]) if any(work.values()) else None

    sweep = F.lit(None).cast("string")
    for spec in SWEEPS:
        own = (F.col("stage") == ("establishment" if spec.establishment else "customer")) & (F.col("tax_kind") == spec.tax_kind)
        sweep = F.when(own, F.lit(spec.name)).otherwise(sweep)
    waiting, shops = (stage.filter(is_pending(settings)) for stage in (customers, establishments))
    waiting = _with_survival(waiting, surviving_customers(waiting), ["origin", "tax_number", "entity_id"])
    if settings.fix_establishment_survivor:
        shops = _with_survival(shops, surviving_establishments(shops, settings), ["tax_number", "entity_id"])
    else:
        shops = shops.withColumn("survives", F.col("entity_id").isNotNull())
    waiting, shops = (df.withColumn("stage", F.lit(name)) for df, name in ((waiting, "customer"), (shops, "establishment")))
    rows = waiting.unionByName(shops).withColumn("sweep", sweep)
    rows = rows.join(party_states(log, as_of, settings).withColumn("requested", F.lit(True)), "tax_number", "left")
    if marks is None:
        rows = rows.withColumn("sent", F.lit(None).cast("boolean"))
    else:
        m = marks.toDF(*[f"m_{c}" for c in marks.columns])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in marks.columns if c != "sent"])
        rows = rows.join(m, same, "left").withColumnRenamed("m_sent", "sent")

    day, kind_open = run_day(as_of), F.lit(False)
    for spec in SWEEPS:
        kind_open = F.when(F.col("sweep") == spec.name, F.col(f"open_{spec.tax_type}")).otherwise(kind_open)
    idle = [name for name, has_work in work.items() if not has_work]
    stranded = F.lit(False) if settings.retry_older_stamps else is_stale_stamp(as_of)
    rules = [
        (F.col("sweep").isNull(), "no_sweep"),
        (~keeps_source("origin", settings), "excluded_origin"),
        (~F.col("survives"), "superseded"),
        (F.coalesce(F.col("last_update_ts") < ts_lit(window_start(as_of, settings.look_back_days)), F.lit(True)), "stale"),
        (F.col("retry_ts") >= ts_lit(midnight(day)), "stamped"),
        (stranded, "stranded"),
        (F.col("requested").isNull(), "never_requested"),
        (~F.coalesce(kind_open, F.lit(False)) & F.coalesce("answered", F.lit(False)), "answered"),
        (~F.coalesce(kind_open, F.lit(False)), "unserved"),
        (F.col("sweep").isin(*idle) if idle else F.lit(False), "gate_closed"),
        (F.col("sent").isNull(), "claimed"),
        (~F.col("sent"), "over_cap"),
    ]
    reason = F.lit("sent")
    for holds, name in reversed(rules):
        reason = F.when(holds, F.lit(name)).otherwise(reason)
    return rows.select("stage", "sweep", reason.alias("reason"), "entity_id", "tax_number", "origin", "org_id")
