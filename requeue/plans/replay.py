"""The daily sweeps replayed over a range of days, each day on the stamps of the days before.

From day to day only two things change: the look-back window moves on, and stamps come in.  So
the rows that any sweep may count or send are found once, each with the request it would get and
the last day on which both are in the window.  A sweep of a day then looks at these few rows
and the stamps so far; it reads neither the history nor the stages again.  How many stage rows each
stamp changed is worked out at the end, for all days at once.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requeue import schemas
from requeue.functions.clock import date_lit, midnight, ts_lit
from requeue.operators.latest import gate_establishments, latest_recent_requests, surviving_customers
from requeue.operators.predicates import in_window, is_pending, is_retry_due, is_unanswered, keeps_source
from requeue.operators.sweep import (
    PAIR_COLUMNS, SWEEPS, SweepSpec, cap_batch, due_survivors, earliest_offers, stamp_effects,
)
from requeue.plans.sweeps import (
    CHAINS, StageLog, SweepDecision, commit_sweep, read_sent, report_frame, report_row, send_requests, sent_rows,
)
from requeue.settings import DEFAULT_SETTINGS, Settings
from requeue.sources.outbox import RunStore, read_table, write_table


@dataclass(frozen=True)
class Day:
    as_of: datetime
    run_id: str


def days_between(first: date, last: date, at: time, run_id: str) -> list[Day]:
    days = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    return [Day(datetime.combine(day, at), f"{run_id}-{day.isoformat()}") for day in days]


def open_offers(log: DataFrame, as_of: datetime, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per type and tax number with unanswered newest requests: how many there are, and the first that may be resent."""
    newest = latest_recent_requests(log, as_of, settings).filter(is_unanswered())
    return newest.groupBy("tax_type", "tax_number").agg(
        F.max("request_ts").alias("request_ts"), F.count(F.lit(1)).alias("gate_requests"),
        F.min(F.when(keeps_source("subsystem", settings), F.col("request_id"))).alias("request_id"),
    )


def candidates(stage: DataFrame, offers: DataFrame, first: datetime, specs: tuple[SweepSpec, ...],
               settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows that the sweeps ``specs`` may count or send on the day of ``first`` or later.

    A row with a stamp too old to be due then never gets a new one, so it is left out.
    """
    window_end = lambda column: F.date_add(F.to_date(column), settings.look_back_days)
    not_stranded = F.col("retry_ts").isNull() | (F.col("retry_ts") >= ts_lit(midnight(first.date() - timedelta(days=1))))
    waiting = is_pending(settings) & keeps_source("origin", settings)
    if not settings.retry_older_stamps:
        waiting = waiting & not_stranded
    parts = []
    for spec in specs:
        own = offers.filter(F.col("tax_type") == spec.tax_type)
        mine = waiting & (F.col("tax_kind") == spec.tax_kind)
        gate = gate_establishments(stage, settings) if spec.establishment else surviving_customers(stage)
        counted = gate.filter(mine).drop("request_id").join(own.drop("request_id"), "tax_number")
        sent = due_survivors(stage, spec, settings).filter(mine & in_window("last_update_ts", first, settings))
        sent = sent.drop("request_id").join(own.filter("request_id is not null").drop("gate_requests"), "tax_number")
        for rows, last_day in (
            (counted.withColumn("request_id", F.lit(None).cast("bigint")), window_end("request_ts")),
            (sent.withColumn("gate_requests", F.lit(None).cast("bigint")),
             F.least(window_end("request_ts"), window_end("last_update_ts"))),
        ):
            rows = rows.withColumns({"sweep": F.lit(spec.name), "last_day": last_day})
            parts.append(rows.select(*schemas.CANDIDATE.fieldNames()))
    return reduce(DataFrame.unionByName, parts)


def _decide(rows: DataFrame, as_of: datetime, spec: SweepSpec, cap: int, settings: Settings) -> SweepDecision:
    due = rows.filter(
        (F.col("sweep") == spec.name) & (F.col("last_day") >= date_lit(as_of.date())) & is_retry_due(as_of, settings)
    )
    gate = int(due.agg(F.coalesce(F.sum("gate_requests"), F.lit(0)).alias("n")).first()["n"])
    offers = due.filter("request_id is not null").select(*PAIR_COLUMNS)
    claimed = cap_batch(earliest_offers(offers), cap) if gate else offers.limit(0)
    return SweepDecision(gate, sent_rows(claimed, spec, settings))


def _replay_stage(rows: StageLog, specs: tuple[SweepSpec, ...], days: list[Day], cap: int, store: RunStore,
                  pool: ThreadPoolExecutor, settings: Settings) -> tuple[StageLog, dict[tuple[str, str], int], list[Future]]:
    """All sweeps of one stage in order; gate counts by run id and sweep, and the outboxes still being written."""
    spark, gates, writing = rows.base.sparkSession, {}, []
    for day in days:
        for spec in specs:
            now = rows.current()
            gate, sent = commit_sweep(spark, lambda: _decide(now, day.as_of, spec, cap, settings), spec, store, day.run_id)
            gates[day.run_id, spec.name] = gate
            writing.append(pool.submit(send_requests, sent, spec, store, day.run_id))
            rows = rows.record(sent, day.as_of)
    return rows, gates, writing


@dataclass(frozen=True)
class Replay:
    """A finished replay: what every sweep sent, and the rows that its stamps changed."""

    spark: SparkSession
    store: RunStore
    run_id: str
    days: list[Day]

    def sent(self) -> DataFrame:
        """All sent rows with their run_day, sweep, stage and the sweep's place ``seq`` among those of its stage."""
        parts = []
        for stage, specs in CHAINS.items():
            for seq, (day, spec) in enumerate(((day, spec) for day in self.days for spec in specs), 1):
                rows = read_sent(self.spark, self.store.run_path(day.run_id, spec.name, "sent"))
                label = (date_lit(day.as_of.date()).alias("run_day"), F.lit(spec.name).alias("sweep"),
                         F.lit(stage).alias("stage"), F.lit(seq).alias("seq"))
                parts.append(rows.select(*label, "*"))
        return reduce(DataFrame.unionByName, parts)

    def effects(self) -> DataFrame:
        """(stage, entity_id, seq, stamped_rows) of every stamp that changed a row."""
        return read_table(self.spark, self.store.run_path(self.run_id, "effects"), schemas.STAMP_EFFECT)

    def report(self) -> DataFrame:
        paths = [self.store.run_path(day.run_id, "report") for day in self.days]
        return self.spark.read.schema(schemas.RUN_REPORT).parquet(*paths)


def replay_sweeps(customers: DataFrame, establishments: DataFrame, log: DataFrame, cap: int, first_day: date,
                  last_day: date, time_of_day: time, store: RunStore, run_id: str,
                  settings: Settings = DEFAULT_SETTINGS) -> Replay:
    """Replay the daily sweeps; each day's outputs live under ``<run_id>-<day>``, the final stages under ``<run_id>``.

    A failure ends the replay, as later days depend on it.  A rerun with the same run id goes on
    from what was committed.
    """
    spark, days = customers.sparkSession, days_between(first_day, last_day, time_of_day, run_id)
    replay = Replay(spark, store, run_id, days)
    if not days:
        return replay
    bases = {"customers": customers, "establishments": establishments}
    offers_path = store.run_path(run_id, "offers")
    write_table(open_offers(log, days[0].as_of, settings), offers_path, schemas.OFFER)
    offers = read_table(spark, offers_path, schemas.OFFER)

    def run(stage: str):
        path = store.run_path(run_id, "candidates", stage)
        write_table(candidates(bases[stage], offers, days[0].as_of, CHAINS[stage], settings), path, schemas.CANDIDATE)
        rows = StageLog(read_table(spark, path, schemas.CANDIDATE), store.run_path(run_id, "stamps", stage), settings)
        rows, gates, writing = _replay_stage(rows, CHAINS[stage], days, cap, store, outboxes, settings)
        final = StageLog(bases[stage], rows.folder, settings, rows.sweeps)
        final.compact(store.snapshot_path(run_id, stage))
        for outbox in writing:
            outbox.result()
        return gates, stamp_effects(bases[stage], final.stamps(), settings).withColumn("stage", F.lit(stage))

    with ThreadPoolExecutor(max_workers=len(CHAINS)) as outboxes, ThreadPoolExecutor(max_workers=len(CHAINS)) as chains:
        done = list(chains.map(run, CHAINS))
    gates = {key: count for counts, _ in done for key, count in counts.items()}
    effects = reduce(DataFrame.unionByName, [changed for _, changed in done])
    write_table(effects, store.run_path(run_id, "effects"), schemas.STAMP_EFFECT)

    places = ["stage", "seq"]
    stamped = replay.effects().groupBy(*places).agg(F.sum("stamped_rows").alias("stamped"))
    sent = replay.sent().groupBy("run_day", "sweep", *places).agg(F.count(F.lit(1)).alias("sent"))
    # One row per day and sweep that sent anything.
    counts = {(r["run_day"], r["sweep"]): r for r in sent.join(stamped, places, "left").collect()}
    for day in days:
        rows = []
        for spec in SWEEPS:
            found = counts.get((day.as_of.date(), spec.name))
            n_sent, n_stamped = (found["sent"], found["stamped"] or 0) if found else (0, 0)
            rows.append(report_row(spec, day.as_of, gates[day.run_id, spec.name], n_sent, n_stamped, None))
        write_table(report_frame(spark, rows), store.run_path(day.run_id, "report"), schemas.RUN_REPORT)
    return replay


def stamp_history(replay: Replay) -> DataFrame:
    """Every record id that a sweep of the replay sent, with its running number ``stamp_no`` on that stage."""
    sends = replay.sent().groupBy("run_day", "sweep", "stage", "seq", "entity_id").agg(
        F.min("request_id").alias("request_id"), F.min("tax_number").alias("tax_number"), F.count(F.lit(1)).alias("sends")
    )
    number = F.row_number().over(Window.partitionBy("stage", "entity_id").orderBy("seq"))
    return sends.join(replay.effects(), ["stage", "seq", "entity_id"], "left").select(
        "run_day", "sweep", "entity_id", "request_id", "tax_number", "sends",
        F.coalesce("stamped_rows", F.lit(0)).alias("stamped_rows"), number.cast("bigint").alias("stamp_no"),
    )
