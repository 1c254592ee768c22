"""Runnable jobs: each reads its tables from a folder and runs one step.

Every function takes ``(spark, tables_dir)``; the folder holds one
``<table>.parquet`` per input table.  Parameters a job needs beyond that (run
time, ticket, tax kind, date range) default to ``STANDARD_RUN`` and can be
passed as keywords.  Jobs that write (outboxes, stage snapshots, reports,
streams) put their outputs under a fresh run id in the session's shared
checkpoint folder, or under ``output_root`` when given, and return what they
wrote, read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue import schemas
from requeue.functions.clock import ts_lit
from requeue.operators import answers as A
from requeue.operators import groups as G
from requeue.operators import history as H
from requeue.operators import latest as L
from requeue.operators import predicates as P
from requeue.operators import rescreen as R
from requeue.operators import routing as RT
from requeue.operators import sweep as S
from requeue.operators.profile import input_profile as profile_tables
from requeue.plans import commands as C
from requeue.plans import backlog as B
from requeue.plans import monitoring as M
from requeue.plans import replay as RP
from requeue.plans import reports as RR
from requeue.plans import sweeps as SW
from requeue.session import default_output_root, new_run_id
from requeue.settings import COMPANY_KIND, COMPANY_TAX_TYPE, DEFAULT_SETTINGS, Settings
from requeue.sources import outbox as O
from requeue.sources import tables as T
from requeue.streaming import answers as SA
from requeue.streaming import commands as SC
from requeue.streaming import delivery as SD
from requeue.streaming import latest as SL


@dataclass(frozen=True)
class RunParameters:
    """Parameters of a job run; the defaults describe the standard daily run."""

    as_of: str = "2025-06-18 09:30:00"
    ticket: str = "MASS-0001"
    tax_kind: int = COMPANY_KIND
    tax_type: str = COMPANY_TAX_TYPE
    backfill_first_day: date = date(2025, 6, 12)
    backfill_last_day: date = date(2025, 6, 20)
    run_time_of_day: time = time(9, 30)


STANDARD_RUN = RunParameters()


def _tables(spark: SparkSession, tables_dir: str) -> T.Tables:
    return T.Tables.read(spark, tables_dir)


def _store(spark: SparkSession, output_root: str | None) -> O.RunStore:
    return O.RunStore(output_root or default_output_root(spark))


# ---------------------------------------------------------------- loaders

def load_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screening request history, schema-checked, empty text as NULL."""
    return _tables(spark, tables_dir).request_log


def load_customer_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).customers


def load_establishment_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).establishments


def load_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).worklist


def load_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).commands


def batch_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resend cap; fails unless exactly one worklist row carries one."""
    cap = T.read_cap(_tables(spark, tables_dir).worklist)
    return spark.createDataFrame([(cap,)], "cap BIGINT")


def input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the five raw tables, before normalisation."""
    raw = {
        name: T.read_checked(spark, T.table_path(tables_dir, name), schema)
        for name, schema in schemas.TABLE_SCHEMAS.items()
    }
    return profile_tables(raw)


# ---------------------------------------------------------------- filters

def for_ticket(spark: SparkSession, tables_dir: str, ticket: str = STANDARD_RUN.ticket) -> DataFrame:
    t = _tables(spark, tables_dir)
    return P.for_ticket(t.with_text("worklist", "ticket", ticket) if ticket else t.worklist, ticket)


def pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).with_text("customers", "status", DEFAULT_SETTINGS.pending_status)


def of_tax_kind(spark: SparkSession, tables_dir: str, kind: int = STANDARD_RUN.tax_kind) -> DataFrame:
    return P.of_tax_kind(_tables(spark, tables_dir).customers, kind)


def for_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.for_key(t.commands, t.customers)


def exclude_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.exclude_source(_tables(spark, tables_dir).customers)


def unanswered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unanswered(_tables(spark, tables_dir).request_log)


def recent(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    return P.recent(_tables(spark, tables_dir).request_log, as_of)


def retry_due(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    return P.retry_due(_tables(spark, tables_dir).customers, as_of)


def has_update_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.has_update_time(_tables(spark, tables_dir).customers)


# ---------------------------------------------------------------- routing

def route_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.route_by_type(_tables(spark, tables_dir).commands)


def route_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.route_by_origin(_tables(spark, tables_dir).worklist)


def route_by_origin_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.route_by_origin_strict(_tables(spark, tables_dir).commands)


def classify_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.classify_commands(_tables(spark, tables_dir).commands)


# ---------------------------------------------------------------- rescreens

def request_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_payload(_tables(spark, tables_dir).customers)


def in_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.in_worklist(t.commands, t.worklist, t.customers)


def max_request_per_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.max_request_per_party(_tables(spark, tables_dir).customers)


# ---------------------------------------------------------------- commands

def _rejects(t: T.Tables, store: O.RunStore, run_id: str, option: int) -> None:
    O.write_rejects(C.rejected_commands(t.commands.where(F.col("option") == option), t.worklist), store, run_id)


def publish_by_ticket(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Messages of the commands that name a ticket, as written to the outbox, beside the rejects."""
    t, store, rid = _tables(spark, tables_dir), _store(spark, output_root), run_id or new_run_id("publish-ticket")
    path = O.write_messages(C.publish_by_ticket(t.commands, t.worklist), store, rid)
    _rejects(t.replace(commands=t.commands.where("ticket is not null")), store, rid, C.PUBLISH)
    return O.read_messages(spark, path)


def publish_by_key(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Messages of the commands for a single record, as written to the outbox, beside the rejects."""
    t, store, rid = _tables(spark, tables_dir), _store(spark, output_root), run_id or new_run_id("publish-key")
    path = O.write_messages(C.publish_by_key(t.commands), store, rid)
    _rejects(t.replace(commands=t.commands.where("ticket is null")), store, rid, C.PUBLISH)
    return O.read_messages(spark, path)


def route_contracts_by_ticket(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                              run_id: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    path = O.write_contracts(C.route_contracts_by_ticket(t.commands, t.worklist), _store(spark, output_root),
                             run_id or new_run_id("route-ticket"))
    return O.read_contracts(spark, path)


def route_contracts_by_key(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                           run_id: str | None = None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Contracts of the commands for a single record, as written to the outbox, beside the rejects."""
    t, store, rid = _tables(spark, tables_dir), _store(spark, output_root), run_id or new_run_id("route-key")
    path = O.write_contracts(C.route_contracts_by_key(t.commands, settings), store, rid)
    _rejects(t, store, rid, C.ROUTE)
    return O.read_contracts(spark, path)


def route_contracts_by_key_intended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-record contract routing with the full origin table, as ticket routing has."""
    return C.route_contracts_by_key(_tables(spark, tables_dir).commands, Settings(fix_key_routing=True))


def rescreen_by_ticket(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    path = O.write_requests(C.rescreen_by_ticket(t.commands, t.worklist, t.customers, t.establishments),
                            _store(spark, output_root), run_id or new_run_id("rescreen-ticket"))
    return O.read_requests(spark, path)


def rescreen_by_key(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    path = O.write_requests(C.rescreen_by_key(t.commands, t.customers, t.establishments),
                            _store(spark, output_root), run_id or new_run_id("rescreen-key"))
    return O.read_requests(spark, path)


def rejected_commands(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    path = O.write_rejects(C.rejected_commands(t.commands, t.worklist), _store(spark, output_root),
                           run_id or new_run_id("rejects"))
    return O.read_rejects(spark, path)


def run_commands(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Run every command; write all outboxes and rejects under one run id."""
    return C.execute_commands(
        _tables(spark, tables_dir), _store(spark, output_root), run_id or new_run_id("commands")
    )


def write_messages(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    path = O.write_messages(C.messages(_tables(spark, tables_dir)), _store(spark, output_root),
                            run_id or new_run_id("messages"))
    return O.read_messages(spark, path)


def write_contracts(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    path = O.write_contracts(C.contracts(_tables(spark, tables_dir)), _store(spark, output_root),
                             run_id or new_run_id("contracts"))
    return O.read_contracts(spark, path)


def write_requests(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    path = O.write_requests(C.requests(_tables(spark, tables_dir)), _store(spark, output_root),
                            run_id or new_run_id("requests"))
    return O.read_requests(spark, path)


# ---------------------------------------------------------------- sweep parts

def latest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_requests(_tables(spark, tables_dir).request_log)


def open_requests(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                  tax_type: str = STANDARD_RUN.tax_type) -> DataFrame:
    return S.open_requests(_tables(spark, tables_dir).request_log, as_of, tax_type)


def surviving_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.surviving_customers(_tables(spark, tables_dir).customers)


def surviving_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.surviving_establishments(_tables(spark, tables_dir).establishments)


def gate_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.gate_establishments(_tables(spark, tables_dir).establishments)


def due_customers(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                  kind: int = STANDARD_RUN.tax_kind) -> DataFrame:
    return S.due_customers(_tables(spark, tables_dir).customers, as_of, kind)


def due_establishments(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    return S.due_establishments(_tables(spark, tables_dir).establishments, as_of)


def _stage_of(t: T.Tables, spec: S.SweepSpec) -> DataFrame:
    return t.establishments if spec.establishment else t.customers


def backlog_count(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    """Gate count of each sweep."""
    t = _tables(spark, tables_dir)
    parts = [
        S.backlog_count(_stage_of(t, spec), t.request_log, as_of, spec).select(
            F.lit(spec.name).alias("sweep"), "gate_count"
        )
        for spec in S.SWEEPS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def has_backlog(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    return backlog_count(spark, tables_dir, as_of).select(
        "sweep", (F.col("gate_count") > 0).alias("has_work")
    )


def retry_pairs(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    """All open company requests with all due company records of the same tax number."""
    t = _tables(spark, tables_dir)
    return S.retry_pairs(
        S.open_requests(t.request_log, as_of, COMPANY_TAX_TYPE), S.due_customers(t.customers, as_of, COMPANY_KIND)
    )


def first_claim(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    t = _tables(spark, tables_dir)
    return S.first_claim(
        S.open_requests(t.request_log, as_of, COMPANY_TAX_TYPE), S.due_customers(t.customers, as_of, COMPANY_KIND)
    )


def cap_batch(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    t = _tables(spark, tables_dir)
    claimed = S.first_claim(
        S.open_requests(t.request_log, as_of, COMPANY_TAX_TYPE), S.due_customers(t.customers, as_of, COMPANY_KIND)
    )
    return S.cap_batch(claimed, T.read_cap(t.worklist))


# ---------------------------------------------------------------- sweeps

def _report_one_sweep(spark: SparkSession, tables_dir: str, spec: S.SweepSpec, capped: bool, as_of: str,
                      output_root: str | None, run_id: str | None, settings: Settings = DEFAULT_SETTINGS):
    """Run one sweep and write its report; a missing or repeated cap sends nothing and is in the report."""
    t = _tables(spark, tables_dir)
    cap, cap_error = SW.cap_or_error(t.worklist) if capped else (None, None)
    store = _store(spark, output_root)
    rid = run_id or new_run_id(spec.name)
    stage = SW.StageLog(_stage_of(t, spec), store.run_path(rid, "stamps", spec.stage), settings)
    outcome = SW.run_sweep(stage, t.request_log, as_of, spec, cap, store, rid, settings, cap_error)
    O.write_table(SW.report_frame(spark, [outcome.report]), store.run_path(rid, "report"), schemas.RUN_REPORT)
    if cap_error is None:
        outcome.stage.compact(store.snapshot_path(rid, spec.stage))
    return outcome, store, rid


def _run_one_sweep(*args):
    """As ``_report_one_sweep``, but a missing or repeated cap raises once it is reported."""
    outcome, store, rid = _report_one_sweep(*args)
    if outcome.report["error"]:
        raise T.CapError(outcome.report["error"])
    return outcome, store, rid


def _sent(spark: SparkSession, outcome: SW.SweepOutcome) -> DataFrame:
    if outcome.sent_path is None:
        return spark.createDataFrame([], schemas.SENT)
    return O.read_table(spark, outcome.sent_path, schemas.SENT)


def sweep_companies(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                    output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Daily resend for pending company customers, capped; returns the sent rows."""
    outcome, _, _ = _run_one_sweep(spark, tables_dir, S.COMPANIES, True, as_of, output_root, run_id)
    return _sent(spark, outcome)


def sweep_persons(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                  output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    outcome, _, _ = _run_one_sweep(spark, tables_dir, S.PERSONS, True, as_of, output_root, run_id)
    return _sent(spark, outcome)


def sweep_establishments(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                         output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    outcome, _, _ = _run_one_sweep(spark, tables_dir, S.ESTABLISHMENTS, True, as_of, output_root, run_id)
    return _sent(spark, outcome)


def sweep_companies_uncapped(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                             output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    outcome, _, _ = _run_one_sweep(spark, tables_dir, S.COMPANIES, False, as_of, output_root, run_id)
    return _sent(spark, outcome)


def sweep_persons_uncapped(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                           output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    outcome, _, _ = _run_one_sweep(spark, tables_dir, S.PERSONS, False, as_of, output_root, run_id)
    return _sent(spark, outcome)


def sweep_establishments_uncapped(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                                  output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    outcome, _, _ = _run_one_sweep(spark, tables_dir, S.ESTABLISHMENTS, False, as_of, output_root, run_id)
    return _sent(spark, outcome)


def sweep_establishments_intended(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                                  output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The uncapped establishment sweep with the intended survivor rule.

    The standard rule keeps every establishment row; this one keeps the
    highest id per status and tax number, in the selection and the gate.
    """
    outcome, _, _ = _run_one_sweep(spark, tables_dir, S.ESTABLISHMENTS, False, as_of, output_root, run_id,
                                   Settings(fix_establishment_survivor=True))
    return _sent(spark, outcome)


def sweep_companies_older_stamps(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                                 output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The uncapped company sweep where a stamp from any earlier day makes a record due.

    By the standard rule only a stamp from exactly the day before does, so a record
    whose daily run was missed is never resent.
    """
    outcome, _, _ = _run_one_sweep(spark, tables_dir, S.COMPANIES, False, as_of, output_root, run_id,
                                   Settings(retry_older_stamps=True))
    return _sent(spark, outcome)


def stamp_retries(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                  output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The customer stage after the company sweep's stamps, as written in the new snapshot."""
    _, store, rid = _run_one_sweep(spark, tables_dir, S.COMPANIES, True, as_of, output_root, run_id)
    return O.read_table(spark, store.snapshot_path(rid, S.COMPANIES.stage), schemas.STAGE)


def run_report(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of, sweep: str = "companies",
               output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The report row of one capped sweep run; without exactly one cap it carries the error."""
    outcome, _, _ = _report_one_sweep(spark, tables_dir, S.SWEEPS_BY_NAME[sweep], True, as_of, output_root, run_id)
    return SW.report_frame(spark, [outcome.report])


def daily_sweeps(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of,
                 output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The scheduled run: three sweeps, outboxes, stamped snapshots and the report."""
    t = _tables(spark, tables_dir)
    store = _store(spark, output_root)
    rid = run_id or new_run_id("daily")
    SW.daily_sweeps(t.customers, t.establishments, t.request_log, t.worklist, as_of, store, rid)
    return SW.read_daily_report(spark, store, rid)


def _replay(spark: SparkSession, tables_dir: str, first_day: date, last_day: date, time_of_day: time,
            output_root: str | None, run_id: str, settings: Settings = DEFAULT_SETTINGS) -> RP.Replay:
    t = _tables(spark, tables_dir)
    return RP.replay_sweeps(t.customers, t.establishments, t.request_log, T.read_cap(t.worklist), first_day, last_day,
                            time_of_day, _store(spark, output_root), run_id, settings)


def sweep_backfill(spark: SparkSession, tables_dir: str, first_day: date = STANDARD_RUN.backfill_first_day,
                   last_day: date = STANDARD_RUN.backfill_last_day,
                   time_of_day: time = STANDARD_RUN.run_time_of_day,
                   output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Replay the daily run over a range of days, each day on the previous day's stamps."""
    replay = _replay(spark, tables_dir, first_day, last_day, time_of_day, output_root, run_id or new_run_id("backfill"))
    return replay.report().select(F.to_date("as_of").alias("run_day"), "sweep", "sent", "stamped")


def stamp_history(spark: SparkSession, tables_dir: str, first_day: date = STANDARD_RUN.backfill_first_day,
                  last_day: date = STANDARD_RUN.backfill_last_day,
                  time_of_day: time = STANDARD_RUN.run_time_of_day,
                  output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Every record id that a replay of the daily run sent, day by day, to find those resent again and again."""
    return RP.stamp_history(
        _replay(spark, tables_dir, first_day, last_day, time_of_day, output_root, run_id or new_run_id("stamps"))
    )


def daily_sweeps_intended(spark: SparkSession, tables_dir: str, first_day: date = STANDARD_RUN.backfill_first_day,
                          last_day: date = STANDARD_RUN.backfill_last_day,
                          time_of_day: time = STANDARD_RUN.run_time_of_day,
                          output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """A replay with both sweep corrections on, beside the standard one for the same days."""
    rid = run_id or new_run_id("intended")
    days = (first_day, last_day, time_of_day, output_root)
    standard = _replay(spark, tables_dir, *days, f"{rid}-standard").report()
    intended = _replay(spark, tables_dir, *days, rid, Settings(retry_older_stamps=True, fix_establishment_survivor=True))
    standard = standard.select("as_of", "sweep", F.col("sent").alias("standard_sent"), F.col("stamped").alias("standard_stamped"))
    return intended.report().join(standard, ["as_of", "sweep"]).select(
        F.to_date("as_of").alias("run_day"), "sweep", "gate_count", "sent", "stamped", "standard_sent", "standard_stamped"
    )


def resend_overlap(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    t = _tables(spark, tables_dir)
    return SW.resend_overlap(t.customers, t.establishments, t.request_log, as_of, T.read_cap(t.worklist))


# ---------------------------------------------------------------- monitoring

def approx_open_parties(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    return M.approx_open_parties(_tables(spark, tables_dir).request_log, as_of)


def stranded_records(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    return M.stranded_records(_tables(spark, tables_dir).customers, as_of)


def backlog_age(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    """Open newest requests per type and request day, with the due records they reach."""
    t = _tables(spark, tables_dir)
    return B.backlog_age(t.customers, t.establishments, t.request_log, as_of)


def due_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a sweep could resend each pending record."""
    t = _tables(spark, tables_dir)
    return B.due_periods(t.customers, t.establishments, t.request_log)


def explain_pending(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    """Each pending record with the first rule that keeps today's sweep from resending its request, or ``sent``."""
    t = _tables(spark, tables_dir)
    return B.explain_pending(t.customers, t.establishments, t.request_log, as_of, T.read_cap(t.worklist))


def attempts_to_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests in a row a party needs before an answer comes."""
    return H.attempts_to_answer(_tables(spark, tables_dir).request_log)


def answer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long answers take per tax type and request day, and how many come too late or never."""
    t = _tables(spark, tables_dir)
    return A.answer_times(t.request_log, t.answers)


def resend_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a resend was needless because the earlier request's answer was still to come, by days waited."""
    t = _tables(spark, tables_dir)
    return H.resend_timing(t.request_log, t.answers)


def ticket_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the records of each support ticket have come."""
    return RR.ticket_progress(_tables(spark, tables_dir))


def record_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged records grouped by shared tax numbers, so that double registrations are cleaned up together."""
    t = _tables(spark, tables_dir)
    return G.record_groups(t.customers, t.establishments)


def command_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every support command does: rows per outbox, rejects, and listed ids that nobody has staged."""
    return RR.command_report(_tables(spark, tables_dir))


def cleanup_effect(spark: SparkSession, tables_dir: str, as_of: str = STANDARD_RUN.as_of) -> DataFrame:
    """Records that the sweeps miss or resend only because case, spaces, accents or punctuation differ."""
    t = _tables(spark, tables_dir)
    return RR.cleanup_effect(t.customers, t.establishments, t.request_log, as_of)


def audit_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log line of every request that a rescreen command makes."""
    return RR.audit_text(_tables(spark, tables_dir))


# ---------------------------------------------------------------- streams

def _stream_paths(spark: SparkSession, output_root: str | None, prefix: str) -> SC.StreamPaths:
    return SC.StreamPaths(f"{(output_root or default_output_root(spark))}/streams/{new_run_id(prefix)}")


def publish_stream(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish messages for the command table read as a stream, until it is drained."""
    t = _tables(spark, tables_dir)
    paths = _stream_paths(spark, output_root, "publish")
    stream = SC.command_stream(spark, f"{tables_dir}/{{{schemas.TABLE_FILES['commands']}}}.parquet")
    for q in SC.start_publish_stream(stream, t.worklist, paths):
        q.awaitTermination()
    return SC.read_published(spark, paths)


def run_commands_stream(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The full command dispatch over the command table read as a stream."""
    t = _tables(spark, tables_dir)
    paths = _stream_paths(spark, output_root, "commands")
    stream = SC.command_stream(spark, f"{tables_dir}/{{{schemas.TABLE_FILES['commands']}}}.parquet")
    SC.start_run_commands_stream(stream, t, paths).awaitTermination()
    return SC.read_stream_actions(spark, paths)


def latest_requests_stream(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Newest request time per tax number, maintained by a stateful stream over the history."""
    paths = _stream_paths(spark, output_root, "latest")
    stream = SL.request_stream(spark, f"{tables_dir}/{{{schemas.TABLE_FILES['request_log']}}}.parquet")
    SL.start_latest_requests_stream(stream, paths).awaitTermination()
    return SL.read_latest(spark, paths)


def apply_answers(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """The request history with the answers that the answer table, read as a stream, brings."""
    paths = _stream_paths(spark, output_root, "answers")
    stream = SA.answer_stream(spark, f"{tables_dir}/{{{schemas.TABLE_FILES['answers']}}}.parquet")
    SA.start_answer_stream(stream, paths).awaitTermination()
    SA.write_answered_history(_tables(spark, tables_dir).request_log, paths, "drained")
    return SA.read_answered_history(spark, paths, "drained")


def deliver_outbox(spark: SparkSession, tables_dir: str, before: str = "2025-06-01 00:00:00",
                   output_root: str | None = None) -> DataFrame:
    """Deliver the outboxes of a command run, run it again over all commands, and deliver what is new.

    The first run handles only the commands issued ``before`` that time.
    """
    t, paths = _tables(spark, tables_dir), _stream_paths(spark, output_root, "deliver")
    store = O.RunStore(paths.sink("outbox"))
    early = t.replace(commands=t.commands.filter(F.col("issued_ts") < ts_lit(before)))
    for delivery, tables in enumerate((early, t), 1):
        C.execute_commands(tables, store, "commands")
        SD.start_delivery(spark, store, paths, delivery).awaitTermination()
    return SD.read_delivered(spark, paths)
