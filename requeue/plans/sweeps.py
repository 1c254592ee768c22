"""The daily resend sweeps as runnable jobs.

``compute_sweep`` is the pure decision: which requests one sweep sends.
``run_sweep`` carries it out safely:

1. the sent rows are written once under the run id, with a commit marker;
   a rerun with the same id reuses that copy and decides nothing again;
2. the request outbox and the stamps are both derived from that copy, so
   they always agree;
3. the stamps go to a small event folder of a ``StageLog`` instead of a
   rewrite of the stage: the stage as later sweeps see it is its last
   snapshot with the events applied by one join, and a new snapshot is
   written once per run (``compact``), never over the table being read;
4. one report row records the gate count, sends, stamps and any error.

``daily_sweeps`` runs companies then persons on the customer stage (persons
see the company stamps) and, beside them on a second driver thread, the
establishment sweep on its own stage.  Only single numbers (the cap, the gate count, row counts) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue import schemas
from requeue.functions.clock import parse_time
from requeue.functions.payload import birth_date_for
from requeue.operators.latest import latest_recent_requests
from requeue.operators.sweep import (
    COMPANIES,
    ESTABLISHMENTS,
    PERSONS,
    SWEEPS,
    SweepSpec,
    cap_batch,
    due_records,
    first_claim,
    gate_count,
    apply_stamps,
    open_requests,
    stamp_events,
    stamped_rows,
)
from requeue.settings import DEFAULT_SETTINGS, Settings
from requeue.sources.outbox import RunStore, exists, read_table, write_requests, write_table
from requeue.sources.tables import CapError, read_cap

_MARKER = schemas.columns("run_id STRING, gate_count BIGINT")


def sent_rows(claimed: DataFrame, spec: SweepSpec, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The request each claimed pair sends, in the sent-table layout."""
    tax_type = F.lit(spec.tax_type)
    return claimed.select(
        F.col("entity_id").cast("bigint").alias("entity_id"),
        F.col("origin"),
        F.col("org_id").cast("bigint").alias("org_id"),
        F.col("tax_number"),
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("request_ts"),
        F.lit(settings.request_system).alias("system"),
        F.lit(settings.request_subsystem).alias("subsystem"),
        F.lit(settings.request_type).alias("request_type"),
        tax_type.alias("tax_type"),
        F.lit(settings.party_id).cast("int").alias("party_id"),
        birth_date_for(tax_type, settings).alias("birth_date"),
    )


@dataclass(frozen=True)
class SweepDecision:
    gate_count: int
    sent: DataFrame


def compute_sweep(stage: DataFrame, log: DataFrame, as_of: str | datetime, spec: SweepSpec,
                  cap: int | None, settings: Settings = DEFAULT_SETTINGS) -> SweepDecision:
    """What one sweep sends: the gate, then first claims, then the cap.

    The gate is all or nothing: a zero count empties the sweep even when
    pairs exist, and a positive count guarantees no send.
    """
    count = gate_count(stage, log, as_of, spec, settings)
    if count == 0:
        claimed = stage.sparkSession.createDataFrame([], schemas.PAIR)
    else:
        claimed = first_claim(
            open_requests(log, as_of, spec.tax_type, settings), due_records(stage, as_of, spec, settings)
        )
        claimed = cap_batch(claimed, cap)
    return SweepDecision(count, sent_rows(claimed, spec, settings))


@dataclass(frozen=True)
class StageLog:
    """A stage table as its last snapshot plus the stamps of the sweeps run since.

    Stamping touches at most a cap's worth of ids per sweep, so instead of
    rewriting the whole stage after every sweep, each sweep writes its small
    set of stamp events to its own folder under ``folder``; readers apply
    them to ``base`` with one join (``apply_stamps``).  ``compact`` writes a
    new snapshot once, at the end of a run or a replay.
    """

    base: DataFrame
    folder: str
    settings: Settings = DEFAULT_SETTINGS
    sweeps: int = 0

    def _event_path(self, seq: int) -> str:
        return f"{self.folder.rstrip('/')}/{seq:06d}"

    def current(self) -> DataFrame:
        return apply_stamps(self.base, self.stamps(), self.settings) if self.sweeps else self.base

    def stamps(self) -> DataFrame:
        """The stamps of all sweeps so far; there must be one."""
        paths = [self._event_path(seq) for seq in range(1, self.sweeps + 1)]
        return self.base.sparkSession.read.schema(schemas.STAMP).parquet(*paths)

    def record(self, sent: DataFrame, as_of: str | datetime) -> "StageLog":
        """Append the stamps of one sweep that sent ``sent``."""
        seq = self.sweeps + 1
        write_table(stamp_events(sent, as_of, seq), self._event_path(seq), schemas.STAMP)
        return replace(self, sweeps=seq)

    def compact(self, path: str) -> str:
        write_table(self.current(), path, schemas.STAGE)
        return path


@dataclass(frozen=True)
class SweepOutcome:
    report: dict
    sent_path: str | None
    stage: StageLog


def report_row(spec: SweepSpec, as_of, gate: int | None, sent: int, stamped: int, error: str | None) -> dict:
    return {
        "sweep": spec.name,
        "as_of": parse_time(as_of),
        "gate_count": gate,
        "has_work": None if gate is None else gate > 0,
        "sent": sent,
        "stamped": stamped,
        "error": error,
    }


def report_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A small report table from the driver-side report rows (one per sweep)."""
    data = [tuple(r[f] for f in schemas.RUN_REPORT.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schemas.RUN_REPORT)


def read_sent(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SENT)


def _sent_and_stamped(sent: DataFrame, stamped: DataFrame) -> tuple[int, int]:
    """Both counts in one Spark job; two numbers reach the driver."""
    both = sent.agg(F.count(F.lit(1)).alias("n")).select(F.lit("sent").alias("what"), "n").unionByName(
        stamped.agg(F.count(F.lit(1)).alias("n")).select(F.lit("stamped").alias("what"), "n")
    )
    counts = {r["what"]: int(r["n"]) for r in both.collect()}
    return counts["sent"], counts["stamped"]


def commit_sweep(spark: SparkSession, decide: Callable[[], SweepDecision], spec: SweepSpec, store: RunStore,
                 run_id: str) -> tuple[int, DataFrame]:
    """The gate count and sent rows of a sweep, decided once per run id and read back from then on."""
    sent_path = store.run_path(run_id, spec.name, "sent")
    marker_path = store.run_path(run_id, spec.name, "sent_committed")
    if exists(spark, marker_path):
        gate = int(read_table(spark, marker_path, _MARKER).first()["gate_count"])
    else:
        decision = decide()
        gate = decision.gate_count
        write_table(decision.sent, sent_path, schemas.SENT)
        write_table(spark.createDataFrame([(run_id, gate)], _MARKER), marker_path, _MARKER)
    return gate, read_sent(spark, sent_path)


def send_requests(sent: DataFrame, spec: SweepSpec, store: RunStore, run_id: str) -> None:
    """Put the requests of a sweep into the outbox."""
    outbox = sent.select(F.lit(None).cast("bigint").alias("command_id"), F.lit(spec.name).alias("branch"), "*")
    write_requests(outbox, store, run_id, branch=spec.name)


def run_sweep(stage: StageLog, log: DataFrame, as_of: str | datetime, spec: SweepSpec, cap: int | None,
              store: RunStore, run_id: str, settings: Settings = DEFAULT_SETTINGS,
              cap_error: str | None = None) -> SweepOutcome:
    """Decide, record and carry out one sweep under ``run_id``.

    The sent rows are written once with a commit marker; a rerun with the same
    run id reuses them.  The request outbox and the stamps both come from that
    copy, outbox first.  ``cap_error`` reports a missing or repeated cap:
    nothing is sent or stamped and the report carries the error.  Returns the
    outcome with the stage log extended by this sweep's stamps.
    """
    spark = stage.base.sparkSession
    if cap_error is not None:
        return SweepOutcome(report_row(spec, as_of, None, 0, 0, cap_error), None, stage)
    before = stage.current()
    gate, sent = commit_sweep(spark, lambda: compute_sweep(before, log, as_of, spec, cap, settings), spec, store, run_id)
    send_requests(sent, spec, store, run_id)
    n_sent, n_stamped = _sent_and_stamped(sent, stamped_rows(before, sent, as_of, settings))
    after = stage.record(sent, as_of)
    return SweepOutcome(report_row(spec, as_of, gate, n_sent, n_stamped, None), store.run_path(run_id, spec.name, "sent"), after)


def committed(spark: SparkSession, store: RunStore, run_id: str, spec: SweepSpec) -> int:
    """Rows that a sweep has committed under ``run_id`` so far."""
    if not exists(spark, store.run_path(run_id, spec.name, "sent_committed")):
        return 0
    return read_sent(spark, store.run_path(run_id, spec.name, "sent")).count()


def cap_or_error(worklist: DataFrame) -> tuple[int | None, str | None]:
    try:
        return read_cap(worklist), None
    except CapError as err:
        return None, str(err)


# The stage each sweep reads and stamps, and the sweeps of one day in order.
# Customer and establishment sweeps touch different stages, so the two
# chains run side by side on two driver threads.
CHAINS = {"customers": (COMPANIES, PERSONS), "establishments": (ESTABLISHMENTS,)}


def window_requests(log: DataFrame, as_of: datetime, store: RunStore, run_id: str,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The newest requests of each tax number inside the run's window, written once per run.

    Every sweep of the run (gate and selection alike) starts from exactly
    these rows, copies included: the newest rows of the newest rows are the
    same rows.  So the history is scanned and aggregated once per run time
    instead of twice per sweep, and later steps read a small table.
    """
    path = store.run_path(run_id, "window_requests")
    write_table(latest_recent_requests(log, as_of, settings), path, schemas.REQUEST_LOG)
    return read_table(log.sparkSession, path, schemas.REQUEST_LOG)


def _run_chain(stage: StageLog, specs: tuple[SweepSpec, ...], window: DataFrame, as_of: datetime, run_id: str,
               cap: int | None, cap_error: str | None, store: RunStore,
               settings: Settings) -> tuple[dict[str, SweepOutcome], StageLog]:
    """Run ``specs`` on one stage in order, given the run's ``window_requests``.

    A failing sweep is reported, with the rows that it had committed, and the chain goes on with
    the last good stage.
    """
    results = {}
    for spec in specs:
        try:
            outcome = run_sweep(stage, window, as_of, spec, cap, store, run_id, settings, cap_error)
        except Exception as err:  # reported; the other sweeps still run
            sent = committed(stage.base.sparkSession, store, run_id, spec)
            outcome = SweepOutcome(report_row(spec, as_of, None, sent, 0, f"{type(err).__name__}: {err}"), None, stage)
        results[spec.name] = outcome
        stage = outcome.stage
    return results, stage


@dataclass(frozen=True)
class DailyOutcome:
    reports: list[dict]
    sent_paths: dict[str, str | None]
    stages: dict[str, StageLog]


def daily_sweeps(customers: DataFrame, establishments: DataFrame, log: DataFrame, worklist: DataFrame,
                 as_of: str | datetime, store: RunStore, run_id: str,
                 settings: Settings = DEFAULT_SETTINGS, compact: bool = True) -> DailyOutcome:
    """Companies, persons and establishments for one run time and one cap.

    Persons read the customer stage with the company sweep's stamps applied.
    With ``compact`` the stamped stages are written as new snapshots under
    ``<run_id>/stages``.
    """
    as_of = parse_time(as_of)
    cap, cap_error = cap_or_error(worklist)
    window = window_requests(log, as_of, store, run_id, settings)
    bases = {"customers": customers, "establishments": establishments}
    logs = {name: StageLog(base, store.run_path(run_id, "stamps", name), settings) for name, base in bases.items()}
    with ThreadPoolExecutor(max_workers=len(CHAINS)) as pool:
        futures = {
            name: pool.submit(_run_chain, logs[name], specs, window, as_of, run_id, cap, cap_error, store, settings)
            for name, specs in CHAINS.items()
        }
        done = {name: future.result() for name, future in futures.items()}
    outcomes = {name: outcome for results, _ in done.values() for name, outcome in results.items()}
    reports = [outcomes[spec.name].report for spec in SWEEPS]
    write_table(report_frame(customers.sparkSession, reports), store.run_path(run_id, "report"), schemas.RUN_REPORT)
    finals = {name: stage for name, (_, stage) in done.items()}
    if compact:
        for name, stage in finals.items():
            stage.compact(store.snapshot_path(run_id, name))
    return DailyOutcome(reports, {name: outcome.sent_path for name, outcome in outcomes.items()}, finals)


def read_daily_report(spark: SparkSession, store: RunStore, run_id: str) -> DataFrame:
    return read_table(spark, store.run_path(run_id, "report"), schemas.RUN_REPORT)


def resend_overlap(customers: DataFrame, establishments: DataFrame, log: DataFrame,
                   as_of: str | datetime, cap: int | None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Requests that both the company and the establishment sweep of one run resend."""
    companies = compute_sweep(customers, log, as_of, COMPANIES, cap, settings).sent
    stores = compute_sweep(establishments, log, as_of, ESTABLISHMENTS, cap, settings).sent
    by_company = companies.groupBy("request_id", "tax_number").agg(F.count(F.lit(1)).alias("company_sends"))
    by_establishment = stores.groupBy("request_id").agg(F.count(F.lit(1)).alias("establishment_sends"))
    return by_company.join(by_establishment, "request_id").select(
        "request_id", "tax_number", "company_sends", "establishment_sends"
    )
