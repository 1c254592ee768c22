"""Why pending records wait, when they come due, and what cleaning the tables changes."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from requeue import jobs, schemas
from requeue.operators import history as H
from requeue.operators import sweep as S
from requeue.plans import backlog as B
from requeue.plans import replay as RP
from requeue.sources import outbox as O
from requeue.sources import tables as T

NOW = datetime(2025, 6, 18, 9, 30)
PENDING = "SOLICITADA HIGIENIZACAO"


def ago(days):
    return NOW - timedelta(days=days)


def record(entity_id, tax, kind=2, origin="TEP", updated=1, stamped=None, status=PENDING, org=101):
    return (entity_id, tax, kind, org, None, status, origin, None if updated is None else ago(updated),
            None if stamped is None else ago(stamped))


def request(request_id, tax, kind="CNPJ", asked=2, source="PORTAL-CADASTRO", answer=None):
    return (request_id, tax, kind, source, ago(asked), answer, None)


@pytest.fixture
def frames(spark):
    return lambda records, requests: (
        spark.createDataFrame(records, schemas.STAGE), spark.createDataFrame(requests, schemas.REQUEST_LOG)
    )


def test_each_reason_names_the_first_rule_that_stops_a_record(spark, frames):
    customers, log = frames(
        [
            record(1, "A", kind=3), record(2, "A", origin="REPOM"), record(3, "A", origin=None),
            record(4, "B"), record(5, "B"), record(6, "C", updated=None), record(7, "D", updated=9),
            record(8, "E", stamped=0), record(9, "F", stamped=2), record(10, "G"), record(11, "H"), record(12, "I"),
            record(13, "J"), record(13, "K"), record(14, "L", org=None), record(14, "L", org=None), record(15, "M", stamped=1),
            record(16, "N", status="PROCESSADO"), record(17, "P", kind=1), record(18, None),
        ],
        [
            request(50, "B"), request(51, "H", answer="OK"), request(52, "I", source="REPOM"), request(53, "J", asked=3),
            request(54, "K", asked=2), request(55, "L", asked=4), request(56, "M", asked=1), request(56, "M", asked=1),
            request(57, "E"), request(58, "P", kind="CPF", asked=9),
        ],
    )
    shops, _ = frames([record(90, "L"), record(91, "L", kind=1), record(92, "B", updated=8)], [])
    rows = B.explain_pending(customers, shops, log, NOW, cap=3).collect()
    reasons = Counter((r.stage[0], r.sweep, r.entity_id, r.tax_number, r.reason) for r in rows)
    mine = lambda *found: Counter({("c", "companies", *f): 1 for f in found})
    assert reasons == mine(
        (2, "A", "excluded_origin"), (3, "A", "excluded_origin"), (4, "B", "superseded"), (5, "B", "sent"),
        (6, "C", "superseded"), (7, "D", "stale"), (8, "E", "stamped"), (9, "F", "stranded"), (10, "G", "never_requested"),
        (11, "H", "answered"), (12, "I", "unserved"), (13, "J", "sent"), (13, "K", "claimed"), (15, "M", "over_cap"),
        (18, None, "superseded"),
    ) + Counter({
        ("c", None, 1, "A", "no_sweep"): 1, ("c", "persons", 17, "P", "unserved"): 1,
        ("e", "establishments", 90, "L", "sent"): 1, ("e", None, 91, "L", "no_sweep"): 1,
        ("e", "establishments", 92, "B", "stale"): 1,
    }) + Counter({("c", "companies", 14, "L", "sent"): 2})


def test_closed_gate_is_a_reason(spark, frames):
    # The establishment gate looks at the highest id of a tax number only, which is not pending here.
    shops, log = frames([record(1, "A"), record(2, "A", status="PROCESSADO")], [request(5, "A")])
    (row,) = B.explain_pending(shops.limit(0), shops, log, NOW, cap=3).collect()
    assert (row.entity_id, row.reason) == (1, "gate_closed")


def test_sent_and_claimed_agree_with_the_sweeps(spark, smallest):
    reasons = {(r.sweep, r.reason): r["count"] for r in
               jobs.explain_pending(spark, smallest).groupBy("sweep", "reason").count().collect()}
    t = T.Tables.read(spark, smallest)
    waiting = sum(stage.filter(F.col("status") == PENDING).count() for stage in (t.customers, t.establishments))
    assert sum(reasons.values()) == waiting
    for spec, job in zip(S.SWEEPS, (jobs.sweep_companies, jobs.sweep_persons, jobs.sweep_establishments)):
        assert reasons.get((spec.name, "sent"), 0) == job(spark, smallest).count()


@pytest.mark.parametrize("tables", ["smallest", "odd"])
def test_due_periods_hold_exactly_the_days_on_which_a_record_is_due(spark, request, tables):
    folder = request.getfixturevalue(tables)
    t = T.Tables.read(spark, folder)
    periods = jobs.due_periods(spark, folder).collect()
    for day in (date(2025, 5, 20), date(2025, 6, 18), date(2025, 6, 21)):
        found = Counter(tuple(r)[:5] for r in periods if r.last_day >= day and (r.first_day is None or r.first_day <= day))
        wanted = Counter()
        for spec in S.SWEEPS:
            as_of = datetime.combine(day, time(12))
            due = S.due_records(t.establishments if spec.establishment else t.customers, as_of, spec)
            due = due.join(S.open_requests(t.request_log, as_of, spec.tax_type), "tax_number", "left_semi")
            wanted.update((spec.name, r.entity_id, r.tax_number, r.origin, r.org_id) for r in due.collect())
        assert found == wanted and wanted


def plain_attempts(rows):
    """(request_id, attempt) by walking through each party's requests."""
    found, waiting = set(), Counter()
    for tax, _, request_id, answered in sorted({(r[1], r[4], r[0], r[5] is not None) for r in rows}):
        waiting[tax] += 1
        found.add((request_id, waiting[tax]))
        if answered:
            waiting[tax] = 0
    return found


def test_attempts_of_a_party_spread_over_many_tasks(spark, frames):
    # One party holds nearly all requests, with long unanswered stretches and equal times.
    rows = [request(i, "hot", asked=(4000 - i) // 3, answer="OK" if i in (5, 700, 701, 2900) else None) for i in range(4000)]
    rows += [request(10_000 + i, f"{i % 7}", asked=i % 5, answer="OK" if i % 3 == 0 else None) for i in range(200)]
    _, log = frames([], rows + rows[::9])
    series = H.request_series(log)
    assert series.filter("tax_number = 'hot'").select("part").distinct().count() > 4
    assert [r.tax_number for r in H.split_parties(series).collect()].count("hot") == 1
    numbered = H.numbered_attempts(log).select("request_id", "attempt").collect()
    assert len(numbered) == 4200 and {tuple(r) for r in numbered} == plain_attempts(rows)


def test_stamp_history_adds_up_to_the_replay(spark, smallest, tmp_path):
    t = T.Tables.read(spark, smallest)
    replay = RP.replay_sweeps(t.customers, t.establishments, t.request_log, T.read_cap(t.worklist), date(2025, 6, 16),
                              date(2025, 6, 18), time(9, 30), O.RunStore(str(tmp_path)), "replay")
    history = RP.stamp_history(replay).collect()
    totals = {(r.as_of.date(), r.sweep): (r.sent, r.stamped) for r in replay.report().collect()}
    sums = {key: (0, 0) for key in totals}
    numbers: dict[tuple, list] = {}
    order = {"companies": 0, "persons": 1, "establishments": 0}
    for r in history:
        sent, stamped = sums[r.run_day, r.sweep]
        sums[r.run_day, r.sweep] = sent + r.sends, stamped + r.stamped_rows
        numbers.setdefault((r.sweep == "establishments", r.entity_id), []).append((r.run_day, order[r.sweep], r.stamp_no))
    assert sums == totals and all(r.stamped_rows > 0 for r in history)
    assert all([n for _, _, n in sorted(stamps)] == [*range(1, len(stamps) + 1)] for stamps in numbers.values())
    assert any(len(stamps) > 1 for stamps in numbers.values())


def test_corrected_replay_stands_beside_the_standard_one(spark, smallest, tmp_path):
    days = dict(first_day=date(2025, 6, 17), last_day=date(2025, 6, 18), output_root=str(tmp_path))
    standard = {(r.run_day, r.sweep): (r.sent, r.stamped) for r in jobs.sweep_backfill(spark, smallest, **days).collect()}
    rows = jobs.daily_sweeps_intended(spark, smallest, **days).collect()
    assert {(r.run_day, r.sweep): (r.standard_sent, r.standard_stamped) for r in rows} == standard
    assert sum(r.sent for r in rows if r.sweep != "establishments") >= sum(n for (_, s), (n, _) in standard.items() if s != "establishments")
