"""Answers and the requests they belong to, tickets, and records that share tax numbers."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import compare
from requeue import jobs, schemas
from requeue.operators import answers as A
from requeue.operators import groups as G
from requeue.operators import history as H
from requeue.operators import spread
from requeue.sources import tables as T
from requeue.streaming import answers as SA
from requeue.streaming.commands import StreamPaths

START = datetime(2025, 6, 1)


def at(hours):
    return START + timedelta(hours=hours)


def request(request_id, tax, hours, kind="CPF", status=None):
    return (request_id, tax, kind, None, None if hours is None else at(hours), status, None)


def answer(answer_id, request_id, hours, screening="OK", registry=None):
    return (answer_id, request_id, None if hours is None else at(hours), screening, registry)


def tables_of(spark, requests, answers):
    return spark.createDataFrame(requests, schemas.REQUEST_LOG), spark.createDataFrame(answers, schemas.ANSWERS)


def test_waits_of_one_busy_day_are_ranked_over_many_tasks(spark):
    rng = random.Random(5)
    waits = {i: rng.choice([rng.randrange(-5, 300), 7]) for i in range(3000)}
    requests = [request(i, "A", 1) for i in waits] + [request(5000 + i, "B", 1) for i in range(50)] + [request(9000, "C", 30, kind=None)]
    answers = [answer(i, i, 1 + wait) for i, wait in waits.items()] + [answer(7000, 9000, 40, screening="", registry=None)]
    log, given = tables_of(spark, requests + requests[::7], answers + answers[::5])
    rows = {r.tax_type: r for r in A.answer_times(log, given).collect()}
    ordered = sorted(waits.values())
    busy = rows["CPF"]
    assert (busy.requests, busy.answered, busy.late) == (3050, 3000, sum(at(1 + w).date() > (START + timedelta(7)).date() for w in ordered))
    assert (busy.median_hours, busy.p90_hours) == (ordered[1499], ordered[2699])
    assert tuple(rows[None])[2:] == (1, 0, 0, None, None)


def test_longer_tables_mean_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    log, given = tables_of(spark, [request(i, "A", 1) for i in range(3000)], [answer(i, i, 1 + i % 100) for i in range(2000)])
    tasks = spread.tasks_for(log, given)
    timed = A.with_first_answer(log.select("request_id", "request_ts"), given, tasks)
    sizes = [r["count"] for r in timed.groupBy(F.spark_partition_id()).count().collect()]
    assert tasks == 30 and sum(sizes) == 3000 and max(sizes) < 200
    assert [tuple(r)[2:] for r in A.answer_times(log, given).collect()] == [(3000, 2000, 0, 49, 89)]


def test_resends_of_a_party_spread_over_many_tasks(spark):
    rng = random.Random(6)
    requests = [request(i, "hot" if i % 10 else f"{i % 70}", i // 2) for i in range(3000)]
    answered = {i: i // 2 + rng.choice([0, 1, 40, 90]) for i in range(3000) if rng.random() < 0.5}
    log, given = tables_of(spark, requests + requests[::9], [answer(i, i, h) for i, h in answered.items()])
    wanted, last = Counter(), {}
    for request_id, tax, _, _, ts, *_ in requests:
        before = last.get(tax)
        last[tax] = (request_id, ts)
        if before is None or (before[0] in answered and at(answered[before[0]]) <= ts):
            continue
        kind = "needless" if before[0] in answered else "helped" if request_id in answered else "futile"
        wanted[(ts.date() - before[1].date()).days, kind] += 1
    rows = H.resend_timing(log, given).collect()
    assert Counter({(r.days_waited, k): r[k] for r in rows for k in ("needless", "helped", "futile") if r[k]}) == wanted
    assert all(r.resends == r.needless + r.helped + r.futile for r in rows)


def test_answers_may_come_in_any_order_and_again(spark, tmp_path):
    requests = [request(1, "A", 0, status="DIVERGENTE"), request(1, "A", 0, status="DIVERGENTE"), request(2, "B", 0), request(3, "", 0, status="OK")]
    answers = [
        answer(10, 1, 5, "OK"), answer(11, 1, 4, "NAO LOCALIZADO", "REGULAR"), answer(12, 1, None, "X", "Y"), answer(13, 2, 3, "", "BAIXADA"),
        answer(14, 2, 3, None, "NULA"), answer(15, None, 1), answer(16, 99, 1), answer(16, 99, 1),
    ]
    log, _ = tables_of(spark, requests, answers)
    paths, inbox = StreamPaths(str(tmp_path / "out")), str(tmp_path / "inbox")
    for part in (answers[4:], answers[:4], answers[2:6], []):
        if part:
            spark.createDataFrame(part, schemas.ANSWERS).write.mode("append").parquet(inbox)
        SA.start_answer_stream(SA.answer_stream(spark, inbox), paths).awaitTermination()
    assert SA.received_answers(spark, paths).count() == len(answers) + 4
    SA.write_answered_history(log, paths, "first")
    first = SA.read_answered_history(spark, paths, "first")
    assert Counter((r.request_id, r.screening_status, r.registry_status) for r in first.collect()) == {
        (1, "OK", "REGULAR"): 2, (2, None, "NULA"): 1, (3, "OK", None): 1,
    }
    assert sorted(r.answer_id for r in SA.read_unmatched(spark, paths, "first").collect()) == [15, 16]
    assert Counter(map(tuple, SA.answered_history(first, paths).collect())) == Counter(map(tuple, first.collect()))


def plain_groups(rows):
    """Groups of (stage, id, tax number) rows, joined one number after the other."""
    group = {(stage, i): {(stage, i)} for stage, i, _ in rows}
    holder = {}
    for stage, i, tax in rows:
        digits = "".join(c for c in tax or "" if c in "0123456789")
        if digits.strip("0"):
            one, other = group[stage, i], group[holder.setdefault(digits, (stage, i))]
            if one is not other:
                one |= other
                group.update(dict.fromkeys(one, one))
    numbers = Counter(min(group[record]) for record in holder.values())
    return {(*record, *min(members), len(members), numbers[min(members)]) for record, members in group.items()}


def groups_of(customers, establishments):
    return [tuple(r) for r in G.record_groups(customers, establishments).collect()]


def test_groups_join_over_many_steps_and_hot_numbers(spark):
    rng = random.Random(7)
    # A long chain, a number that a third of all records hold, random links, and numbers that link nothing.
    rows = [("customer", 1000 - i // 2, f"5{(i + 1) // 2:04}") for i in range(400)] + [("establishment", i, "77.7/7") for i in range(300)]
    rows += [(rng.choice(["customer", "establishment"]), 2000 + rng.randrange(300), f"9-{rng.randrange(250)}") for _ in range(350)]
    rows += [("customer", 3000 + i, tax) for i, tax in enumerate([None, "", "000", "0.0", "x"])]
    stage = lambda name: spark.createDataFrame(
        [(i, tax, None, None, None, None, None, None, None) for s, i, tax in rows + rows[::6] if s == name], schemas.STAGE
    )
    found = groups_of(stage("customer"), stage("establishment"))
    assert len(found) == len(set(found)) and set(found) == plain_groups(rows)
    empty = stage("none")
    assert groups_of(empty, empty) == []


@pytest.mark.parametrize("tables", ["smallest", "odd"])
def test_groups_of_whole_tables(spark, request, tables):
    t = T.Tables.read(spark, request.getfixturevalue(tables))
    rows = [(name, r.entity_id, r.tax_number) for name, df in (("customer", t.customers), ("establishment", t.establishments))
            for r in df.select("entity_id", "tax_number").collect()]
    found = groups_of(t.customers, t.establishments)
    assert len(found) == len(set(found)) and set(found) == plain_groups(rows)


def test_text_filters_reach_the_scan(spark, smallest):
    for df, value in ((jobs.for_ticket(spark, smallest), "MASS-0001"), (jobs.pending(spark, smallest), "SOLICITADA HIGIENIZACAO")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert f",{value})" in plan.split("PushedFilters: ")[1].split("]")[0]
    assert jobs.for_ticket(spark, smallest, "").count() == jobs.for_ticket(spark, smallest, None).count() == 0
