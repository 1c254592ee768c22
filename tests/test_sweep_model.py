"""Random small tables against a row-at-a-time model of the resend loop.

The model walks open requests in order, opens a cursor of due records for
each, stamps by id as it sends and stops at the cap, the way the nested
loops of the original job do.  The Spark sweep uses set operations instead;
both must send the same rows and stamp the same number of rows.  All data is
made up for the test.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from requeue import schemas
from requeue.operators import sweep as S
from requeue.plans import sweeps as SW

AS_OF = datetime(2024, 1, 29, 12)
DAY = AS_OF.date()
START = datetime.combine(DAY - timedelta(days=7), datetime.min.time())
PENDING = "SOLICITADA HIGIENIZACAO"


def blank(v):
    return v is None or v == ""


def due(r):
    return r["retry_ts"] is None or r["retry_ts"].date() == DAY - timedelta(days=1)


def model(records, requests, spec, cap):
    times = {}
    for q in requests:
        if not blank(q["tax_number"]) and q["request_ts"] is not None:
            times[q["tax_number"]] = max(times.get(q["tax_number"], q["request_ts"]), q["request_ts"])

    def newest_open(q, any_source):
        return (
            not blank(q["tax_number"]) and q["request_ts"] is not None
            and q["request_ts"] == times[q["tax_number"]] and q["request_ts"] >= START
            and q["tax_type"] == spec.tax_type and blank(q["screening_status"]) and blank(q["registry_status"])
            and (any_source or (not blank(q["subsystem"]) and q["subsystem"] != "REPOM"))
        )

    def customer_survivor(r):
        if blank(r["status"]) or blank(r["origin"]) or blank(r["tax_number"]):
            return False
        ids = [e["entity_id"] for e in records if e["status"] == r["status"] and e["origin"] == r["origin"]
               and e["tax_number"] == r["tax_number"] and e["last_update_ts"] is not None]
        return bool(ids) and r["entity_id"] == max(ids)

    def gate_survivor(r):
        if not spec.establishment:
            return customer_survivor(r)
        if blank(r["tax_number"]):
            return False
        return r["entity_id"] == max(e["entity_id"] for e in records if e["tax_number"] == r["tax_number"])

    def record_ok(r):
        return (r["status"] == PENDING and r["tax_kind"] == spec.tax_kind and not blank(r["origin"])
                and r["origin"] != "REPOM" and due(r))

    gate = sum(
        1 for q in requests if newest_open(q, True)
        for r in records if record_ok(r) and gate_survivor(r) and r["tax_number"] == q["tax_number"]
    )
    if gate == 0:
        return [], 0
    state = [dict(r) for r in records]
    opens = sorted({(q["request_ts"], q["request_id"], q["tax_number"]) for q in requests if newest_open(q, False)})
    sent, count = [], 0
    for ts, rid, tax in opens:
        cursor = [
            r for r in state
            if r["tax_number"] == tax and record_ok(r) and r["last_update_ts"] is not None
            and r["last_update_ts"] >= START and (spec.establishment or customer_survivor(r))
        ]
        cursor.sort(key=lambda r: (r["entity_id"], r["origin"], r["org_id"] is None, r["org_id"] or 0))
        for r in cursor:
            if cap is not None and count >= cap:
                break
            for s in state:
                if s["entity_id"] == r["entity_id"] and due(s):
                    s["retry_ts"] = AS_OF
            sent.append((r["entity_id"], r["origin"], r["org_id"], tax, rid, ts))
            count += 1
    stamped = sum(1 for a, b in zip(records, state) if a["retry_ts"] != b["retry_ts"])
    return sent, stamped


times_ = st.sampled_from([None, datetime(2024, 1, 29, 8), datetime(2024, 1, 10), datetime(2024, 1, 25, 3)])
stamps = st.sampled_from([None, None, datetime(2024, 1, 28, 7), datetime(2024, 1, 29, 1), datetime(2024, 1, 27)])
taxes = st.sampled_from(["A", "B", "C", "", None])
record_st = st.fixed_dictionaries({
    "entity_id": st.integers(1, 4), "tax_number": taxes, "tax_kind": st.sampled_from([1, 2, 2, None]),
    "org_id": st.sampled_from([101, 102, None]), "request_id": st.none(),
    "status": st.sampled_from([PENDING, PENDING, "PROCESSADO", None]),
    "origin": st.sampled_from(["TEP", "NGAT", "REPOM", None, ""]),
    "last_update_ts": times_, "retry_ts": stamps,
})
request_st = st.fixed_dictionaries({
    "tax_number": taxes, "tax_type": st.sampled_from(["CNPJ", "CNPJ", "CPF", None]),
    "subsystem": st.sampled_from(["STAGING-CUSTOMERS", "STAGING-CUSTOMERS", "REPOM", None]),
    "request_ts": st.sampled_from([datetime(2024, 1, 28), datetime(2024, 1, 29, 6), datetime(2024, 1, 21), None]),
    "screening_status": st.sampled_from([None, None, "OK", ""]), "registry_status": st.sampled_from([None, None, "REGULAR"]),
})


@st.composite
def inputs(draw):
    records = draw(st.lists(record_st, min_size=1, max_size=8))
    bodies = draw(st.lists(request_st, min_size=1, max_size=6))
    requests = [{"request_id": i + 1, **b} for i, b in enumerate(bodies)]
    copies = draw(st.lists(st.sampled_from(requests), max_size=2))
    spec = draw(st.sampled_from([S.COMPANIES, S.PERSONS, S.ESTABLISHMENTS]))
    cap = draw(st.sampled_from([None, 0, 1, 2, 25]))
    return records, requests + copies, spec, cap


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=inputs())
def test_sweep_matches_row_model(spark, case):
    records, requests, spec, cap = case
    stage = spark.createDataFrame([tuple(r[f] for f in schemas.STAGE.fieldNames()) for r in records], schemas.STAGE)
    log = spark.createDataFrame(
        [tuple(q[f] for f in schemas.REQUEST_LOG.fieldNames()) for q in requests], schemas.REQUEST_LOG
    )
    sent = SW.compute_sweep(stage, log, AS_OF, spec, cap).sent
    got = Counter(
        (r["entity_id"], r["origin"], r["org_id"], r["tax_number"], r["request_id"], r["request_ts"])
        for r in sent.collect()
    )
    want_sent, want_stamped = model(records, requests, spec, cap)
    assert got == Counter(want_sent)
    assert S.stamped_rows(stage, sent, AS_OF).count() == want_stamped
