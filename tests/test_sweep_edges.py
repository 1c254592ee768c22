"""Small hand-built cases for each sweep rule.

The base case is one record and one request that the company sweep sends
once and stamps once; each case changes or adds one row.  All rows are made
up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from requeue import schemas
from requeue.operators import sweep as S
from requeue.plans import sweeps as SW
from requeue.settings import Settings
from requeue.sources.tables import CapError, read_cap

AS_OF = "2024-01-29 12:00:00"
BASE_RECORD = dict(
    entity_id=1, tax_number="A", tax_kind=2, org_id=101, request_id=None,
    status="SOLICITADA HIGIENIZACAO", origin="TEP",
    last_update_ts=datetime(2024, 1, 29, 8), retry_ts=None,
)
BASE_REQUEST = dict(
    request_id=1, tax_number="A", tax_type="CNPJ", subsystem="STAGING-CUSTOMERS",
    request_ts=datetime(2024, 1, 28, 8), screening_status=None, registry_status=None,
)


def record(**change):
    return {**BASE_RECORD, **change}


def request(**change):
    return {**BASE_REQUEST, **change}


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)


def run(spark, records, requests, spec=S.COMPANIES, cap=25, settings=Settings()):
    stage = frame(spark, records, schemas.STAGE)
    log = frame(spark, requests, schemas.REQUEST_LOG)
    sent = SW.compute_sweep(stage, log, AS_OF, spec, cap, settings).sent
    stamped = S.stamped_rows(stage, sent, AS_OF, settings).count()
    return sent.count(), stamped


CASES = {
    "base": ([record()], [request()], S.COMPANIES, 25, 1, 1),
    "window includes its first midnight": ([record()], [request(request_ts=datetime(2024, 1, 22))], S.COMPANIES, 25, 1, 1),
    "window excludes the second before": (
        [record()], [request(request_ts=datetime(2024, 1, 21, 23, 59, 59))], S.COMPANIES, 25, 0, 0),
    "window has no upper bound": ([record()], [request(request_ts=datetime(2024, 1, 30))], S.COMPANIES, 25, 1, 1),
    "newer answered request hides": (
        [record()], [request(), request(request_id=2, request_ts=datetime(2024, 1, 29), screening_status="OK")],
        S.COMPANIES, 25, 0, 0),
    "newer excluded-source request hides": (
        [record()], [request(), request(request_id=2, request_ts=datetime(2024, 1, 29), subsystem="REPOM")],
        S.COMPANIES, 25, 0, 0),
    "tied requests send once": ([record()], [request(), request(request_id=2)], S.COMPANIES, 25, 1, 1),
    "stamped yesterday is due": ([record(retry_ts=datetime(2024, 1, 28, 9))], [request()], S.COMPANIES, 25, 1, 1),
    "stamped today is not due": ([record(retry_ts=datetime(2024, 1, 29, 9))], [request()], S.COMPANIES, 25, 0, 0),
    "stamped two days ago is never due": (
        [record(retry_ts=datetime(2024, 1, 27, 9))], [request()], S.COMPANIES, 25, 0, 0),
    "NULL origin is excluded": ([record(origin=None)], [request()], S.COMPANIES, 25, 0, 0),
    "stale survivor is not replaced": (
        [record(), record(entity_id=2, last_update_ts=datetime(2024, 1, 10))], [request()], S.COMPANIES, 25, 0, 0),
    "row without update time does not feed the maximum": (
        [record(), record(entity_id=2, last_update_ts=None)], [request()], S.COMPANIES, 25, 1, 1),
    "same id under two origins sends both": (
        [record(), record(origin="NGAT")], [request()], S.COMPANIES, 25, 2, 2),
    "stamp goes by id in any status": (
        [record(), record(tax_number="B", status="PROCESSADO")], [request()], S.COMPANIES, 25, 1, 2),
    "first claim holds across tax numbers": (
        [record(), record(tax_number="B")], [request(), request(request_id=2, tax_number="B")],
        S.COMPANIES, 25, 1, 2),
    "highest id survives": ([record(), record(entity_id=2)], [request()], S.COMPANIES, 25, 1, 1),
    "establishments keep every row": ([record(), record(entity_id=2)], [request()], S.ESTABLISHMENTS, 25, 2, 2),
    "establishment gate can block the sweep": (
        [record(), record(entity_id=2, status="PROCESSADO")], [request()], S.ESTABLISHMENTS, 25, 0, 0),
    "cap of zero sends nothing": ([record()], [request()], S.COMPANIES, 0, 0, 0),
    "negative cap sends nothing": ([record()], [request()], S.COMPANIES, -3, 0, 0),
    "NULL tax numbers never pair": ([record(tax_number=None)], [request(tax_number=None)], S.COMPANIES, 25, 0, 0),
    "empty tax numbers never pair": ([record(tax_number="")], [request(tax_number="")], S.COMPANIES, 25, 0, 0),
    "persons sweep pairs CPF with kind 1": (
        [record(tax_kind=1)], [request(tax_type="CPF")], S.PERSONS, 25, 1, 1),
    "cap counts across tax numbers": (
        [record(), record(entity_id=2, tax_number="B")], [request(), request(request_id=2, tax_number="B")],
        S.COMPANIES, 1, 1, 1),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_sweep_case(spark, name):
    records, requests, spec, cap, sent, stamped = CASES[name]
    assert run(spark, records, requests, spec, cap) == (sent, stamped)


def test_older_stamps_correction(spark):
    records = [record(retry_ts=datetime(2024, 1, 27, 9))]
    assert run(spark, records, [request()], settings=Settings(retry_older_stamps=True)) == (1, 1)


def test_establishment_survivor_correction(spark):
    records = [record(), record(entity_id=2)]
    fixed = Settings(fix_establishment_survivor=True)
    assert run(spark, records, [request()], S.ESTABLISHMENTS, settings=fixed) == (1, 1)


def test_persons_carry_placeholder_birth_date(spark):
    stage = frame(spark, [record(tax_kind=1)], schemas.STAGE)
    log = frame(spark, [request(tax_type="CPF")], schemas.REQUEST_LOG)
    row = SW.compute_sweep(stage, log, AS_OF, S.PERSONS, 25).sent.first()
    assert str(row["birth_date"]) == "1969-10-29" and row["tax_type"] == "CPF"


def test_large_cap_cut_matches_ordered_take(spark):
    """The range-partitioned cut for large caps keeps the same rows as the ordered take."""
    rows = [
        (i % 7, datetime(2024, 1, 28, i % 5), f"T{i % 11}", i // 3, "TEP" if i % 2 else "NGAT", 101 + i % 3)
        for i in range(400)
    ]
    claimed = spark.createDataFrame(rows, schemas.PAIR).repartition(5)
    want = sorted(map(tuple, claimed.orderBy(*S.pair_order()).limit(137).collect()))
    got = sorted(map(tuple, S._cut_sorted(claimed, 137).collect()))
    assert got == want


def test_cap_must_be_on_exactly_one_row(spark):
    def worklist(caps):
        return spark.createDataFrame([(i, "TEP", "SUP-1", c) for i, c in enumerate(caps)], schemas.WORKLIST)

    assert read_cap(worklist([None, 7, None])) == 7
    with pytest.raises(CapError):
        read_cap(worklist([None, None]))
    with pytest.raises(CapError):
        read_cap(worklist([5, 5]))


def test_stamping_twice_equals_once(spark):
    stage = frame(spark, [record(), record(entity_id=2), record(retry_ts=datetime(2024, 1, 28))], schemas.STAGE)
    sent = spark.createDataFrame([(1,)], "entity_id BIGINT")
    once = S.stamp_retries(stage, sent, AS_OF)
    twice = S.stamp_retries(once, sent, AS_OF)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.filter(F.col("retry_ts") == F.lit(AS_OF).cast("timestamp_ntz")).count() == 2
