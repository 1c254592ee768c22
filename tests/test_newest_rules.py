"""Which rows the newest and survivor rules keep, on small tables with ties, NULL keys and repeats."""

from __future__ import annotations

from datetime import datetime

import pytest

from requeue import schemas
from requeue.operators import latest as L
from test_sweep_edges import frame, record, request

EARLY, LATE = datetime(2024, 1, 20, 8), datetime(2024, 1, 28, 8)


def test_latest_requests_keep_ties_and_repeats(spark):
    rows = [
        request(request_id=1, request_ts=EARLY), request(request_id=2, request_ts=LATE),
        request(request_id=3, request_ts=LATE), request(request_id=3, request_ts=LATE),
        request(request_id=4, tax_number=None), request(request_id=5, tax_number="B", request_ts=None),
        request(request_id=6, tax_number="C", request_ts=EARLY),
    ]
    kept = L.latest_requests(frame(spark, rows, schemas.REQUEST_LOG)).collect()
    assert sorted(row.request_id for row in kept) == [2, 3, 3, 6]


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([record(entity_id=1), record(entity_id=2)], [2]),
        ([record(entity_id=2), record(entity_id=2)], [2, 2]),
        ([record(entity_id=1), record(entity_id=2, origin="NGAT")], [1, 2]),
        ([record(entity_id=1), record(entity_id=2, status=None)], [1]),
        ([record(entity_id=1, tax_number=None)], []),
        ([record(entity_id=1), record(entity_id=2, last_update_ts=EARLY)], [2]),
        ([record(entity_id=1), record(entity_id=2, last_update_ts=None)], [1]),
    ],
)
def test_surviving_customers(spark, rows, kept):
    found = L.surviving_customers(frame(spark, rows, schemas.STAGE)).collect()
    assert sorted(row.entity_id for row in found) == kept


def test_establishment_gate_keeps_the_highest_id_of_a_tax_number(spark):
    rows = [record(entity_id=1), record(entity_id=3, status="PROCESSADO"), record(entity_id=2, tax_number="B"),
            record(entity_id=9, tax_number=None), record(entity_id=3, status="PROCESSADO")]
    found = L.gate_establishments(frame(spark, rows, schemas.STAGE)).collect()
    assert sorted(row.entity_id for row in found) == [2, 3, 3]
