"""Physical plans of the sweep steps: pushdown, pruning, no Python, no windows.

Plans are read from ``explain("formatted")`` output.
"""

from __future__ import annotations

import pytest

from requeue.operators import latest as L
from requeue.operators import sweep as S
from requeue.operators.profile import profile_table
from requeue.sources import tables as T

AS_OF = "2025-06-18 09:30:00"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables(spark, smallest):
    return T.Tables.read(spark, smallest)


def test_window_start_reaches_the_request_scan(tables, capsys):
    plan = _plan(S.open_requests(tables.request_log, AS_OF, "CNPJ"), capsys)
    assert "GreaterThanOrEqual(request_ts,2025-06-11T00:00)" in plan


def test_update_and_stamp_filters_reach_the_stage_scan(tables, capsys):
    plan = _plan(S.due_customers(tables.customers, AS_OF, 2), capsys)
    assert "GreaterThanOrEqual(last_update_ts,2025-06-11T00:00)" in plan
    assert "IsNull(retry_ts)" in plan


def test_profile_reads_a_table_once(tables, capsys):
    plan = _plan(profile_table(tables.worklist, "worklist"), capsys)
    assert plan.count("Scan parquet") == 2  # once in the tree, once in the details


def test_decision_runs_in_the_jvm_without_windows(tables, capsys):
    claimed = S.first_claim(S.open_requests(tables.request_log, AS_OF, "CNPJ"),
                            S.due_customers(tables.customers, AS_OF, 2))
    plan = _plan(claimed, capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window " not in plan and "Window\n" not in plan


def test_newest_rule_reads_only_the_columns_it_needs(tables, capsys):
    plan = _plan(L.latest_requests(tables.request_log).select("tax_number", "request_ts"), capsys)
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas
    assert all("screening_status" not in line for line in read_schemas)


def test_bounded_stamp_sets_are_broadcast(spark, tables, capsys):
    sent = tables.customers.select("entity_id").limit(3)
    events = S.stamp_events(sent, AS_OF, 1)
    plan = _plan(S.apply_stamps(tables.customers, events), capsys)
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)
