"""A replay of run days against a plain day-by-day rewrite of the stages.

The plain replay decides each sweep with ``compute_sweep`` and rewrites the
whole stage with ``stamp_retries`` after it, freezing every snapshot, which
is the behaviour the replay must reproduce.  The replay job keeps stamps as events and
runs the two stages side by side; its report and final stages must match.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, time, timedelta

import pytest

from requeue import jobs, schemas
from requeue.operators import sweep as S
from requeue.plans import sweeps as SW
from requeue.sources import tables as T

FIRST, LAST, AT = date(2025, 6, 15), date(2025, 6, 19), time(9, 30)


def _freeze(spark, df, schema):
    return spark.createDataFrame(df.collect(), schema)


def _plain_replay(spark, folder):
    t = T.Tables.read(spark, folder)
    cap = T.read_cap(t.worklist)
    stages = {"customers": _freeze(spark, t.customers, schemas.STAGE),
              "establishments": _freeze(spark, t.establishments, schemas.STAGE)}
    report = []
    day = FIRST
    while day <= LAST:
        as_of = datetime.combine(day, AT)
        for spec in (S.COMPANIES, S.PERSONS, S.ESTABLISHMENTS):
            stage = stages[spec.stage]
            sent = _freeze(spark, SW.compute_sweep(stage, t.request_log, as_of, spec, cap).sent, schemas.SENT)
            stamped = S.stamped_rows(stage, sent, as_of).count()
            stages[spec.stage] = _freeze(spark, S.stamp_retries(stage, sent, as_of), schemas.STAGE)
            report.append((day, spec.name, sent.count(), stamped))
        day += timedelta(days=1)
    return report, stages


@pytest.mark.parametrize("tables", ["smallest", "odd"])
def test_replay_matches_plain_rewrites(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    want_report, want_stages = _plain_replay(spark, folder)
    got = jobs.sweep_backfill(spark, folder, FIRST, LAST, AT, output_root=str(tmp_path), run_id="replay")
    assert Counter(tuple(r) for r in got.collect()) == Counter(want_report)
    assert any(sent for _, _, sent, _ in want_report)
    for name, want in want_stages.items():
        final = T.load_stage_snapshot(spark, f"{tmp_path}/runs/replay/stages/{name}")
        assert Counter(tuple(r) for r in final.collect()) == Counter(tuple(r) for r in want.collect())
