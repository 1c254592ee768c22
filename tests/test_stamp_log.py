"""Stamp events folded over a stage equal one stamp rewrite per sweep.

A series of sweeps is drawn at random: each has a run time (several on the
same day, days skipped, occasionally out of order) and a set of sent record
ids, some repeated, some NULL, some not in the stage.  Applying the series
with ``stamp_retries`` one sweep at a time and folding all stamp events at
once with ``apply_stamps`` must give the same rows, under both settings of
the older-stamp correction.  All data is made up for the test.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from requeue import schemas
from requeue.operators import sweep as S
from requeue.settings import DEFAULT_SETTINGS, Settings

BASE_DAY = datetime(2024, 3, 10, 9, 30)

ids = st.one_of(st.none(), st.integers(1, 6))
stamps = st.one_of(st.none(), st.integers(-4, 2).map(lambda d: BASE_DAY + timedelta(days=d, hours=d % 3)))
stage_rows = st.lists(
    st.tuples(ids, st.sampled_from(["TEP", "NGAT", None]), stamps), min_size=0, max_size=12
)
sweep_series = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from([0, 0, 2, 5]), st.lists(ids, max_size=5)),
    min_size=1, max_size=5,
)


def _stage(spark, rows):
    data = [(e, "123", 2, 101, 9, "X", o, BASE_DAY, r) for e, o, r in rows]
    return spark.createDataFrame(data, schemas.STAGE)


def _sent(spark, sent_ids):
    return spark.createDataFrame([(e,) for e in sent_ids], "entity_id BIGINT")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=stage_rows, series=sweep_series, older=st.booleans())
def test_folded_stamps_equal_sweep_by_sweep(spark, rows, series, older):
    config = Settings(retry_older_stamps=older) if older else DEFAULT_SETTINGS
    stage = _stage(spark, rows)
    stepwise = stage
    events = None
    for seq, (day, hour, sent_ids) in enumerate(series, start=1):
        as_of = BASE_DAY + timedelta(days=day, hours=hour)
        sent = _sent(spark, sent_ids)
        stepwise = S.stamp_retries(stepwise, sent, as_of, config)
        e = S.stamp_events(sent, as_of, seq)
        events = e if events is None else events.unionByName(e)
    folded = S.apply_stamps(stage, events, config)
    assert folded.columns == stage.columns
    assert _rows(folded) == _rows(stepwise)


def test_no_events_leave_the_stage_unchanged(spark):
    stage = _stage(spark, [(1, "TEP", None), (None, "NGAT", BASE_DAY)])
    events = spark.createDataFrame([], schemas.STAMP)
    assert _rows(S.apply_stamps(stage, events)) == _rows(stage)
