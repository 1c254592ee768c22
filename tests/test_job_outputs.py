"""What the jobs leave behind: snapshots, reports, errors, and input tables of several files."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, time

import pytest

from requeue import jobs, schemas
from requeue.operators.sweep import SWEEPS
from requeue.plans import sweeps as SW
from requeue.sources import outbox as O
from requeue.sources.tables import CapError


@pytest.fixture(scope="module")
def split_tables(spark, smallest, tmp_path_factory):
    """The smallest tables, each as a folder of three files."""
    folder = tmp_path_factory.mktemp("split")
    for name in schemas.TABLE_FILES.values():
        spark.read.parquet(f"{smallest}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [jobs.publish_stream, jobs.run_commands_stream, jobs.latest_requests_stream])
def test_streams_read_tables_of_several_files(spark, smallest, split_tables, job):
    whole, split = (Counter(map(str, job(spark, folder).collect())) for folder in (smallest, split_tables))
    assert whole and whole == split


def test_single_sweep_leaves_snapshot_and_report(spark, smallest, tmp_path):
    sent = jobs.sweep_companies(spark, smallest, output_root=str(tmp_path), run_id="one").count()
    store = O.RunStore(str(tmp_path))
    report = O.read_table(spark, store.run_path("one", "report"), schemas.RUN_REPORT).first()
    assert sent > 0 and report.sent == sent and report.error is None
    stamped = O.read_table(spark, store.snapshot_path("one", "customers"), schemas.STAGE)
    assert stamped.count() == jobs.load_customer_stage(spark, smallest).count()
    # The next sweep of the day starts from the snapshot and finds nothing left to send twice.
    folder = tmp_path / "next"
    folder.mkdir()
    for name in schemas.TABLE_FILES.values():
        os.symlink(f"{smallest}/{name}.parquet", folder / f"{name}.parquet")
    os.unlink(folder / f"{schemas.TABLE_FILES['customers']}.parquet")
    stamped.write.parquet(f"{folder}/{schemas.TABLE_FILES['customers']}.parquet")
    again = jobs.sweep_companies(spark, str(folder), output_root=str(tmp_path), run_id="two")
    first = O.read_table(spark, store.run_path("one", "companies", "sent"), schemas.SENT)
    assert again.join(first, "entity_id").count() == 0


def test_daily_run_keeps_each_sweeps_sent_rows_and_a_rerun_sends_nothing_more(spark, smallest, tmp_path):
    store = O.RunStore(str(tmp_path))

    def sent_rows():
        return {
            spec.name: Counter(O.read_table(spark, store.run_path("day", spec.name, "sent"), schemas.SENT).collect())
            for spec in SWEEPS
        }

    first = {r.sweep: r for r in jobs.daily_sweeps(spark, smallest, output_root=str(tmp_path), run_id="day").collect()}
    sent = sent_rows()
    assert {name: rows.total() for name, rows in sent.items()} == {name: r.sent for name, r in first.items()}
    assert all(rows.total() for rows in sent.values())
    assert all(O.exists(spark, store.run_path("day", spec.name, "sent_committed")) for spec in SWEEPS)
    again = jobs.daily_sweeps(spark, smallest, output_root=str(tmp_path), run_id="day")
    assert {r.sweep: r for r in again.collect()} == first
    assert sent_rows() == sent


@pytest.mark.parametrize("job", [
    jobs.sweep_establishments, jobs.sweep_establishments_uncapped, jobs.sweep_establishments_intended,
])
def test_establishment_sweeps_leave_sent_rows_and_a_snapshot(spark, smallest, tmp_path, job):
    sent = job(spark, smallest, output_root=str(tmp_path), run_id="shops").count()
    store = O.RunStore(str(tmp_path))
    assert sent == O.read_table(spark, store.run_path("shops", "report"), schemas.RUN_REPORT).first().sent
    stamped = O.read_table(spark, store.snapshot_path("shops", "establishments"), schemas.STAGE)
    assert stamped.count() == jobs.load_establishment_stage(spark, smallest).count()


def _with_caps(spark, smallest, folder, caps):
    """The smallest tables, but with one worklist row for each of ``caps``."""
    folder.mkdir()
    name = schemas.TABLE_FILES["worklist"]
    for other in schemas.TABLE_FILES.values():
        if other != name:
            os.symlink(f"{smallest}/{other}.parquet", folder / f"{other}.parquet")
    worklist = spark.read.parquet(f"{smallest}/{name}.parquet").where("batch_limit is null")
    extra = spark.createDataFrame([(1, "TEP", "SUP-1", cap) for cap in caps], schemas.WORKLIST)
    worklist.unionByName(extra).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("caps", [[], [5, 7]])
def test_report_of_a_run_without_exactly_one_cap_carries_the_error(spark, smallest, tmp_path, caps):
    folder = _with_caps(spark, smallest, tmp_path / "tables", caps)
    (row,) = jobs.run_report(spark, str(folder), output_root=str(tmp_path)).collect()
    assert (row.gate_count, row.has_work, row.sent, row.stamped) == (None, None, 0, 0)
    assert row.error


def test_missing_cap_is_an_error_with_a_report(spark, smallest, tmp_path):
    folder = _with_caps(spark, smallest, tmp_path / "uncapped", [])
    with pytest.raises(CapError):
        jobs.sweep_companies(spark, str(folder), output_root=str(tmp_path), run_id="bad")
    report = O.read_table(spark, O.RunStore(str(tmp_path)).run_path("bad", "report"), schemas.RUN_REPORT).first()
    assert report.error and report.sent == 0
    with pytest.raises(CapError):
        jobs.sweep_backfill(spark, str(folder), output_root=str(tmp_path), run_id="bad-replay")


def test_failed_replay_raises_and_a_rerun_completes_it(spark, smallest, tmp_path, monkeypatch):
    days = dict(first_day=date(2025, 6, 17), last_day=date(2025, 6, 18), time_of_day=time(9, 30))
    clean = jobs.sweep_backfill(spark, smallest, **days, output_root=str(tmp_path), run_id="clean")
    record, failed = SW.StageLog.record, []

    def fail_once(self, *args):
        if not failed:
            failed.append(True)
            raise OSError("made up for the test: the disk is full")
        return record(self, *args)

    monkeypatch.setattr(SW.StageLog, "record", fail_once)
    with pytest.raises(OSError):
        jobs.sweep_backfill(spark, smallest, **days, output_root=str(tmp_path), run_id="broken")
    again = jobs.sweep_backfill(spark, smallest, **days, output_root=str(tmp_path), run_id="broken")
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.collect()))


def test_rerun_leaves_no_old_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = [(1, "a"), (2, "b")]
        schema = schemas.columns("n BIGINT, kind STRING")
        for left in (rows, rows[:1]):
            O.write_table(spark.createDataFrame(left, schema), f"{tmp_path}/t", schema, partition_by="kind")
        assert O.read_table(spark, f"{tmp_path}/t", schema).count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
