"""Streams fed in parts, stopped and restarted from their checkpoints.

Each test splits a small input table into two files in a fresh folder: the
first file is drained, the stream stops, the second file arrives and the
stream restarts from its checkpoint.  The result must equal the batch job
over the whole table, and a restart with no new file must change nothing.
"""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from requeue import jobs, schemas
from requeue.operators import latest as L
from requeue.plans import commands as C
from requeue.sources import outbox as O
from requeue.sources import tables as T
from requeue.streaming import commands as SC
from requeue.streaming import delivery as SD
from requeue.streaming import latest as SL


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split(df, column, folder):
    """Write ``df`` as two one-file folders: the lower half of ``column``, then the rest."""
    cut = df.agg(F.percentile_approx(column, 0.5)).first()[0]
    first = df.filter(F.col(column) <= cut)
    second = df.filter((F.col(column) > cut) | F.col(column).isNull())
    first.coalesce(1).write.parquet(f"{folder}/staging-1")
    second.coalesce(1).write.parquet(f"{folder}/staging-2")
    return [f"{folder}/staging-1", f"{folder}/staging-2"]


def _arrive(staged: str, inbox: str, name: str) -> None:
    """Move the one data file of ``staged`` into ``inbox`` as ``name``."""
    (part,) = glob.glob(f"{staged}/part-*.parquet")
    os.makedirs(inbox, exist_ok=True)
    os.rename(part, f"{inbox}/{name}")


@pytest.fixture(scope="module")
def small_tables(spark, smallest):
    return T.Tables.read(spark, smallest)


def test_latest_requests_survive_restarts(spark, small_tables, tmp_path):
    log = small_tables.request_log
    staged = _split(log, "request_id", str(tmp_path))
    inbox = str(tmp_path / "inbox")
    paths = SC.StreamPaths(str(tmp_path / "out"))

    def run():
        SL.start_latest_requests_stream(SL.request_stream(spark, inbox), paths).awaitTermination()

    _arrive(staged[0], inbox, "requests-1.parquet")
    run()
    first = _rows(SL.read_latest(spark, paths))
    _arrive(staged[1], inbox, "requests-2.parquet")
    run()
    after = _rows(SL.read_latest(spark, paths))
    run()
    again = _rows(SL.read_latest(spark, paths))

    newest = L.latest_requests(log.filter(F.col("request_ts").isNotNull()))
    want = _rows(
        newest.groupBy("tax_number", "request_ts").agg(F.countDistinct("request_id").alias("requests"))
    )
    assert first and first != after
    assert after == want
    assert again == after


def test_publish_stream_survives_restarts(spark, small_tables, tmp_path):
    commands = small_tables.commands
    staged = _split(commands, "command_id", str(tmp_path))
    inbox = str(tmp_path / "inbox")
    paths = SC.StreamPaths(str(tmp_path / "out"))

    def run():
        for q in SC.start_publish_stream(SC.command_stream(spark, inbox), small_tables.worklist, paths):
            q.awaitTermination()

    _arrive(staged[0], inbox, "commands-1.parquet")
    run()
    _arrive(staged[1], inbox, "commands-2.parquet")
    run()
    run()
    want = C.publish_by_ticket(commands, small_tables.worklist).unionByName(C.publish_by_key(commands))
    assert _rows(SC.read_published(spark, paths)) == _rows(want)
    assert _rows(SC.read_stream_rejects(spark, paths)) == _rows(
        C.rejected_commands(commands, small_tables.worklist)
    )


def test_command_dispatch_stream_survives_restarts(spark, small_tables, tmp_path):
    commands = small_tables.commands
    staged = _split(commands, "command_id", str(tmp_path))
    inbox = str(tmp_path / "inbox")
    paths = SC.StreamPaths(str(tmp_path / "out"))

    def run():
        SC.start_run_commands_stream(SC.command_stream(spark, inbox), small_tables, paths).awaitTermination()

    _arrive(staged[0], inbox, "commands-1.parquet")
    run()
    _arrive(staged[1], inbox, "commands-2.parquet")
    run()
    run()
    assert _rows(SC.read_stream_actions(spark, paths)) == _rows(C.run_commands(small_tables))


def test_outbox_rows_are_delivered_once_across_reruns(spark, smallest, tmp_path):
    rows = jobs.deliver_outbox(spark, smallest, output_root=str(tmp_path)).collect()
    early = {r.command_id for r in jobs.load_commands(spark, smallest).filter("issued_ts < timestamp_ntz'2025-06-01'").collect()}
    wanted = Counter((*r, 1 if r.command_id in early else 2) for r in jobs.run_commands(spark, smallest).collect())
    assert Counter(map(tuple, rows)) == wanted and {r.delivery for r in rows} == {1, 2}
    # Another rerun over the same commands brings new files, but nothing to deliver.
    (root,) = (tmp_path / "streams").iterdir()
    paths = SC.StreamPaths(str(root))
    store = O.RunStore(paths.sink("outbox"))
    C.execute_commands(T.Tables.read(spark, smallest), store, "commands")
    SD.start_delivery(spark, store, paths, 3).awaitTermination()
    assert SD.read_delivered(spark, paths).count() == len(rows)


def test_newest_requests_keep_one_party_row_set_and_ignore_late_rows(spark, tmp_path):
    at = lambda day: datetime(2025, 6, day)
    batches = [
        [(1, "A", at(1)), (2, "A", at(2)), (2, "A", at(2)), (3, "B", at(5)), (4, None, at(9)), (5, "C", None)],
        [(6, "A", at(2)), (2, "A", at(2)), (7, "B", at(4))],
        [(8, "A", at(3))],
    ]
    folder, paths = tmp_path / "history", SC.StreamPaths(str(tmp_path / "stream"))
    wanted = [{("A", at(2), 1), ("B", at(5), 1)}, {("A", at(2), 2), ("B", at(5), 1)}, {("A", at(3), 1), ("B", at(5), 1)}]
    for rows, newest in zip(batches, wanted):
        full = [(i, tax, "CPF", None, ts, None, None) for i, tax, ts in rows]
        spark.createDataFrame(full, schemas.REQUEST_LOG).coalesce(1).write.mode("append").parquet(str(folder))
        SL.start_latest_requests_stream(SL.request_stream(spark, str(folder)), paths).awaitTermination()
        assert {tuple(r) for r in SL.read_latest(spark, paths).collect()} == newest
    last = spark.read.parquet(paths.sink("newest_requests")).where("version = 2")
    assert last.count() == 2
