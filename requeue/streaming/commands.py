"""Support commands handled as they arrive.

Commands are stateless: each one's actions depend only on that command and
the static worklist and stages.  So the streaming jobs reuse the batch
operators unchanged on each micro-batch:

* ``publish_stream`` joins the command stream with the static worklist and
  writes through Spark's checkpointed file sink, which commits each batch
  exactly once; rejects go to a second file sink of their own;
* ``run_commands_stream`` needs grouped requests per command, so it runs the
  batch dispatch inside ``foreachBatch`` and writes every output under a run
  id derived from the batch id.  A batch replayed after a restart covers the
  same files and overwrites its own folders, so nothing is lost or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from requeue import schemas
from requeue.functions.text import empty_to_null
from requeue.plans.commands import (
    actions,
    execute_commands,
    publish_by_key,
    publish_by_ticket,
    rejected_commands,
)
from requeue.settings import DEFAULT_SETTINGS, Settings
from requeue.sources.outbox import RunStore, read_contracts, read_messages, read_rejects, read_requests
from requeue.sources.tables import Tables


def command_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Commands from Parquet files arriving in ``folder`` whose names match ``file_pattern``."""
    reader = spark.readStream.schema(schemas.COMMANDS).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return empty_to_null(reader.parquet(folder))


@dataclass(frozen=True)
class StreamPaths:
    """Sink and checkpoint folders of one streaming job."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def start_publish_stream(commands: DataFrame, worklist: DataFrame, paths: StreamPaths,
                         settings: Settings = DEFAULT_SETTINGS, available_now: bool = True):
    """Start the message and reject sinks; returns both streaming queries."""
    messages = publish_by_ticket(commands, worklist, settings).unionByName(publish_by_key(commands, settings))
    rejects = rejected_commands(commands, worklist, settings)

    def start(df: DataFrame, name: str, partition_by: str | None):
        writer = df.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint(name))
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(paths.sink(name))

    return start(messages, "messages", "entity_type"), start(rejects, "rejects", None)


def read_published(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Messages committed by the file sink (uncommitted files are never read)."""
    return read_messages(spark, paths.sink("messages"))


def read_stream_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_rejects(spark, paths.sink("rejects"))


def start_run_commands_stream(commands: DataFrame, tables: Tables, paths: StreamPaths,
                              settings: Settings = DEFAULT_SETTINGS, available_now: bool = True):
    """Start the full command dispatch over a command stream."""
    store = RunStore(paths.sink("outbox"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            execute_commands(tables.replace(commands=batch), store, f"batch-{batch_id:09d}", settings)
        finally:
            batch.unpersist()

    writer = commands.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint("commands"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_actions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every action written so far by ``run_commands_stream``, over all batches."""
    store = RunStore(paths.sink("outbox"))
    return actions(
        read_messages(spark, store.outbox("messages")),
        read_contracts(spark, store.outbox("contracts")),
        read_requests(spark, store.outbox("requests")),
    )


def read_stream_action_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_rejects(spark, RunStore(paths.sink("outbox")).outbox("rejects"))
