"""Answers taken in as they arrive, and the request history brought up to date with them.

Arriving answers are only appended, through Spark's checkpointed file sink, so a restart
loses and repeats none and a batch costs what it brings.  The history with all answers
received so far can be read at any time (``answered_history``) or written as a new snapshot.  The
order in which answers came, and how often, makes no difference to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requeue import schemas
from requeue.functions.text import empty_to_null
from requeue.operators.answers import with_answers, without_request
from requeue.sources.outbox import exists, read_table, write_table
from requeue.streaming.commands import StreamPaths


def answer_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Answers from Parquet files arriving in ``folder`` whose names match ``file_pattern``."""
    reader = spark.readStream.schema(schemas.ANSWERS).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return empty_to_null(reader.parquet(folder))


def start_answer_stream(answers: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Start appending the arriving answers to those received before."""
    writer = answers.writeStream.format("parquet").option("path", paths.sink("answers"))
    writer = writer.option("checkpointLocation", paths.checkpoint("answers"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def received_answers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All answers received so far, as they came."""
    if not exists(spark, paths.sink("answers")):
        return spark.createDataFrame([], schemas.ANSWERS)
    return read_table(spark, paths.sink("answers"), schemas.ANSWERS)


def answered_history(log: DataFrame, paths: StreamPaths) -> DataFrame:
    """The stored history with the answers received so far."""
    return with_answers(log, received_answers(log.sparkSession, paths))


def write_answered_history(log: DataFrame, paths: StreamPaths, snapshot: str) -> None:
    """Write the answered history, and the answers without a request, under the snapshot's name.

    ``log`` may be an earlier snapshot, but not the one of this name.
    """
    write_table(answered_history(log, paths), f"{paths.sink('history')}/{snapshot}", schemas.REQUEST_LOG)
    unmatched = without_request(log, received_answers(log.sparkSession, paths))
    write_table(unmatched, f"{paths.sink('unmatched')}/{snapshot}", schemas.ANSWERS)


def read_answered_history(spark: SparkSession, paths: StreamPaths, snapshot: str) -> DataFrame:
    return read_table(spark, f"{paths.sink('history')}/{snapshot}", schemas.REQUEST_LOG)


def read_unmatched(spark: SparkSession, paths: StreamPaths, snapshot: str) -> DataFrame:
    return read_table(spark, f"{paths.sink('unmatched')}/{snapshot}", schemas.ANSWERS)
