"""Newest request time per tax number, kept current as the history streams in.

The only state is a table: for each tax number, the ids of the requests that share its newest
time.  Each micro-batch is cut down to its own newest requests, merged with the last version of
the table and written as the next one.  So the state grows with the parties, not with the
history, and a late row older than the newest never enters it.

Versions are numbered by the batch id.  A batch that is run again after a failure starts from the
version before it and replaces its own, so a restart counts nothing twice.  Older versions are
left to the retention rules of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requeue import schemas
from requeue.functions.text import empty_to_null
from requeue.operators.latest import latest_requests
from requeue.sources.outbox import read_table, write_table
from requeue.streaming.commands import StreamPaths

NEWEST = schemas.columns("tax_number STRING, request_ts TIMESTAMP_NTZ, request_id BIGINT")


def request_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests from Parquet files arriving in ``folder`` whose names match ``file_pattern``."""
    reader = spark.readStream.schema(schemas.REQUEST_LOG).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return empty_to_null(reader.parquet(folder))


def _version(paths: StreamPaths, number: int) -> str:
    return f"{paths.sink('newest_requests')}/version={number:012d}"


def start_latest_requests_stream(requests: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Start the tracker over a request stream; each batch writes the next version of its table."""
    spark = requests.sparkSession

    def merge(batch: DataFrame, number: int) -> None:
        newest = latest_requests(batch.select(*NEWEST.fieldNames()))
        if number:
            newest = latest_requests(newest.unionByName(read_table(spark, _version(paths, number - 1), NEWEST)))
        write_table(newest.distinct(), _version(paths, number), NEWEST)

    writer = requests.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint("latest"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current newest time and request count of every tax number."""
    versions = spark.read.parquet(paths.sink("newest_requests")).select("version")
    last = versions.agg(F.max("version").alias("last")).first()["last"]
    if last is None:
        return spark.createDataFrame([], schemas.columns("tax_number STRING, request_ts TIMESTAMP_NTZ, requests BIGINT"))
    newest = read_table(spark, _version(paths, int(last)), NEWEST)
    return newest.groupBy("tax_number").agg(F.max("request_ts").alias("request_ts"), F.count(F.lit(1)).alias("requests"))
