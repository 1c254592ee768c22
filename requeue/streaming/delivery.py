"""Outbox rows handed to their consumers as a stream, each once.

A rerun of a command run replaces its outbox folders, so the same actions come back in new
files.  The stream therefore only tells which runs have new files.  Of those runs, the rows
that the outboxes hold now and that were not delivered before are delivered.  Equal rows are
separate actions: of n equal ones, n are delivered.

Deliveries are written under the batch id.  A batch that is run again after a failure looks only at
the deliveries before it and replaces its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requeue import schemas
from requeue.plans.commands import actions
from requeue.sources.outbox import RunStore, exists, write_table
from requeue.streaming.commands import StreamPaths

OUTBOXES = {"messages": schemas.MESSAGE, "contracts": schemas.CONTRACT, "requests": schemas.REQUEST}
RUN = T.StructField("run_id", T.StringType())
DELIVERED = T.StructType([*schemas.ACTION.fields, RUN, T.StructField("delivery", T.IntegerType())])


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, RUN])


def changed_runs(spark: SparkSession, store: RunStore) -> DataFrame:
    """A stream with the run id of every row that arrives in one of the outboxes."""
    # A rerun may take files away before their turn comes; its new files follow.
    reader = spark.readStream.option("ignoreMissingFiles", "true")
    return reduce(DataFrame.unionByName, [
        reader.schema(_with_run(schema)).parquet(store.outbox(name)).select("run_id") for name, schema in OUTBOXES.items()
    ])


def _outbox_rows(spark: SparkSession, store: RunStore, run_id: str) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(store.outbox_run(name, run_id)) for name, schema in OUTBOXES.items()]
    return actions(*parts).withColumn("run_id", F.lit(run_id))


def start_delivery(spark: SparkSession, store: RunStore, paths: StreamPaths, delivery: int, available_now: bool = True):
    """Deliver what has not been delivered yet, marked with the number ``delivery``."""
    sink = paths.sink("delivered")

    def deliver(batch: DataFrame, number: int) -> None:
        runs = [row["run_id"] for row in batch.distinct().collect()]
        if not runs:
            return
        rows = reduce(DataFrame.unionByName, [_outbox_rows(spark, store, run_id) for run_id in runs])
        if exists(spark, sink):
            before = spark.read.parquet(sink).where((F.col("batch") < number) & F.col("run_id").isin(runs))
            rows = rows.exceptAll(before.select(*rows.columns))
        write_table(rows.withColumn("delivery", F.lit(delivery)), f"{sink}/batch={number:012d}", DELIVERED)

    writer = changed_runs(spark, store).writeStream.foreachBatch(deliver)
    writer = writer.option("checkpointLocation", paths.checkpoint("delivered"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_delivered(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All delivered actions with the number of their delivery."""
    return spark.read.schema(DELIVERED).parquet(f"{paths.sink('delivered')}/batch=*").drop("run_id")
