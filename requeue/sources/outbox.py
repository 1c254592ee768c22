"""Outbox tables, stage snapshots and run reports.

The back office hands work to other systems by calling them; here each call
becomes a row of an outbox table that those systems read.  Every output of a
run sits under its run id, so writing the same run id again replaces that
run's folder and never appends:

    <root>/outbox/messages/run_id=<id>/entity_type=<type>/
    <root>/outbox/contracts/run_id=<id>/handler=<handler>/
    <root>/outbox/requests/run_id=<id>/branch=<branch>/
    <root>/outbox/rejects/run_id=<id>/
    <root>/runs/<id>/<sweep>/...      sent rows and their commit marker
    <root>/runs/<id>/stages/<stage>/  stamped stage snapshots
    <root>/runs/<id>/report/          one row per sweep
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from requeue import schemas


@dataclass(frozen=True)
class RunStore:
    """Paths of one output root."""

    root: str

    def outbox(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/outbox/{name}"

    def outbox_run(self, name: str, run_id: str) -> str:
        return f"{self.outbox(name)}/run_id={run_id}"

    def run_path(self, run_id: str, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), "runs", run_id, *parts])

    def snapshot_path(self, run_id: str, stage: str) -> str:
        """Where a run leaves the stamped stage, apart from the folders named after sweeps."""
        return self.run_path(run_id, "stages", stage)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, schema: T.StructType, partition_by: str | None = None) -> None:
    """Replace the folder at ``path`` with ``df``, columns as in ``schema``."""
    writer = _conform(df, schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_table``, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def exists(spark: SparkSession, path: str) -> bool:
    """True when a folder written by ``write_table`` is present at ``path``."""
    try:
        spark.read.format("parquet").load(path).schema
    except AnalysisException:
        return False
    return True


def write_messages(df: DataFrame, store: RunStore, run_id: str) -> str:
    path = store.outbox_run("messages", run_id)
    write_table(df, path, schemas.MESSAGE, partition_by="entity_type")
    return path


def write_contracts(df: DataFrame, store: RunStore, run_id: str) -> str:
    path = store.outbox_run("contracts", run_id)
    write_table(df, path, schemas.CONTRACT, partition_by="handler")
    return path


def write_requests(df: DataFrame, store: RunStore, run_id: str, branch: str | None = None) -> str:
    """Write screening requests of one run.

    Rescreen rows (``branch=None``) replace the run's whole request folder.
    A sweep passes its name as ``branch`` and replaces only that branch, so
    the three sweeps of one daily run can share a run id.
    """
    path = store.outbox_run("requests", run_id)
    if branch is None:
        write_table(df, path, schemas.REQUEST, partition_by="branch")
    else:
        leaf = schemas.REQUEST.fieldNames()
        leaf_schema = T.StructType([f for f in schemas.REQUEST.fields if f.name != "branch"])
        write_table(df.select(*[c for c in leaf if c != "branch"]), f"{path}/branch={branch}", leaf_schema)
    return path


def write_rejects(df: DataFrame, store: RunStore, run_id: str) -> str:
    path = store.outbox_run("rejects", run_id)
    write_table(df, path, schemas.REJECT)
    return path


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.MESSAGE)


def read_contracts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.CONTRACT)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.REQUEST)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.REJECT)
