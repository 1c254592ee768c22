"""Session set-up and the shared folder where runs keep their outputs.

Jobs write outboxes, stage snapshots and reports under one root.  On a
cluster that root must be shared storage, so it is taken from the session's
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Sizes for a local session; a cluster passes its own through spark-submit.
LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", app: str = "requeue", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a new temporary folder, registered as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="requeue-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the shared checkpoint folder.

    A lost executor costs no recomputation of what led to them.
    """
    spark = frame.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


def default_output_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/requeue"


def new_run_id(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
