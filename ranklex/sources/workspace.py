"""Shared work storage: the cluster's checkpoint directory.

Jobs that cut lineage, keep streaming progress or write intermediate tables
do so under the directory the cluster names in ``spark.checkpoint.dir``
(shared storage visible to every executor).  Only a local-mode session with
no such setting gets a private temporary directory; on a cluster a missing
setting is an error, because a machine-local folder would not survive the
loss of that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_context_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="ranklex-checkpoints-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (HDFS, object store)"
    )


def _is_context_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a per-application UUID folder.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/ranklex/{purpose}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Like :func:`checkpoint` it cuts the lineage; later readers take only the
    columns that they need.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
