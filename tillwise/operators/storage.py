"""Lineage cuts and scratch locations in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs write lineage cuts and scratch tables only there, never to a
    machine-local folder, so they survive the loss of an executor. A local
    session without the setting (a single machine, as in tests) gets a fresh
    folder of its own; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tillwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The frame is persisted while the checkpoint is written, so its plan runs
    once instead of once for the count and again for the write; the copy in
    executor memory is dropped as soon as the checkpoint files exist.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and return it as read from there.

    This takes one pass over ``df``, and later reads open only the columns they
    use. ``checkpoint`` keeps whole rows, of any type, and takes three passes.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
