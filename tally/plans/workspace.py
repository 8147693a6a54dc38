"""Shared working folders.

Jobs that must persist intermediate state (running tables, stream checkpoints,
job outputs written on behalf of a query) put it under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach. Only in local
mode, where all executors share the machine, a temporary folder can stand in for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` or the SparkContext's
    checkpoint folder. In local mode, where every executor runs on the driver's
    machine, a fresh folder is created when none is configured; on a cluster
    the setting is required."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-checkpoints-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/tally-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table under the shared folder and read from there."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
