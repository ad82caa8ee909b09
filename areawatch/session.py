"""Shared-storage locations and size-checked broadcasts.

Stage tables and lineage cuts go to the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Largest dimension, in rows and in bytes of its text form, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/areawatch/{label}-{uuid.uuid4().hex[:12]}"


def stage_folder(spark: SparkSession, name: str) -> str:
    """The folder under the shared root in which all runs keep the stage ``name``."""
    return f"{checkpoint_root(spark)}/areawatch/stages/{name}"


def drop_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has made itself in this run and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, most_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after measuring its rows and bytes; a larger side is shuffled and sorted.

    Spark's own estimate would broadcast some larger sides: it does not see that exploded lists multiply the rows.
    """
    size = F.coalesce(F.sum(F.length(F.to_json(F.struct("*")))), F.lit(0))
    rows, size = df.agg(F.count("*"), size).first()
    return F.broadcast(df) if rows <= limit and size <= most_bytes else df.hint("merge")
