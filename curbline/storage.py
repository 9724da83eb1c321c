"""Shared folders for written intermediate tables and streaming checkpoints.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``; it must be storage every
executor and the driver can reach.  Each run takes its own subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Taken from ``spark.checkpoint.dir``, else from the folder given to
    ``SparkContext.setCheckpointDir``, else from the session's default
    streaming checkpoint location.
    """
    sc = spark.sparkContext
    root = (
        sc.getConf().get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if not root:
        raise RuntimeError(f"{CHECKPOINT_SETTING} is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run of ``label``."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"

