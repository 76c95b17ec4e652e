"""Where jobs keep their checkpoints and written tables.

Streaming checkpoints, sink folders and lineage-cutting tables must live on storage every
executor and a restarted driver can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting falls back to a fresh
local folder (and records it as the session's checkpoint directory).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="landfall-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) for one run of a job; never reused or removed."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
