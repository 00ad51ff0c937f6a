"""Where jobs put what they write.

Jobs write their tables, reports and streaming checkpoints under the session's
shared checkpoint folder (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``),
each in a fresh sub-folder, unless the caller names an output folder. Only a
local-mode session without a configured folder falls back to a private temporary
folder; a cluster session must name a shared one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def output_root(spark: SparkSession) -> str:
    """The shared folder that jobs write under."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs write their tables and checkpoints under it"
            )
        root = tempfile.mkdtemp(prefix="agora-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
