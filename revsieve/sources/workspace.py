"""Where jobs put the folders they write (raw zone, outputs, logs, checkpoints).

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
A local session without that setting gets a fresh temporary folder, which is
then also registered as the checkpoint directory.  A non-local session without
the setting is an error: machine-local folders are not shared by executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
            return sc.getCheckpointDir().rstrip("/")
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="revsieve-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
