"""Where jobs keep files they write for themselves: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach; it is read from the session and never replaced.  Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only for a local session without one."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="lakeprofile-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the checkpoint folder, for one run of one job."""
    return os.path.join(checkpoint_dir(spark), purpose, uuid.uuid4().hex)
