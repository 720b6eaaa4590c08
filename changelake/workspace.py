"""Shared folders for the outputs, checkpoints and tables a job creates.

Jobs that write (sinks, streams, catalog tables) put their files under the
session's ``spark.checkpoint.dir``, which on a cluster names a folder every
executor can reach. Where it is absent, a local session, as in tests, gets a fresh
temporary folder in its place; on a cluster that is an error, as executors could not
reach such a folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session gets a new one if it has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
        root = tempfile.mkdtemp(prefix="changelake-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, under the shared work root."""
    return f"{work_root(spark)}/changelake/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other call returns, such as ``users_3f2a9c1b``."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"
