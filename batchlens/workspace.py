"""Where jobs put their outputs, quarantines and checkpoints.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job writes below it, each run in a
fresh sub-folder, so reruns never clobber each other and executor loss can always be recovered from
files every node can see. Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, set on the session if it had none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or None
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session has no local context; the server's setting must name the folder.
        if root is None:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
            root = tempfile.mkdtemp(prefix="batchlens-")
        sc.setCheckpointDir(root)
    if root is None:
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_root(spark)}/batchlens/{job}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder where ``job`` keeps its progress on ``source``: the same one on every run."""
    return f"{shared_root(spark)}/batchlens/{job}-state-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table or view name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def sql_string(text: str) -> str:
    """``text`` as a single-quoted SQL string literal (quotes and backslashes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
