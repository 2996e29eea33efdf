"""Where jobs keep the files they write.

Silver, gold, quarantine, checkpoints and stream state go below the shared
folder the cluster names in ``spark.checkpoint.dir``, so every executor sees
them and lineage can be cut against storage that survives a lost executor.
Only a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for a local session without it."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_KEY} must name a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def table_folder(spark: SparkSession, layer: str, source_dir: str, name: str) -> str:
    """Where table ``name`` built from ``source_dir`` is kept; the same on every run, so a new copy replaces the last."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/marketlake/{layer}/{source}/{name}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/marketlake/{purpose}/{uuid.uuid4().hex}"
