"""Session helpers: the shared work folder, and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A contract lookup is broadcast only while its exploded form stays under this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local session
    without it gets a fresh private folder, which is then also registered as
    the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="parcel-audit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's output under the work folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str) -> str:
    """Where an output table or a stream's state stays from run to run.

    ``parcel_audit.output_dir`` names the parent folder; without it, it is the
    folder in ``spark.checkpoint.dir``, and for a local session without either
    the session's own work folder.
    """
    parent = spark.conf.get("parcel_audit.output_dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return f"{(parent or work_dir(spark)).rstrip('/')}/tables/{name}"


def state_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """The state of one stream over one folder of feeds; a later run over it resumes there."""
    return f"{output_dir(spark, name)}/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the measured row count is within the limit.

    Beyond it the plain DataFrame is returned, and the join falls back to a
    shuffled equi-join that adaptive execution can split when skewed.
    """
    return F.broadcast(df) if rows <= limit else df
