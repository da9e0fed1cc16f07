"""Where jobs write their tables when the caller does not name a location.

Outputs go under the session's checkpoint directory
(``spark.checkpoint.dir``), the shared folder a cluster names for lineage
cuts. Each run takes a fresh sub-folder, so a job never writes over an
earlier result or over its own inputs. On a cluster with no checkpoint
directory configured the job refuses to guess; only a local-mode session
falls back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickrank-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path for an output named ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
