"""Where jobs write when the caller gives no output location.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
checkpoint folder set on the context), never under a machine-local temporary folder.
Each call gets a fresh sub-folder, so one run never touches another's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_logtally"
        # Only here, where the session names no shared folder, set one of our own.
        spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base.rstrip("/")


def fresh_output_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder ``<shared>/logtally/<purpose>/<unique id>`` for one job run."""
    return f"{shared_dir(spark)}/logtally/{purpose}/{uuid.uuid4().hex}"
