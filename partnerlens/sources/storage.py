"""Where jobs keep the tables they write when the caller names no target.

On a cluster this is the shared folder the session names in
``spark.checkpoint.dir``. Only when the session names none does the package
set one, under the session's warehouse folder; on a cluster it refuses a
warehouse folder on one machine's disk.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set under the warehouse if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) take the setting.
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if not re.fullmatch(r"local(\[.*\])?", master) and re.match(r"(file:)?/", warehouse):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    root = f"{warehouse}/_partnerlens_checkpoints"
    if context is not None:
        context.setCheckpointDir(root)
    else:
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
