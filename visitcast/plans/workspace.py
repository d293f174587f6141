"""Where jobs keep their tables.

Jobs write under the session's ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Only a local session without that setting gets
a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from visitcast.sources.tables import Warehouse


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    d = tempfile.mkdtemp(prefix="visitcast-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder under the shared directory."""
    return Warehouse(spark, f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}")
