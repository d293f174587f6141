"""Intermediate tables in the session's shared folder.

A stored table cuts the lineage: work after it restarts from files that all
executors see, not from the executor that computed them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from visitcast.plans.workspace import shared_dir


def new_path(spark, label: str) -> str:
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table and read it back."""
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
