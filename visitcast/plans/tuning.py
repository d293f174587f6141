"""Session settings sized to the input.

The jobs set write options per write and never depend on these; a cluster
session applies them once so shuffles and scans are sized to the data:
partitions of about ``target_bytes`` (they fit executor memory and spill
rarely), adaptive execution coalescing small partitions and splitting
skewed ones, and a broadcast threshold kept well below executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return int(total)


def recommended_conf(total_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    shuffle = max(200, math.ceil(total_bytes / target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def apply_recommended(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Apply ``recommended_conf`` for the inputs under ``paths``, leaving
    any setting the session already carries explicitly untouched."""
    conf = recommended_conf(input_bytes(spark, paths))
    applied = {}
    for key, value in conf.items():
        unset = spark.conf.get(key, None) is None
        default_shuffle = key == "spark.sql.shuffle.partitions" and spark.conf.get(key) == "200"
        if unset or default_shuffle:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
