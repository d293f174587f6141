"""Incremental-load operators: schema guard, loaded-day filter and keyed
delete + insert.  Pure DataFrame functions; the writes live in
``visitcast.plans.warehouse``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

SAME, RETYPED, ADDED, MISSING = "same", "retyped", "added", "missing"


class SchemaMismatch(ValueError):
    """A batch's columns differ from the target table's."""


def schema_diff_rows(batch: T.StructType, target: T.StructType) -> list[tuple]:
    """(column, target_type, batch_type, status) per column name in either
    schema; names compare case-insensitively, order and nullability are
    ignored."""
    t = {f.name.lower(): f for f in target.fields}
    b = {f.name.lower(): f for f in batch.fields}
    rows = []
    for key in sorted(set(t) | set(b)):
        tf, bf = t.get(key), b.get(key)
        name = (tf or bf).name
        tt = tf.dataType.simpleString() if tf else None
        bt = bf.dataType.simpleString() if bf else None
        status = (ADDED if tf is None else MISSING if bf is None
                  else SAME if tt == bt else RETYPED)
        rows.append((name, tt, bt, status))
    return rows


SCHEMA_DIFF = T.StructType([T.StructField(n, T.StringType(), True)
                            for n in ("column", "target_type", "batch_type", "status")])


def schema_diff(spark: SparkSession, batch: DataFrame, target: DataFrame) -> DataFrame:
    """The column comparison as a (tiny) DataFrame built from the schemas."""
    return spark.createDataFrame(schema_diff_rows(batch.schema, target.schema), SCHEMA_DIFF)


def require_same_schema(batch: DataFrame, target_schema: T.StructType) -> None:
    bad = [r for r in schema_diff_rows(batch.schema, target_schema) if r[3] != SAME]
    if bad:
        raise SchemaMismatch(f"batch columns differ from the target: {bad}")


def new_days_only(batch: DataFrame, loaded_days: DataFrame, day: str = "baseYmd") -> DataFrame:
    """Rows of days not yet loaded.  The day set is bounded by the calendar,
    so it is broadcast."""
    return batch.join(F.broadcast(loaded_days.select(day).distinct()), day, "left_anti")


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key does not occur in the batch, plus the whole
    batch.  Keys need not be unique: every batch row is kept."""
    batch_keys = batch.select(*keys).distinct()
    return target.join(batch_keys, keys, "left_anti").unionByName(batch)
