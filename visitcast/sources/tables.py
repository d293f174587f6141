"""Input tables and the warehouse's stored tables.

Inputs are Parquet files named ``<table>.parquet`` in one folder and are
read with declared schemas.  The warehouse keeps three kinds of table:

* replaced tables (dimension, marts, lookups, visitor table, archive): each
  write lands in a new version folder and becomes visible only when Spark's
  job commit writes its ``_SUCCESS`` marker; readers take the newest
  committed version, so a failed or interrupted write is never seen;
* day-partitioned tables (the fact, and each mart version): whole days are
  rewritten with dynamic partition overwrite, which swaps a day's folder
  only at job commit;
* appended tables (the weather table, raw answers, quarantines): each append
  is a folder of its own that readers take in once its write has committed.

Replaced tables can also switch together: their new versions share a name,
and one marker written after the last of them makes all visible at once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from visitcast import schemas

SOURCE_SCHEMAS = {
    "tourism": schemas.TOURISM,
    "weather_info": schemas.WEATHER_INFO,
    "korea_dept": schemas.KOREA_DEPT,
    "signgu": schemas.SIGNGU,
    "tourist_spot": schemas.TOURIST_SPOT,
    "visitor_pages": schemas.VISITOR_PAGES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "weather_requests": schemas.WEATHER_REQUESTS,
    "weather_items": schemas.WEATHER_ITEMS,
    "weather_pages": schemas.WEATHER_PAGES,
    "lookup_lines": schemas.ARCHIVE_LINES,
    "archive_drop_lines": schemas.ARCHIVE_LINES,
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


class Sources:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.dir = spark, source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.dir, name)
        raise AttributeError(name)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rebalance(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    Adaptive execution keeps each partition value's rows together in as few
    files as possible, but splits a value that is too large for one task and
    merges small ones, so a hot day neither lands in one task nor leaves
    thousands of tiny files.
    """
    return df.hint("rebalance", *cols)


# Size in bytes below which adaptive execution merges partitions even if tasks are left idle.
_MERGED_BELOW = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# Most tasks that list the folders of a table.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give the session a setting for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def read_stored(spark: SparkSession, *paths: str, schema: StructType | None = None, fmt: str = "parquet",
                **options) -> DataFrame:
    """Read folders of a stored table.

    Spark starts a task for each day's folder to list its files.  Starting it
    takes far longer than listing, so here each task lists many folders."""
    r = spark.read.format(fmt).options(**options)
    if schema is not None:
        r = r.schema(schema)
    with _setting(spark, _LISTING_TASKS, "64"):
        return r.load(list(paths))


def write_by(df: DataFrame, path: str, *cols: str, within: tuple[str, ...] = (), mode: str = "overwrite",
             fmt: str = "parquet", **options) -> None:
    """Write ``df`` with a folder for each value of ``cols``, below folders of
    the columns ``within``, which have few values.  Overwriting leaves folders
    without new rows as they are.

    Creating a folder's file takes far longer than writing the few rows of a
    day, so the folders are dealt out to all tasks, however small they are."""
    with _setting(df.sparkSession, _MERGED_BELOW, "1b"):
        (rebalance(df, *cols).write.mode(mode).format(fmt).option("partitionOverwriteMode", "dynamic").options(**options)
         .partitionBy(*within, *cols).save(path))


def content_by_day(rows: DataFrame, day: Column) -> dict:
    """Number of rows and a checksum of them for each day, whatever their
    order.  Column numbers are hashed too, as NULLs leave no trace in a hash."""
    numbered = [x for i, c in enumerate(rows.columns) for x in (F.lit(i), F.col(c))]
    days = rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)), F.sum(F.xxhash64(*numbered).cast("decimal(20,0)")))
    return {d: (n, checksum) for d, n, checksum in days.collect()}


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# Ending of version names that tables share, and the folder of their markers.
TOGETHER = "-together"
SWITCHES = "_switches"
# Beginning of the batch folders of an appended table that is laid out by day.
BY_DAY = "batch="


def committed_version(spark: SparkSession, table_path: str) -> str | None:
    """Newest version folder of a replaced table whose write committed."""
    root = table_path.rpartition("/")[0]
    for name in sorted((c for c in _children(spark, table_path) if c.startswith("v")),
                       reverse=True):
        marker = f"{root}/{SWITCHES}/{name}" if name.endswith(TOGETHER) else f"{table_path}/{name}/_SUCCESS"
        if path_exists(spark, marker):
            return f"{table_path}/{name}"
    return None


def committed_batches(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of an appended table whose write committed, oldest first.

    A batch that switched together with other tables is a copy of all batches
    before it and takes their place."""
    fs, p = _hadoop_path(spark, f"{table_path}/*v*/_SUCCESS")
    names = sorted((s.getPath().getParent().getName() for s in fs.globStatus(p) or []), key=lambda n: n.removeprefix(BY_DAY))
    root, kept = table_path.rpartition("/")[0], []
    for name in reversed(names):
        if not name.endswith(TOGETHER):
            kept.append(name)
        elif path_exists(spark, f"{root}/{SWITCHES}/{name.removeprefix(BY_DAY)}"):
            kept.append(name)
            break
    return [f"{table_path}/{name}" for name in reversed(kept)]


class Warehouse:
    """Stored tables under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Replaced tables -------------------------------------------------
    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", version: str | None = None, **options) -> str:
        """Write ``df`` as the new version of ``name``; readers switch to it
        only once the write has committed."""
        target = f"{self.path(name)}/{version or new_version_name()}"
        if partition_by:
            write_by(df, target, *partition_by, mode="errorifexists", fmt=fmt, **options)
        else:
            df.write.mode("errorifexists").format(fmt).options(**options).save(target)
        return target

    def replace_together(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables at once: readers see all old versions until
        the last write has ended, then all new ones."""
        version = new_version_name() + TOGETHER
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.path(name)}/{version}")
        self.switch(version)

    def switch(self, version: str) -> None:
        """Show readers the versions of this shared name, all written before."""
        fs, marker = _hadoop_path(self.spark, f"{self.path(SWITCHES)}/{version}")
        fs.create(marker, False).close()

    def current(self, name: str) -> str | None:
        return committed_version(self.spark, self.path(name))

    def read(self, name: str, schema=None, fmt: str = "parquet", **options) -> DataFrame | None:
        """Newest committed version of a replaced table, or None."""
        cur = self.current(name)
        return None if cur is None else read_stored(self.spark, cur, schema=schema, fmt=fmt, **options)

    # Day-partitioned and appended tables ------------------------------
    def has(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read_plain(self, name: str, schema=None) -> DataFrame | None:
        return read_stored(self.spark, self.path(name), schema=schema) if self.has(name) else None

    def append(self, df: DataFrame, name: str) -> str:
        """Add ``df`` as a batch, whole or not at all; returns its folder."""
        return self.replace(df, name)

    def read_appended(self, name: str, schema=None) -> DataFrame | None:
        """All batches of an appended table, or None."""
        batches = committed_batches(self.spark, self.path(name))
        return read_stored(self.spark, *batches, schema=schema, basePath=self.path(name)) if batches else None

    def overwrite_days(self, df: DataFrame, path: str, day_col: str = "baseYmd") -> None:
        """Rewrite exactly the day partitions present in ``df``."""
        write_by(df, path, day_col)

    def replace_days(self, df: DataFrame, path: str, days, day_col: str = "baseYmd") -> None:
        """Make the stored table hold the rows of ``df`` on these days and no
        others.  Days that hold them already are not written."""
        days = sorted(days)
        stored = read_stored(self.spark, path, schema=df.schema).select(*df.columns) if path_exists(self.spark, path) else df.limit(0)
        old, new = (content_by_day(t.where(F.col(day_col).isin(days)), F.col(day_col)) for t in (stored, df))
        changed = [d for d in new if new[d] != old.get(d)]
        if changed:
            self.overwrite_days(df.where(F.col(day_col).isin(changed)), path, day_col)
        # Rewriting by partition leaves days without rows as they were.
        nothing = self.spark.createDataFrame([], StructType([f for f in df.schema if f.name != day_col]))
        for day in set(old) - set(new):
            nothing.write.mode("overwrite").parquet(f"{path}/{day_col}={day}")
